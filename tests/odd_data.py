"""Synthetic edge-case dataset with extreme values, ties, duplicates, nulls and corrupted text.

The ``sheet_rows`` and ``report_files`` tables describe the same reports, so the result of loading
the workbooks can be validated against SQL over the rows.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tallyloom.schemas import AMOUNT_COLUMNS, COMPONENT_COLUMNS
from tallyloom.spec import DEDUCTIONS, INCOME
from tests.builders import make_income_row, make_beneficiary, month, workbook

MAX_BIGINT = 2**63 - 1
LONG_NAME = "Upper " + "and Lower " * 14 + "Valley"
BENEFICIARIES = [
    make_beneficiary(
        "Abia",
        oil_status="Marginal",
        office="A",
        population=2_000_000,
        land_area_km2=6e3,
    ),
    make_beneficiary(
        "Abiá",
        zone="Unassigned",
        office="A",
        population=0,
        land_area_km2=5e3,
        lg_count=3,
    ),
    make_beneficiary(
        "Akwa Ibom",
        oil_status="Yes",
        office="A",
        population=5_100_000,
        land_area_km2=7e3,
    ),
    make_beneficiary(
        "D'Or-Ọyo", zone="South", office="B", population=-1, land_area_km2=float("nan")
    ),
    make_beneficiary(
        "Q", zone="South", office="B", lg_count=0, population=70_000, land_area_km2=12.5
    ),
    make_beneficiary(
        "\U00020000 Hill", oil_status="yes", office="B", population=9, land_area_km2=4e4
    ),
    make_beneficiary(
        "\uff21 Hill", office="B", lg_count=44, population=800_000, land_area_km2=9e2
    ),
    make_beneficiary(LONG_NAME, zone="South", office="C"),
    make_beneficiary("Silent", office="D"),
    make_beneficiary("ZCT", zone=None),
]
STATES = [row["state"] for row in BENEFICIARIES if row["state"] != "Silent"]
RAW_STATE_NAMES = [
    *STATES * 3,
    *(
        "\tabia\xa0",
        " AKWA IBOM\n",
        "zct\u3000",
        "Akwa  Ibom",
        "Abia\u200b",
        "Abia\u0301",
        "Abi",
    ),
    *(
        "AkwaIbon",
        "Zcts",
        "Zcats",
        "Zbats",
        "Bats",
        LONG_NAME[:64] + LONG_NAME[65:],
        "x" * 3000,
    ),
    *("Total", "Sub-total", " grand total ", "Beneficiaries", " ", None),
]
RAW_NUMBERS = [
    *(
        "1,234.99",
        "12",
        "7",
        "0.4",
        ".5",
        "75.",
        "+8",
        "1e3",
        "1.5E+09",
        "\xa012\t",
        "3000000000",
    ),
    *(
        "-",
        " -  ",
        "--",
        "-500",
        "-1,234.5",
        "1-2",
        "1e-05",
        "- 5",
        "(500)",
        "12d",
        "nan",
        "1E+30",
    ),
    *(
        str(MAX_BIGINT),
        str(MAX_BIGINT + 1),
        "0.99999999999999999999999",
        "\uff11\uff12",
        " ",
        None,
        None,
    ),
]
NULL_MARKERS = ["N/A", "#N/A N/A", "nan", None]
HEADERS = [
    *(
        "Total",
        "VAT",
        "Ecology Fund",
        "No. of LGs",
        "Net Statutory Allocation",
        "Allocation",
    ),
    *("state", "lg_count", "others_income", "BENEFICIARIES", " LGs\xa0", "Refunds"),
    *("S/N", " ", None),
]
FILE_NAMES = [
    *(
        "2021 Mar Report.xlsx",
        "x_october_2022.xlsx",
        "2020-Sept-100%+.xlsx",
        "(May.) a:b.xlsx",
    ),
    *("_Apr x.xlsx", "Jan Dec .xlsx", "2020 April.xlsx", "summary.xlsx"),
    *("~$May x.xlsx", "May .XLSX"),
]
FOLDERS = [
    "2020",
    "2021/May/2022",
    "2023",
    "2023/a b",
    "2024",
    "2014",
    "2021 x",
    "0999",
    "x/2020",
]


def generate_edge_case_tables() -> dict[str, list]:
    rng = Random(7)
    income = _generate_income(rng)
    return {
        "beneficiaries": BENEFICIARIES,
        "monthly_income": income,
        "annual_history": _generate_history(rng),
        "discrepancy_tickets": _generate_tickets(rng, income),
        "administrations": [
            ("First", None, date(2020, 9, 15)),
            ("Zed", date(2021, 1, 1), date(2023, 5, 1)),
            ("Acting", date(2023, 3, 1), date(2023, 4, 1)),
            ("Last", date(2023, 5, 1), None),
        ],
        "price_index": _generate_releases(
            rng, [month(offset) for offset in range(55)] + [month(0)] * 3
        ),
        "exchange_rates": _generate_releases(
            rng,
            [
                month(offset) + timedelta(days)
                for offset in range(2, 50, 2)
                for days in (-1, 0, 1)
            ],
        ),
        "holidays": [
            *[
                (date(2020, 1, 1), name)
                for name in ("New Year", "New Year", "Énd", "all", None)
            ],
            (date(2020, 2, 29), None),
            (date(2021, 5, 1), ""),
            (date(1990, 1, 1), "Long ago"),
        ],
        **_generate_reports(rng),
    }


def _generate_income(rng: Random) -> list[dict]:
    rows = []
    for state in [*STATES, "abia", "Gone", "ZCT", "ZCT"]:
        for offset in rng.sample([i for i in range(-14, 57) if not -12 <= i < 0], 48):
            components = {
                name: rng.choice([0, 0, 100, 100, 2500]) for name in COMPONENT_COLUMNS
            }
            gross = sum(components.values()) + rng.choice(
                [0] * 6 + [5, 6, -6, 10**6, -(10**4)]
            )
            if state == "ZCT" and offset % 7 == 0:
                components = dict.fromkeys(COMPONENT_COLUMNS, MAX_BIGINT)
                gross = MAX_BIGINT
            if state in ("Q", "Gone"):
                components = dict.fromkeys(COMPONENT_COLUMNS, 0)
                gross = 0
            row = make_income_row(state, month(offset), gross, **components)
            row["lg_count"] = rng.choice([10] * 6 + [0, -2, 11])
            row["source_file"] = rng.choice(["a.xlsx", "B.xlsx", "é .xlsx"])
            if offset > 38 and rng.random() < 0.1:
                row["president"] = "Acting"
            rows += [row] * rng.choice([1] * 8 + [2, 3])
    rng.shuffle(rows)
    return rows


def _generate_history(rng: Random) -> list[tuple]:
    years = [1998, 1999, 21, 2020, 2021, 2024, 2025, None]
    amounts = [0, 40_000, 1_000_000, MAX_BIGINT, -MAX_BIGINT - 1, None]
    return [
        (entry_id, rng.choice(RAW_STATE_NAMES), rng.choice(years), rng.choice(amounts))
        for entry_id in rng.sample(range(-50, 1000), 400)
    ]


def _generate_tickets(rng: Random, income: list[dict]) -> list[list]:
    tickets = []
    for ticket_id, row in enumerate(rng.choices(income, k=150)):
        measure = rng.choice(AMOUNT_COLUMNS)
        expected, observed = rng.choices([row[measure], 77], k=2)
        day = row["disbursement_date"] + timedelta(rng.choice([0, 27, 31]))
        fields = [
            row["source_file"],
            f" {row['state'].lower()}\xa0",
            day,
            measure,
            expected,
            observed,
        ]
        if rng.random() < 0.2:
            fields[rng.randrange(len(fields))] = None
        elif rng.random() < 0.1:
            fields[3] = rng.choice(["lg_count", measure.upper()])
        tickets.append([ticket_id, datetime(2024, 1, 1), *fields, None])
    return tickets


def _generate_releases(rng: Random, days: list[date]) -> list[tuple]:
    values = [
        Decimal("100.5"),
        Decimal("333.3333"),
        Decimal(7),
        Decimal(0),
        Decimal(-1),
        None,
    ]
    return [
        (day, rng.choice(values), datetime(2024, 1, rng.randint(1, 2)))
        for day in days
        for _ in range(rng.randrange(4))
    ]


def _generate_sheet(rng: Random, expected_headers: list[str]) -> list[list]:
    headers = [name for name in expected_headers if rng.random() < 0.9]
    headers += rng.choices(HEADERS, k=rng.randrange(4))
    rng.shuffle(headers)
    pools = [
        (
            RAW_STATE_NAMES
            if str(header).lower() in ("beneficiaries", "state")
            else RAW_NUMBERS
        )
        for header in headers
    ]
    pools = [rng.choices([[None], NULL_MARKERS, pool], [4, 4, 92])[0] for pool in pools]
    rows = [
        [rng.choice(pool) for pool in pools] for _ in range(rng.choice([0, 1, 9, 14]))
    ]
    rows = [
        row[: rng.randrange(len(row))] if rng.random() < 0.15 else row for row in rows
    ]
    footer_rows = (
        [["see the annex" if pool is RAW_STATE_NAMES else None for pool in pools]]
        if rows
        else []
    )
    return [headers, *rows, *rows[:1], *footer_rows]


def _generate_reports(rng: Random) -> dict[str, list]:
    files = [
        (f"2020/{name} Jan x.xlsx", datetime(2020, 1, 5), content)
        for name, content in {
            "a": b"",
            "b": b"",
            "c": b"PK\x03\x04",
            "d": b"PK\x03\x04",
        }.items()
    ]
    rows = []
    for folder in FOLDERS:
        for file_name in FILE_NAMES:
            sheets = {}
            for name in rng.sample(
                ["Income", " INCOME\xa0", "Incomes", "deduction ", "x"], 3
            ):
                spec = DEDUCTIONS if name == "deduction " else INCOME
                sheets[name] = _generate_sheet(
                    rng, [column.header for column in spec.columns]
                )
            path = f"{folder}/{file_name}"
            uploaded_at = rng.choice(
                [datetime(2021, 5, 2, 23, 59), datetime(2023, 7, 3)]
            )
            files.append((path, uploaded_at, workbook(sheets)))
            rows += [
                (path, uploaded_at, sheet_index, name, row_index, cells)
                for sheet_index, (name, sheet_rows) in enumerate(sheets.items())
                for row_index, cells in enumerate(sheet_rows)
            ]
    rng.shuffle(rows)
    return {"report_files": files, "sheet_rows": rows}
