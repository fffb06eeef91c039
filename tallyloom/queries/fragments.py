"""DuckDB SQL fragments shared by the ``_SQL`` statements of several queries."""

from tallyloom.schemas import COMPONENT_COLUMNS

WHITESPACE_PATTERN = r"[\s\p{Z}\x{0B}\x{85}]"
COMPONENT_LIST = ", ".join(COMPONENT_COLUMNS)
COMPONENT_SUM = " + ".join(f"{name}::HUGEINT" for name in COMPONENT_COLUMNS)

CELLS_SQL = """
SELECT state, disbursement_date, sum(total_gross_amount)::DECIMAL(38, 0) AS gross
FROM monthly_income GROUP BY ALL
"""

IS_REPORT_PREDICATE = r"""(regexp_matches(source_path, '^202[0-4]/') AND ends_with(source_path, '.xlsx')
    AND NOT regexp_matches(source_path, '/~\$[^/]*$'))"""


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def label(expr: str) -> str:
    """Return SQL that normalizes a raw name into a trimmed, uppercase lookup key."""
    return f"upper({trim_sql(expr)})"


def president_on_date_sql(date_expr: str) -> str:
    """Return SQL for the president on a date, taking the first alphabetically if terms overlap."""
    return f"""(SELECT min(term.president) FROM administrations term
        WHERE coalesce(term.valid_from, '-infinity') <= {date_expr}
          AND {date_expr} < coalesce(term.valid_to, 'infinity'))"""


def file_periods_sql(table: str, filename_expr: str = "source_file") -> str:
    """Return SQL for each path's year, month and date, parsing the month from ``filename_expr``."""
    return f"""
    WITH files AS (
        SELECT DISTINCT source_path, source_path[:4]::INT AS year,
               string_split(source_path, '/')[-1] AS source_file
        FROM {table} WHERE regexp_matches(source_path, '^[1-9][0-9]{{3}}/')
    ), months AS (
        SELECT n::INT AS number, monthname(make_date(2000, n, 1)) AS name FROM range(1, 13) t(n)
    ), words AS (
        SELECT source_path, trim(unnest(parts), '.,;:()') AS word,
               generate_subscripts(parts, 1) AS place
        FROM (SELECT *, regexp_split_to_array(upper({filename_expr}), '{WHITESPACE_PATTERN}|_|-') AS parts FROM files)
    ), found AS (
        SELECT source_path, arg_min(number, place) AS number, arg_min(name, place) AS name
        FROM words JOIN months
          ON word IN (upper(name), upper(name[:3])) OR (word = 'SEPT' AND number = 9)
        GROUP BY ALL
    )
    SELECT source_path, year, coalesce(number, 0) AS month_number,
           coalesce(name, 'Unknown') AS month_name, make_date(year, number, 1) AS disbursement_date,
           source_file
    FROM files LEFT JOIN found USING (source_path)"""


def number(expr: str, signed: bool = False) -> str:
    """Return SQL that parses a cell as a number truncated to a bigint, or null if invalid."""
    cleaned = f"replace({expr}, ',', '')" if signed else f"translate({expr}, '-,', '0')"
    pattern = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"
    groups = f"regexp_extract({trim_sql(cleaned)}, '{pattern}', ['sign', 'whole', 'part', 'power'])"
    decimal_pos = "length(n.whole) + coalesce(try_cast(n.power AS DOUBLE), 0)"
    width = f"greatest(0, least({decimal_pos}, length(n.whole || n.part) + 20))::INT"
    return f"""list_transform([{groups}], lambda n: CASE WHEN n.whole || n.part <> '' THEN
        try_cast(n.sign || '0' || rpad(n.whole || n.part, {width}, '0') AS BIGINT) END)[1]"""


def edit_distance_sql(left: str, right: str, corpus_sql: str) -> str:
    """Return SQL for the Levenshtein distance in code points between two strings.

    DuckDB counts bytes, so each character is first mapped to a single-byte one. The mapping is
    built from the strings selected by ``corpus_sql``, which must include both operands.
    """
    chars_sql = f"SELECT DISTINCT unnest(string_split(text, '')) AS letter FROM ({corpus_sql}) t(text)"
    alphabet = f"(SELECT string_agg(letter, '' ORDER BY letter) FROM ({chars_sql}))"
    ascii_chars = "array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '')"
    return f"levenshtein(translate({left}, {alphabet}, {ascii_chars}), translate({right}, {alphabet}, {ascii_chars}))"
