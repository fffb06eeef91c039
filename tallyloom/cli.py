"""Load, repair and query monthly allocation reports from the command line."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyloom import presets
from tallyloom.operators.ingest import AUDIT_SCHEMA
from tallyloom.operators.manifest import discover_files, partition_inventory
from tallyloom.plans.incremental import IncrementalLoad
from tallyloom.plans.load import reload_year, run_load
from tallyloom.plans.maintenance import deduplicate_table, upsert_reports
from tallyloom.plans.precheck import NothingToLoad, check_source
from tallyloom.plans.scan import extract_sheet_rows
from tallyloom.queries.catalog import all_queries
from tallyloom.session import build_session
from tallyloom.sinks.catalog import ManagedTable
from tallyloom.sinks.parquet import ParquetTable, save_table
from tallyloom.sinks.publish import WRITE_MODES
from tallyloom.sinks.warehouse import WarehouseTable
from tallyloom.sources.files import Archive, FolderTree, ReportSource, pack_files
from tallyloom.sources.tables import read_table, register_views, table_path
from tallyloom.spec import DEDUCTIONS, INCOME, ReportSpec

logger = logging.getLogger("tallyloom")

_REPORT_SPECS = {"income": INCOME, "deductions": DEDUCTIONS}
_REPAIR_FLAGS = {
    "strip_extension": "also find a month that touches the suffix, as in '2020 April.xlsx'",
    "keep_signs": "read '-500' as minus 500",
    "repair_names": "accept names one typing slip away from exactly one state",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code: 1 if there was nothing to load, otherwise 0."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run in (_load, _recover) and not (
        args.warehouse or args.table or args.managed_table
    ):
        parser.error("give at least one of --warehouse, --table and --managed-table")
    if args.run is _load and args.key is not None and args.mode != "append":
        parser.error("--key needs --mode append")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except NothingToLoad as exc:
        logger.error("Nothing was written: %s", exc)
        return 1
    return 0


def _inventory(spark: SparkSession, args: Namespace) -> None:
    """Show which year folders exist and how many workbooks each contains."""
    precheck = check_source(spark, _build_source(args), args.years)
    present_years = [year for year in args.years if year not in precheck.missing_years]
    inventory = partition_inventory(precheck.files, args.years, present_years)
    inventory.orderBy("year").show(len(args.years))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load all workbooks, trying the given targets in order until a write succeeds."""
    spec = _build_spec(args)
    run_load(
        _build_source(args),
        *_load_lookup_tables(spark, args),
        _build_targets(args, spec),
        spec=spec,
        mode=args.mode,
        key=args.key,
        audit_sink=_build_audit_sink(args),
    )


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Complete an interrupted write so that its rows are visible to external readers."""
    for target in _build_targets(args, _REPORT_SPECS[args.sheet]):
        target.recover(spark)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally append workbooks that no previous refresh has processed."""
    job = IncrementalLoad.at(args.folder, _build_spec(args))
    logger.info(
        "%s",
        job.refresh(_build_source(args), *_load_lookup_tables(spark, args))
        or "No new workbooks",
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Watch for new workbooks and load each exactly once."""
    job = IncrementalLoad.at(args.folder, _build_spec(args))
    for result in filter(
        None,
        job.watch(
            _build_source(args), *_load_lookup_tables(spark, args), args.interval
        ),
    ):
        logger.info("%s", result)


def _reload_year(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one year of a Parquet table by reloading that year's folder."""
    spec = _build_spec(args)
    table = ParquetTable(args.table, spec.table_schema)
    lookups = _load_lookup_tables(spark, args)
    reload_year(
        _build_source(args),
        *lookups,
        table,
        args.year,
        spec=spec,
        audit_sink=_build_audit_sink(args),
    )


def _scan(spark: SparkSession, args: Namespace) -> None:
    """Scan a folder tree into a data folder's report_files and sheet_rows for checks and merges."""
    files = check_source(spark, FolderTree(args.base), args.years).files
    archive = pack_files(files, table_path(args.data_dir, "report_files"))
    workbooks = discover_files(archive.listing(spark, args.years).files, args.years)
    sheet_rows = extract_sheet_rows(
        workbooks, table_path(args.data_dir, "unreadable_files")
    )
    save_table(sheet_rows, table_path(args.data_dir, "sheet_rows"))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a data folder's sheet rows into a Parquet table, keeping the latest report version."""
    spec = _build_spec(args)
    sheet_rows = read_table(spark, args.data_dir, "sheet_rows")
    upsert_reports(
        ParquetTable(args.table, spec.table_schema),
        sheet_rows,
        *_load_lookup_tables(spark, args),
        spec,
    )


def _deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Remove exact duplicate rows from a Parquet table."""
    deduplicate_table(
        spark, ParquetTable(args.table, _REPORT_SPECS[args.sheet].table_schema)
    )


def _init(spark: SparkSession, args: Namespace) -> None:
    """Initialize a data folder with the built-in states and terms of office."""
    presets.default_states(spark).write.parquet(
        table_path(args.data_dir, "beneficiaries")
    )
    presets.default_terms(spark).write.parquet(
        table_path(args.data_dir, "administrations")
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a data folder."""
    _output_result(all_queries()[args.name](spark, args.data_dir), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the tables of a data folder."""
    register_views(spark, args.data_dir)
    _output_result(spark.sql(args.statement), args)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_source(args: Namespace) -> ReportSource:
    return Archive(args.base) if args.archive else FolderTree(args.base)


def _build_spec(args: Namespace) -> ReportSpec:
    repair_options = {name: getattr(args, name) for name in _REPAIR_FLAGS}
    return replace(_REPORT_SPECS[args.sheet], years=tuple(args.years), **repair_options)


def _load_lookup_tables(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    members = (
        spark.read.parquet(args.states)
        if args.states
        else presets.default_states(spark)
    )
    terms = (
        spark.read.parquet(args.terms) if args.terms else presets.default_terms(spark)
    )
    return members, terms


def _build_targets(
    args: Namespace, spec: ReportSpec
) -> list[WarehouseTable | ParquetTable | ManagedTable]:
    targets = [
        args.warehouse and WarehouseTable(*args.warehouse),
        args.table and ParquetTable(args.table, spec.table_schema),
        args.managed_table and ManagedTable(args.managed_table, args.managed_format),
    ]
    return [target for target in targets if target]


def _build_audit_sink(args: Namespace) -> ParquetTable | None:
    return (
        ParquetTable(args.audit, AUDIT_SCHEMA, partition_by=()) if args.audit else None
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_adders: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, years=INCOME.years)
        for add_options in option_adders:
            add_options(subparser)
        return subparser

    add_command("init", _init).add_argument("data_dir")
    add_command("inventory", _inventory, _add_source_options, _add_year_option)

    load_parser = add_command(
        "load",
        _load,
        _add_source_options,
        _add_year_option,
        _add_repair_options,
        _add_audit_option,
    )
    _add_target_options(load_parser)
    load_parser.add_argument("--mode", choices=WRITE_MODES, default="overwrite")
    load_parser.add_argument(
        "--key", help="names an append, so that running it again adds nothing"
    )
    add_command("recover", _recover, _add_sheet_option, _add_target_options)

    refresh_parser = add_command(
        "refresh", _refresh, _add_source_options, _add_year_option, _add_repair_options
    )
    refresh_parser.add_argument(
        "folder", help="holds the rows and the ledger of handled files"
    )

    watch_parser = add_command(
        "watch", _watch, _add_source_options, _add_year_option, _add_repair_options
    )
    watch_parser.add_argument(
        "folder", help="holds the rows and the ledger of handled files"
    )
    watch_parser.add_argument(
        "--interval", type=float, help="in seconds (default: stop once caught up)"
    )

    reload_parser = add_command(
        "reload-year",
        _reload_year,
        _add_source_options,
        _add_repair_options,
        _add_audit_option,
    )
    reload_parser.add_argument("year", type=int)
    reload_parser.add_argument("table")

    add_command("scan", _scan, _add_base_option, _add_year_option).add_argument(
        "data_dir"
    )

    merge_parser = add_command("merge", _merge, _add_year_option, _add_repair_options)
    merge_parser.add_argument("data_dir")
    merge_parser.add_argument("table")

    add_command("deduplicate", _deduplicate, _add_sheet_option).add_argument("table")

    query_parser = add_command("query", _query, _add_output_options)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of those below"
    )
    query_parser.add_argument("data_dir")
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {query_fn.__doc__}" for name, query_fn in all_queries().items()
    )

    sql_parser = add_command("sql", _sql, _add_output_options)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("data_dir")
    return parser


def _add_base_option(parser: ArgumentParser) -> None:
    parser.add_argument("base", help="the folder that holds the year folders")


def _add_source_options(parser: ArgumentParser) -> None:
    _add_base_option(parser)
    parser.add_argument(
        "--archive", action="store_true", help="base is a Parquet table of files"
    )


def _add_year_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--years", type=int, nargs="+", metavar="YEAR", help="default: %(default)s"
    )


def _add_sheet_option(parser: ArgumentParser) -> None:
    parser.add_argument("--sheet", choices=_REPORT_SPECS, default="income")


def _add_repair_options(parser: ArgumentParser) -> None:
    _add_sheet_option(parser)
    parser.add_argument(
        "--states", metavar="PATH", help="Parquet state list (default: built in)"
    )
    parser.add_argument(
        "--terms", metavar="PATH", help="Parquet terms of office (likewise)"
    )
    for name, help_text in _REPAIR_FLAGS.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=help_text
        )


def _add_target_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", nargs=2, metavar=("JDBC_URL", "TABLE"), help="tried first"
    )
    parser.add_argument(
        "--table", metavar="PATH", help="a Parquet folder, tried second"
    )
    parser.add_argument(
        "--managed-table", metavar="NAME", help="a catalog table, tried last"
    )
    parser.add_argument("--managed-format", default="parquet", metavar="FORMAT")


def _add_audit_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--audit", metavar="PATH", help="where to record each file's outcome"
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="PATH", help="write all rows to a new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
