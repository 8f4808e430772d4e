"""The command line. Each command runs one job, and a failure gives a non-zero exit status."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from touchline.catalog import all_queries
from touchline.changes.team_mart import IncrementalTeamMart
from touchline.deliveries.files import read_folder_lines
from touchline.deliveries.refresh import refresh_from_folder
from touchline.forecasts.backtest import MODELS, run_backtest
from touchline.functions.teams import SCOPES, TEAM_ALIASES
from touchline.models.marts import MARTS, TEAMS_MART, sort_for_display
from touchline.models.reports import listing
from touchline.models.staging import Rules, stage_matches
from touchline.plans.backfill import MatchesByYear
from touchline.plans.build import STANDARD_MODELS, TABLES, VIEWS, build
from touchline.plans.controls import inventory
from touchline.plans.dashboard import control_rows, export_dashboard, write_datasets
from touchline.plans.database import DatabaseWarehouse
from touchline.plans.gate import gated_build
from touchline.plans.load import load
from touchline.plans.refresh import refresh
from touchline.plans.sample import write_sample
from touchline.quality.constraints import KeyTestsFailed, require_keys
from touchline.quality.validation import validate
from touchline.schemas import RAW_TABLES, SCHEMAS
from touchline.session import session_builder
from touchline.sources import files
from touchline.sources.arrivals import read_parquet_stream
from touchline.sources.database import Database
from touchline.sources.warehouse import (
    BRONZE,
    DEFAULT_NAMESPACE,
    GOLD,
    LAYERS,
    Warehouse,
)
from touchline.streaming import live
from touchline.streaming.ingest import CsvIngestStream
from touchline.streaming.marts import (
    MatchUpdateStream,
    TeamPerformanceStream,
    TopScorersStream,
)

# Each streaming job, the table whose rows it watches for, and the raw tables that it needs at rest.
STREAMS = {
    "files": (CsvIngestStream, None, ()),
    "teams": (TeamPerformanceStream, "matches", ("tournaments",)),
    "scorers": (TopScorersStream, "goals", ("matches", "tournaments")),
    "updates": (MatchUpdateStream, "match_updates", ("matches",)),
    "goals": (live.GoalStream, "goal_feed", ()),
    "windows": (live.WindowCountStream, "goal_feed", ()),
    "scores": (live.ScoreStream, "goal_feed", ()),
    "bursts": (live.BurstStream, "goal_feed", ()),
    "revocations": (live.RevocationStream, "goal_feed", ()),
}

_FOLDER_ARG_HELP = {
    "source": "the folder to read from",
    "target": "the warehouse's folder",
    "output": "the folder that the job writes to",
}


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    namespaces = {layer: getattr(args, layer) for layer in LAYERS}
    return Warehouse(spark, args.target, namespaces, args.namespace)


def _get_database_warehouse(spark: SparkSession, args: Namespace) -> DatabaseWarehouse:
    schemas = {layer: getattr(args, f"{layer}_schema") for layer in LAYERS}
    return DatabaseWarehouse(spark, Database.from_session(spark), schemas)


def _read_raw_tables(
    spark: SparkSession, args: Namespace, *names: str
) -> dict[str, DataFrame]:
    return {name: _get_warehouse(spark, args).read(BRONZE, name) for name in names}


def _get_rules(args: Namespace) -> Rules:
    return Rules(
        args.scope, ({} if args.no_default_aliases else TEAM_ALIASES) | dict(args.alias)
    )


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the raw tables with a folder's four CSV files."""
    return load(args.source, _get_warehouse(spark, args), run_id=args.run_id)


def _build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Define the staging views and replace the marts."""
    warehouse = _get_warehouse(spark, args)
    build(warehouse, args.select, _get_rules(args), args.run_id)
    return inventory(warehouse, args.select)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load, then build."""
    warehouse = _get_warehouse(spark, args)
    refresh(args.source, warehouse, _get_rules(args), args.run_id)
    return inventory(warehouse, [*RAW_TABLES, *STANDARD_MODELS])


def _gate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine the raw rows that break a key test, and replace the marts from the rest."""
    return gated_build(_get_warehouse(spark, args), _get_rules(args), args.run_id)


def _deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh from one folder of untidy files per delivery, and list those lacking."""
    return refresh_from_folder(
        args.source, _get_warehouse(spark, args), _get_rules(args), args.run_id
    )


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the dashboard's datasets from the stored marts."""
    return export_dashboard(_get_warehouse(spark, args), args.output)


def _export_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the dashboard's datasets from the marts in the database."""
    return control_rows(
        write_datasets(_get_database_warehouse(spark, args).read_marts(), args.output)
    )


def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print a stored mart in display order."""
    return listing(args.mart, _get_warehouse(spark, args).read(GOLD, args.mart))


def _check(spark: SparkSession, args: Namespace) -> None:
    """Test the raw tables' keys, and fail if any test does."""
    try:
        require_keys(_read_raw_tables(spark, args, *RAW_TABLES))
    except KeyTestsFailed as failure:
        raise SystemExit(str(failure)) from None


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split the raw matches into a clean table and a quarantine."""
    tables = _read_raw_tables(spark, args, "matches", "tournaments")
    return (
        validate(**tables, warehouse=_get_warehouse(spark, args))
        .groupBy("verdict")
        .count()
    )


def _update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a batch of match updates to a match table and its team mart."""
    tables = _read_raw_tables(spark, args, "matches", "tournaments")
    mart = IncrementalTeamMart(args.output, tables["tournaments"])
    mart.start(tables["matches"])
    mart.apply(
        args.batch, spark.read.schema(SCHEMAS["match_updates"]).parquet(args.source)
    )
    return sort_for_display(TEAMS_MART, mart.read())


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the staged matches by year, or rebuild the recent years of such a table."""
    staged = stage_matches(
        **_read_raw_tables(spark, args, "matches", "tournaments"), with_year=True
    )
    table = MatchesByYear(spark, args.output)
    if files.exists(spark, args.output):
        table.backfill(staged, args.from_year, args.load_no)
    else:
        table.create(staged, args.load_no)
    return table.summary().orderBy("year")


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the raw tables and all models in the database set by spark.touchline.jdbc.url."""
    _get_database_warehouse(spark, args).replace(
        _read_raw_tables(spark, args, *RAW_TABLES)
    )
    return _build_database(spark, args)


def _build_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the models in the database from the raw tables that it already holds."""
    warehouse = _get_database_warehouse(spark, args)
    warehouse.build(rules=_get_rules(args))
    return warehouse.inventory(STANDARD_MODELS)


def _sample(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy a share of the editions, with all their rows, to a new data folder."""
    return write_sample(
        _read_raw_tables(spark, args, *RAW_TABLES), args.output, args.share
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save a match model, and report its accuracy on later years."""
    run_backtest(
        args.model,
        **_read_raw_tables(spark, args, "matches", "tournaments"),
        folder=args.output,
    )
    return spark.read.parquet(f"{args.output}/accuracy")


def _stream(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a streaming job on the files that arrive in a folder."""
    create, watched, at_rest = STREAMS[args.job]
    job = create(spark, args.output, **_read_raw_tables(spark, args, *at_rest))
    limit = {"maxBytesPerTrigger": str(args.batch_bytes)}
    if watched:
        stream = read_parquet_stream(spark, args.source, SCHEMAS[watched], **limit)
    else:
        stream = read_folder_lines(spark, args.source, streaming=True, **limit)
    job.run(stream, args.interval, args.source)
    # There is no result until the first file has arrived.
    with suppress(FileNotFoundError):
        return job.read()


def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a ready-made query on a folder of Parquet tables."""
    result = all_queries()[args.name](spark, args.data_dir)
    return result.write.parquet(args.output) if args.output else result


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="touchline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable, *folders: str, builds: bool = False) -> ArgumentParser:
        name = job.__name__[1:].replace("_", "-")
        added = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        added.set_defaults(command=job)
        added.add_argument(
            "--rows", type=int, default=50, help="how many result rows to print"
        )
        for folder in folders:
            added.add_argument(folder, help=_FOLDER_ARG_HELP[folder])
        if "target" in folders:
            added.add_argument(
                "--namespace", default=DEFAULT_NAMESPACE, help="for unnamed layers"
            )
            for layer in LAYERS:
                added.add_argument(f"--{layer}", metavar="NAMESPACE")
        if job in (_publish, _build_database, _export_database):
            for layer in LAYERS:
                added.add_argument(
                    f"--{layer}-schema", help="the layer's schema in the database"
                )
        elif builds or job is _load:
            added.add_argument(
                "--run-id", help="give a failed run's id again to resume it"
            )
        if builds:
            added.add_argument("--scope", choices=SCOPES, default="men")
            added.add_argument("--no-default-aliases", action="store_true")
            added.add_argument(
                "--alias",
                nargs=2,
                action="append",
                default=[],
                metavar=("OLD_NAME", "NEW_NAME"),
            )
        return added

    command(_load, "source", "target")
    command(_build, "target", builds=True).add_argument(
        "--select", nargs="+", choices=[*VIEWS, *TABLES], default=STANDARD_MODELS
    )
    command(_refresh, "source", "target", builds=True)
    command(_gate, "target", builds=True)
    command(_deliveries, "source", "target", builds=True)
    command(_export, "target", "output")
    command(_show, "target").add_argument("mart", choices=MARTS)
    command(_check, "target")
    command(_validate, "target")
    command(_update, "source", "target", "output").add_argument(
        "--batch", required=True
    )
    backfill = command(_backfill, "target", "output")
    backfill.add_argument("--from-year", type=int, required=True)
    backfill.add_argument("--load-no", type=int, required=True)
    command(_publish, "target", builds=True)
    command(_build_database, builds=True)
    command(_export_database, "output")
    command(_sample, "target", "output").add_argument(
        "--share", type=float, default=0.1
    )
    command(_train, "target", "output").add_argument(
        "--model", choices=MODELS, required=True
    )
    stream = command(_stream, "source", "target", "output")
    stream.add_argument("--job", choices=STREAMS, required=True)
    stream.add_argument(
        "--interval", help="such as '1 minute'; by default, stop when up to date"
    )
    stream.add_argument("--batch-bytes", type=int, default=100 << 30)
    query = command(_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "data_dir", help="a folder with <table>.parquet for each input table"
    )
    query.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, and print the first rows of its report."""
    args = _parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("touchline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    report = args.command(spark, args)
    if report is not None:
        report.show(args.rows, truncate=False)
