"""Command-line interface for loading, maintaining and querying a warehouse."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.enrichment.analysis import DEFAULT_ANALYSERS, build_dictionary_analysers
from hirelake.functions.sentiment import ScoreMode
from hirelake.functions.values import long_array_literal
from hirelake.market import queries as market_reports
from hirelake.operators.conform import to_feed_schema
from hirelake.operators.integrity import check_keys
from hirelake.operators.sampling import DEFAULT_SEED
from hirelake.plans import maintenance
from hirelake.plans.analysed_load import analyse_and_load
from hirelake.plans.backfill import backfill, count_missing_analyses
from hirelake.plans.incremental import load_new_months, summarize_progress_by_month
from hirelake.plans.load import CORRUPT_RECORDS_TABLE, LoadOptions, load_source
from hirelake.plans.repair import repair_and_publish, repair_keys
from hirelake.reports import catalog, overview, questions
from hirelake.reports import queries as standard_reports
from hirelake.runtime import start_session, write_table
from hirelake.sources.database import Database, export_warehouse, profile_columns
from hirelake.sources.exports import read_source
from hirelake.sources.store import Snapshot, TableStore
from hirelake.streaming.batches import read_feed_stream
from hirelake.streaming.loading import load_continuously
from hirelake.warehouse import Warehouse, adopt_warehouse

Command = Callable[[SparkSession, Namespace], DataFrame | None]

MAX_DISPLAY_ROWS = 60

REPORTS = {
    name: function
    for module in (standard_reports, market_reports)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _load_latest_snapshot(spark: SparkSession, args: Namespace) -> Snapshot:
    store = TableStore(spark, args.warehouse)
    if not store.has_version():
        raise FileNotFoundError(
            f"{args.warehouse} is no warehouse store; load or adopt one first"
        )
    return store.latest()


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        spark.read.schema(schemas.TEXT_ANALYSES).parquet(args.replies)
        if args.replies
        else None
    )


def _build_load_options(args: Namespace) -> LoadOptions:
    return LoadOptions(score_mode=args.score_mode, dedupe=args.dedupe)


def _adopt(spark: SparkSession, args: Namespace) -> DataFrame:
    """Initialize a warehouse from a directory of star schema tables without copying them."""
    store = adopt_warehouse(spark, args.folder, args.warehouse)
    return overview.contents(Warehouse.at(store.latest()))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load postings and, if provided, the language service responses."""
    print(
        load_source(
            spark,
            args.source,
            args.warehouse,
            _read_responses(spark, args),
            _build_load_options(args),
        )
    )


def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Run text analysis on all postings, or on a sample, and load them."""
    result = analyse_and_load(
        spark,
        args.source,
        args.warehouse,
        args.sample,
        args.seed,
        options=_build_load_options(args),
    )
    print(result.report)


def _resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load new postings in monthly batches."""
    store, (source_df, corrupt_df) = TableStore(spark, args.warehouse), read_source(
        spark, args.source
    )
    if not {"ingest_seq", "received_at"} <= set(source_df.columns):
        raise ValueError(
            "progress is kept by ingest_seq and received_at, so the source needs both"
        )
    if corrupt_df is not None:
        existing_corrupt_df = store.latest().read(
            CORRUPT_RECORDS_TABLE, or_empty=corrupt_df.schema
        )
        if not (new_corrupt_df := corrupt_df.exceptAll(existing_corrupt_df)).isEmpty():
            store.latest().commit(
                {CORRUPT_RECORDS_TABLE: existing_corrupt_df.union(new_corrupt_df)}
            )
    load_new_months(
        store,
        to_feed_schema(source_df),
        _read_responses(spark, args),
        _build_load_options(args),
    )
    return summarize_progress_by_month(store.latest()).orderBy("batch_month")


def _follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream postings from a directory of Parquet files, loading each file exactly once."""
    store = TableStore(spark, args.warehouse)
    postings = read_feed_stream(spark, args.inbox)
    analysers = DEFAULT_ANALYSERS if args.analyse else None
    load_continuously(
        postings, store, analysers, _build_load_options(args), args.every
    ).awaitTermination()
    return overview.load_summary(Warehouse.at(store.latest()))


def _delete(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete jobs, cascading to their skill links, key phrases and entities."""
    job_ids = spark.range(1).select(
        F.explode(long_array_literal(args.job_ids)).alias("job_id")
    )
    return maintenance.remove_jobs(_load_latest_snapshot(spark, args), job_ids)


def _purge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete unreferenced dimension rows."""
    return maintenance.remove_unused_dimension_rows(_load_latest_snapshot(spark, args))


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill missing sentiment, key phrases and entities for existing jobs."""
    snapshot = _load_latest_snapshot(spark, args)
    missing_analyses = backfill(
        snapshot, build_dictionary_analysers(Warehouse.at(snapshot))
    )
    return count_missing_analyses(
        missing_analyses, Warehouse.at(snapshot.store.latest())
    )


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge duplicate names and repair dangling foreign keys."""
    return repair_keys(_load_latest_snapshot(spark, args))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact tables fragmented by small batch writes."""
    print(
        "rewritten:",
        ", ".join(maintenance.compact(_load_latest_snapshot(spark, args))) or "nothing",
    )


def _stale(spark: SparkSession, args: Namespace) -> None:
    """List directories used only by old versions or aborted loads."""
    for folder in _load_latest_snapshot(spark, args).store.stale_folders(args.keep):
        print(folder)


def _check(spark: SparkSession, args: Namespace) -> None:
    """Fail if any row violates a primary, unique or foreign key constraint."""
    failed_checks = (
        check_keys(Warehouse.open(spark, args.warehouse))
        .where("violations > 0")
        .collect()
    )
    for table, constraint_type, columns, violations in sorted(failed_checks):
        print(f"{table} {constraint_type} ({columns}): {violations} rows")
    if failed_checks:
        raise ValueError(f"{len(failed_checks)} keys are violated")
    print("all keys hold")


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the star schema to the database configured in spark.hirelake.database.url."""
    warehouse = Warehouse.open(spark, args.warehouse)
    return profile_columns(export_warehouse(warehouse, Database.configured(spark)))


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Repair keys and export the star schema with all key constraints enforced."""
    return repair_and_publish(
        _load_latest_snapshot(spark, args), Database.configured(spark)
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a view, ranking or market analysis."""
    return REPORTS[args.name](spark, args.warehouse)


def _ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a natural-language question about skills, salaries, employers or locations."""
    return questions.answer_question(
        Warehouse.open(spark, args.warehouse), args.question
    ).drop("question")


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against the warehouse's tables, views and functions."""
    return catalog.run_sql(
        Warehouse.open(spark, args.warehouse), args.statement, dict(args.param)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hirelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *positional_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in ("warehouse", *positional_args):
            subparser.add_argument(argument)
        subparser.set_defaults(run=handler, output=None)
        return subparser

    add_command("adopt", _adopt, "folder")
    load_parser = add_command("load", _load, "source")
    resume_parser = add_command("resume", _resume, "source")
    for subparser in (load_parser, resume_parser):
        subparser.add_argument(
            "--replies", help="Parquet path of the language service's replies"
        )
    analyse_parser = add_command("analyse", _analyse, "source")
    analyse_parser.add_argument("--sample", type=int, help="draw this many postings")
    analyse_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    follow_parser = add_command("follow", _follow, "inbox")
    follow_parser.add_argument(
        "--analyse", action="store_true", help="analyse the text as well"
    )
    follow_parser.add_argument(
        "--every", help="keep running at an interval, such as '1 minute'"
    )
    for subparser in (load_parser, resume_parser, analyse_parser, follow_parser):
        subparser.add_argument(
            "--dedupe", action="store_true", help="store repeated listings once"
        )
        subparser.add_argument(
            "--score-mode",
            type=ScoreMode,
            default="confidence",
            help="confidence or polarity",
        )

    add_command("delete", _delete).add_argument("job_ids", type=int, nargs="+")
    add_command("purge", _purge)
    add_command("backfill", _backfill)
    add_command("repair", _repair)
    add_command("compact", _compact)
    add_command("stale", _stale).add_argument(
        "--keep", type=int, default=1, help="versions to keep"
    )
    add_command("check", _check)
    add_command("export", _export)
    add_command("publish", _publish)

    add_command("ask", _ask, "question")
    report_parser = add_command("report", _report)
    sql_parser = add_command("sql", _sql, "statement")
    report_parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="%(choices)s"
    )
    sql_parser.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    for subparser in (report_parser, sql_parser):
        subparser.add_argument(
            "--output", help="write all rows to this new Parquet path"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its result and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    try:
        result = args.run(SparkSession.getActiveSession() or start_session(), args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        logging.getLogger("hirelake").error("%s", error)
        return 1
    if result is not None:
        display_df = write_table(result, args.output) if args.output else result
        display_df.show(MAX_DISPLAY_ROWS, truncate=60)
    return 0
