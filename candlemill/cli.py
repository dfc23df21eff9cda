"""Command-line interface with one subcommand per job.

Exit codes: 0 on success (even if data quality checks failed), 1 if the run failed, and 2 for
invalid arguments or settings.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.plans import importing
from candlemill.plans.bronze import run_bronze
from candlemill.plans.daily import run_daily_pipeline, summarize_run
from candlemill.plans.gold import run_gold
from candlemill.plans.publishing import GOLD_DATASETS, export_csv, register_tables
from candlemill.plans.reporting import run_reports
from candlemill.plans.running import EmptyRun
from candlemill.plans.silver import run_backfill, run_silver
from candlemill.plans.tickers import run_enrichment
from candlemill.session import build_session
from candlemill.settings import DEFAULTS, Settings
from candlemill.sources.lake import Lake
from candlemill.sources.tables import read_table
from candlemill.streaming import STREAM_JOBS

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("candlemill").setLevel(args.log_level)
    try:
        args.job(Lake(spark or build_session(), args.lake), args)
    except EmptyRun as error:
        if error.undelivered is not None and args.failures:
            error.undelivered.write.parquet(args.failures, mode="append")
            log.info("undelivered tickers added to %s", args.failures)
        return 1
    except Exception:
        log.exception("run failed")
        return 1
    return 0


def daily(lake: Lake, args: Arguments) -> None:
    """Run bronze, silver and gold for one date."""
    responses_df, profiles_df = _read_tables(
        lake, args, "quote_responses", "ticker_profiles"
    )
    run_daily_pipeline(
        lake, responses_df, profiles_df, args.run_date, args.settings, args.resume
    )
    for name, value in summarize_run(lake, args.run_date).first().asDict().items():
        log.info("%s: %s", name, value)


def bronze(lake: Lake, args: Arguments) -> None:
    """Ingest the downloaded bars and the ticker universe for one date."""
    responses_df, profiles_df = _read_tables(
        lake, args, "quote_responses", "ticker_profiles"
    )
    run_bronze(lake, responses_df, profiles_df, [args.run_date], args.settings)


def silver(lake: Lake, args: Arguments) -> None:
    """Build one date's features from its bronze partitions."""
    run_silver(lake, args.run_date, args.settings)


def silver_from_feed(lake: Lake, args: Arguments) -> None:
    """Build one date's universe and features from a price feed instead of a download."""
    feed_df, profiles_df = _read_tables(lake, args, "price_bars", "ticker_profiles")
    bars_df = feed_df.filter(F.col("dt") <= args.run_date).withColumn(
        "dt", F.lit(args.run_date)
    )
    run_enrichment(lake, bars_df, profiles_df, [args.run_date], args.settings)
    run_silver(lake, args.run_date, args.settings, feed_df)


def backfill(lake: Lake, args: Arguments) -> None:
    """Backfill features for past dates using only the data available as of each date."""
    feed_df, profiles_df = _read_tables(lake, args, "price_bars", "ticker_profiles")
    run_backfill(lake, feed_df, profiles_df, args.run_dates, args.settings)


def gold(lake: Lake, args: Arguments) -> None:
    """Train the model, select picks, backtest and publish from one date's features."""
    run_gold(lake, args.run_date, args.settings, as_of_date=args.as_of)


def reports(lake: Lake, args: Arguments) -> None:
    """Write the reports and dashboard datasets as of one date."""
    run_reports(lake, args.run_date, args.settings)


def register(lake: Lake, args: Arguments) -> None:
    """Create or update the SQL tables of the silver and gold layers."""
    register_tables(lake, args.database, adopt=args.adopt)


def export(lake: Lake, _args: Arguments) -> None:
    """Re-export all gold partitions to CSV."""
    export_csv(lake, {dataset: lake.read(dataset) for dataset in GOLD_DATASETS})


def import_lake(lake: Lake, args: Arguments) -> None:
    """Import new partitions from an external lake and register the SQL tables."""
    source_lake = Lake(lake.spark, args.source)
    try:
        if args.rebuild:
            importing.migrate_lake(lake, source_lake, args.settings, args.refresh)
        else:
            importing.import_lake(lake, source_lake, args.refresh)
    finally:
        register_tables(lake, args.database)


def stream(lake: Lake, args: Arguments) -> None:
    """Run a streaming job until it catches up, or keep it running on a trigger interval."""
    job = STREAM_JOBS[args.name](lake, args.tables, args.settings)
    job.start(args.every, args.files_per_batch).awaitTermination()


def query(lake: Lake, args: Arguments) -> None:
    """Run a predefined query and write its result under results/ in the lake."""
    output_dir = f"{lake.root}/results/{args.query.__name__}"
    df = args.query(lake.spark, args.tables).withColumn("run", F.lit(args.run_date))
    df.write.save(
        output_dir, "parquet", "overwrite", "run", partitionOverwriteMode="dynamic"
    )
    log.info("result written to %s", output_dir)


def _query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            import_module(f"candlemill.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"no query {name} in candlemill.queries"
        ) from error


def _read_tables(lake: Lake, args: Arguments, *table_names: str) -> list[DataFrame]:
    return [read_table(lake.spark, args.tables, name) for name in table_names]


def _settings(path: str) -> Settings:
    try:
        return Settings.from_file(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    date_arg = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    flag = {"action": "store_true"}
    options = {
        "--lake": {"required": True, "help": "root of the lake, a path or URI"},
        "--settings": {
            "type": _settings,
            "default": DEFAULTS,
            "help": "TOML or JSON file",
        },
        "--log-level": {
            "default": "INFO",
            "choices": ["DEBUG", "INFO", "WARNING", "ERROR"],
        },
        "--tables": {"required": True, "help": "folder of the input tables"},
        "--run-date": {**date_arg, "default": date.today(), "help": "default: today"},
        "--run-dates": {**date_arg, "nargs": "+", "required": True},
        "--as-of": {
            **date_arg,
            "help": "day to score; default: the last one with features",
        },
        "--resume": {**flag, "help": "keep prices and features that are complete"},
        "--database": {"default": "candlemill"},
        "--source": {"required": True, "help": "root of the other lake"},
        "--refresh": {
            **flag,
            "help": "also import the partitions that the lake already has",
        },
        "--rebuild": {
            **flag,
            "help": "then run silver and gold on the newest bronze partition",
        },
        "--adopt": {
            **flag,
            "help": "include partitions that other Spark jobs have added",
        },
        "--failures": {
            "help": "folder for the undelivered tickers of a run without any bar"
        },
        "name": {"choices": sorted(STREAM_JOBS)},
        "--every": {"help": "keep running at this interval, such as '5 minutes'"},
        "--files-per-batch": {"type": int},
        "query": {"type": _query, "help": "module and name, such as picks.rank_scores"},
    }
    jobs: dict[Callable[[Lake, Arguments], None], list[str]] = {
        daily: ["--tables", "--run-date", "--resume", "--failures"],
        bronze: ["--tables", "--run-date", "--failures"],
        silver: ["--run-date"],
        silver_from_feed: ["--tables", "--run-date"],
        backfill: ["--tables", "--run-dates"],
        gold: ["--run-date", "--as-of"],
        reports: ["--run-date"],
        register: ["--database", "--adopt"],
        export: [],
        import_lake: ["--source", "--refresh", "--rebuild", "--database"],
        stream: ["name", "--tables", "--every", "--files-per-batch"],
        query: ["query", "--tables", "--run-date"],
    }
    parser = argparse.ArgumentParser(prog="candlemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, job_options in jobs.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in ("--lake", *job_options, "--settings", "--log-level"):
            subparser.add_argument(option, **options[option])
    return parser
