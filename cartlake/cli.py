"""Run the lakehouse's jobs, streams and reports from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime, timezone
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from cartlake import schemas
from cartlake.functions.dates import run_date_start
from cartlake.incremental import bronze_runs, review_masking, upserts
from cartlake.incremental.backfill import LateProductBackfill
from cartlake.incremental.lakehouse import IncrementalLakehouse
from cartlake.jobs import erasure, extract, inferred_load, ingest, landing_files, layers
from cartlake.jobs.lakehouse import Lakehouse
from cartlake.jobs.publishing import AuditedGold
from cartlake.plans.shop import Shop
from cartlake.quality.carts import quarantine_invalid_carts
from cartlake.session import start_session
from cartlake.sources import scratch, tables
from cartlake.sources.landing import read_files
from cartlake.sources.raw import FEED_BY_ENTITY, read_feeds
from cartlake.streaming.activity import HourlyCarts, ShopperSessions
from cartlake.streaming.layers import CartsToBronze, MaskedProfiles, ResponsesToLanding
from cartlake.streaming.revenue import CategoryRevenue
from cartlake.streaming.stock import StockAlerts

Options = argparse.Namespace


def _public_functions(*modules: str) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(f"cartlake.{module}"), inspect.isfunction
        )
        if function.__module__ == f"cartlake.{module}" and not name.startswith("_")
    }


QUERIES = _public_functions(
    *(
        f"{package}.queries"
        for package in (
            "plans",
            "jobs",
            "reports",
            "quality",
            "incremental",
            "streaming",
            "learning",
        )
    )
)
REPORT_QUERIES = {
    name: report
    for name, report in _public_functions(
        *(
            f"reports.{subject}"
            for subject in (
                "sales",
                "customers",
                "products",
                "reviews",
                "baskets",
                "estimates",
            )
        )
    ).items()
    if name in QUERIES
}
STREAMS = {
    "landing": ResponsesToLanding,
    "bronze-carts": CartsToBronze,
    "profiles": MaskedProfiles,
    "hourly-carts": HourlyCarts,
    "sessions": ShopperSessions,
}
STREAMS_WITH_CATALOGUE = {
    "category-revenue": CategoryRevenue,
    "stock-alerts": StockAlerts,
}


def _read(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(schemas.RAW[table]).parquet(path)


def _write_or_show(result_df: DataFrame, options: Options) -> None:
    if options.output:
        tables.write_table(result_df, options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _ingest(spark: SparkSession, options: Options) -> dict:
    """Ingest saved API responses into the landing area as JSON documents."""
    responses_df = _read(spark, "api_responses", options.responses)
    return asdict(
        ingest.source_to_landing(responses_df, options.landing, options.strict)
    )


def _publish(spark: SparkSession, options: Options) -> None:
    """Publish the documents stored by a stream to the landing JSON directories."""
    ingest.LandingArea(spark, options.landing).publish()


def _compact(spark: SparkSession, options: Options) -> dict:
    """Compact single-document files into JSON Lines under a new root."""
    return {
        "documents": landing_files.compact(
            read_files(spark, options.files), options.landing
        ).count()
    }


def _bronze(spark: SparkSession, options: Options) -> dict:
    """Flatten, cast and mask landing documents into bronze tables."""
    return layers.landing_to_bronze(
        spark,
        options.landing,
        options.bronze,
        options.run_date,
        mode=options.mode,
        multi_line=options.multi_line,
        mask_review_emails=options.mask_review_emails,
        skip_unreadable=options.skip_unreadable,
    )


def _silver(spark: SparkSession, options: Options) -> dict:
    """Join bronze tables into silver profiles, rated products and orders."""
    return layers.bronze_to_silver(
        spark,
        options.bronze,
        options.silver,
        run_date=options.run_date,
        mode=options.mode,
        how=options.join,
    )


def _gold(spark: SparkSession, options: Options) -> dict:
    """Rebuild the gold star schema from silver."""
    return layers.silver_to_gold(spark, options.silver, options.gold)


def _refresh(spark: SparkSession, options: Options) -> dict:
    """Build every layer from saved API responses and register the gold tables."""
    responses_df = _read(spark, "api_responses", options.responses)
    lakehouse = Lakehouse(spark, options.root, options.mask_review_emails)
    return asdict(
        lakehouse.refresh(
            responses_df, options.run_date, options.database, options.strict
        )
    )


def _resume(spark: SparkSession, options: Options) -> None:
    """Resume an interrupted run without rebuilding its completed tables."""
    lakehouse = Lakehouse(spark, options.root, options.mask_review_emails)
    lakehouse.resume(options.run_date)
    lakehouse.register_gold(options.database)


def _infer(spark: SparkSession, options: Options) -> dict:
    """Load landing data into typed tables, inferring schemas from all documents."""
    return inferred_load.load_landing(
        spark, options.landing, options.tables, options.json_lines
    )


def _catalog(spark: SparkSession, options: Options) -> None:
    """Register every layer's tables in the catalog and refresh their partitions and files."""
    Lakehouse(spark, options.root).sync_catalog(options.database)


def _promote(spark: SparkSession, options: Options) -> dict:
    """Promote a candidate star schema to gold, unless its ID loss exceeds the threshold."""
    candidate_tables = {
        table: tables.read_table(spark, options.candidate, table)
        for table in schemas.GOLD
    }
    audit_df = AuditedGold(spark, options.gold).offer(
        candidate_tables, options.allowed_loss
    )
    return {row.table_name: row.asDict() for row in audit_df.collect()}


def _erase(spark: SparkSession, options: Options) -> dict:
    """Erase users from every layer, given a Parquet table of `user_id` values."""
    return {
        "rewritten_folders": erasure.erase_users(
            options.root, spark.read.parquet(options.users)
        )
    }


def _export(spark: SparkSession, options: Options) -> None:
    """Export all sales as a flat CSV, overwriting the previous extract."""
    extract.export_sales(
        options.gold, _read(spark, "cart_dates", options.cart_dates), options.extract
    )


def _update(spark: SparkSession, options: Options) -> dict:
    """Apply new feed documents to an incremental lakehouse, bootstrapping from landing if needed."""
    lakehouse = IncrementalLakehouse(spark, options.root)
    if lakehouse.tables["fact_orders"].last_commit() < 0:
        lakehouse.apply(
            {
                entity: Shop(spark, options.data).landed(entity)
                for entity in schemas.ENTITIES
            }
        )
    return {"run": lakehouse.apply(read_feeds(spark, options.data))}


def _append(spark: SparkSession, options: Options) -> dict:
    """Append missing daily partitions to bronze from the feeds."""
    return bronze_runs.append_new_days(
        spark, read_feeds(spark, options.data), options.bronze, options.through
    )


def _reprocess(spark: SparkSession, options: Options) -> None:
    """Rebuild a range of bronze runs from the feeds."""
    bronze_runs.reprocess_runs(
        spark,
        read_feeds(spark, options.data),
        options.bronze,
        options.first,
        options.last,
    )


def _mask_reviews(spark: SparkSession, options: Options) -> dict:
    """Hash the email addresses in stored bronze reviews."""
    return {"rewritten_runs": review_masking.mask_stored_reviews(spark, options.bronze)}


def _merge(spark: SparkSession, options: Options) -> dict:
    """Upsert an entity's feed into its gold table, bootstrapping from landing if needed."""
    shop = Shop(spark, options.data)
    table = {
        "users": upserts.user_dimension(spark, options.table),
        "products": upserts.product_dimension(spark, options.table),
        "carts": upserts.order_fact(spark, options.table, shop.catalogue),
    }[options.name]
    if table.stored.last_commit() < 0:
        table.load(shop.landed(options.name))
    table.apply(shop.raw(FEED_BY_ENTITY[options.name]))
    return {
        "rows_written": table.stored.read_change(table.stored.last_commit()).count()
    }


def _backfill(spark: SparkSession, options: Options) -> dict:
    """Backfill pending cart lines whose product has arrived in the feed."""
    shop = Shop(spark, options.data)
    backfill = LateProductBackfill(spark, options.root)
    if min(backfill.fact.last_commit(), backfill.held.last_commit()) < 0:
        backfill.load(shop.carts, shop.catalogue)
    backfill.release(shop.raw("product_feed"))
    return {"lines_waiting": backfill.held.read().filter("released_at IS NULL").count()}


def _validate(spark: SparkSession, options: Options) -> dict:
    """Validate carts and quarantine those with missing fields or inconsistent totals."""
    return {
        "broken_carts": quarantine_invalid_carts(
            Shop(spark, options.data).carts, options.sound, options.quarantine
        ).count()
    }


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on an input directory of Parquet files."""
    if options.name in STREAMS:
        job = STREAMS[options.name](spark, options.root)
    elif options.lakehouse:
        catalogue_df = Lakehouse(spark, options.lakehouse).current("catalogue")
        job = STREAMS_WITH_CATALOGUE[options.name](spark, options.root, catalogue_df)
    else:
        raise SystemExit(f"{options.name} needs --lakehouse for its product catalogue")
    job.run(options.inbox, options.interval)


def _report(spark: SparkSession, options: Options) -> None:
    """Run a report on an existing lakehouse."""

    def read_input_table(name: str) -> DataFrame:
        if name != "cart_dates":
            return Lakehouse(spark, options.root).current(name)
        if not options.cart_dates:
            raise SystemExit(
                f"{options.name} needs --cart-dates, because carts carry no date"
            )
        return _read(spark, name, options.cart_dates)

    # A report's required parameters are named after its input tables.
    report = REPORT_QUERIES[options.name]
    input_tables = [
        name
        for name, param in inspect.signature(report).parameters.items()
        if param.default is param.empty
    ]
    _write_or_show(report(*map(read_input_table, input_tables)), options)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a named query (table, report, check or model) on a directory of raw tables."""
    _write_or_show(QUERIES[options.name](spark, options.data), options)


def run_date(text: str) -> int:
    return int(f"{run_date_start(int(text)):%Y%m%d}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str, action: Callable, *paths: str, choices: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(action=action)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(choices)
            )
        for path in paths:
            subparser.add_argument(path, help="path or URI")
        return subparser

    landing = add_command("ingest", _ingest, "responses", "landing")
    add_command("publish", _publish, "landing")
    add_command("compact", _compact, "files", "landing")
    bronze = add_command("bronze", _bronze, "landing", "bronze")
    silver = add_command("silver", _silver, "bronze", "silver")
    add_command("gold", _gold, "silver", "gold")
    refresh = add_command("refresh", _refresh, "responses", "root")
    resume = add_command("resume", _resume, "root")
    infer = add_command("infer", _infer, "landing", "tables")
    catalog = add_command("catalog", _catalog, "root")
    promote = add_command("promote", _promote, "candidate", "gold")
    add_command("erase", _erase, "users", "root")
    add_command("export", _export, "gold", "cart_dates", "extract")
    add_command("update", _update, "data", "root")
    append = add_command("append", _append, "data", "bronze")
    reprocess = add_command("reprocess", _reprocess, "data", "bronze")
    add_command("mask-reviews", _mask_reviews, "bronze")
    add_command("merge", _merge, "data", "table", choices=schemas.ENTITIES)
    add_command("backfill", _backfill, "data", "root")
    add_command("validate", _validate, "data", "sound", "quarantine")
    stream = add_command(
        "stream", _stream, "inbox", "root", choices=[*STREAMS, *STREAMS_WITH_CATALOGUE]
    )
    report = add_command("report", _report, "root", choices=sorted(REPORT_QUERIES))
    query = add_command("query", _query, "data", choices=sorted(QUERIES))
    for command, registry in ((report, REPORT_QUERIES), (query, QUERIES)):
        command.epilog = "\n".join(
            f"{name}: {inspect.getdoc(func).splitlines()[0]}"
            for name, func in registry.items()
        )

    date_kwargs = {"type": run_date, "metavar": "YYYYMMDD"}
    for command in (landing, refresh):
        command.add_argument(
            "--strict", action="store_true", help="fail on any status other than 200"
        )
    for command in (bronze, refresh):
        command.add_argument(
            "--run-date",
            default=f"{datetime.now(timezone.utc):%Y%m%d}",
            help="default: today",
            **date_kwargs,
        )
    for command in (bronze, silver):
        command.add_argument(
            "--mode", choices=["append", "overwrite"], default="append"
        )
    for command in (bronze, refresh, resume):
        command.add_argument(
            "--mask-review-emails",
            action="store_true",
            help="also hash the addresses on reviews",
        )
    for command in (refresh, resume, catalog):
        command.add_argument(
            "--database", default="gold", help="where to register the tables"
        )
    for command in (report, query):
        command.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="rows to print without --output"
        )
    for command, flag in (
        (resume, "--run-date"),
        (append, "--through"),
        (reprocess, "--first"),
        (reprocess, "--last"),
    ):
        command.add_argument(flag, required=True, **date_kwargs)
    bronze.add_argument(
        "--multi-line",
        action="store_true",
        help="each file is one, possibly pretty-printed, document",
    )
    bronze.add_argument(
        "--skip-unreadable",
        action="store_true",
        help="count unreadable text instead of stopping",
    )
    infer.add_argument(
        "--json-lines",
        action="store_true",
        help="each line is a document, not each file",
    )
    promote.add_argument(
        "--allowed-loss",
        type=float,
        default=0.1,
        help="the share of ids that a table may lose",
    )
    silver.add_argument("--run-date", help="read this bronze run only", **date_kwargs)
    silver.add_argument(
        "--join",
        choices=["inner", "left"],
        default="inner",
        help="left keeps unmatched rows",
    )
    stream.add_argument(
        "--interval",
        help="keep running, such as '1 minute'; default: drain the inbox and stop",
    )
    stream.add_argument(
        "--lakehouse", help="root of the lakehouse whose products are the catalogue"
    )
    report.add_argument("--cart-dates", help="the checkout log, for reports over time")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    spark = start_session(f"cartlake {options.command}")
    with scratch.scope(spark):
        summary = options.action(spark, options)
    if summary is not None:
        print(json.dumps(summary))
