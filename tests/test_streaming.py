"""Streaming job tests for out-of-order data, duplicates and crash recovery. All PII and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartlake.plans.landing import with_check_value
from cartlake.plans.shop import Shop
from cartlake.sources import tables
from cartlake.streaming import sql
from cartlake.streaming.activity import HourlyCarts, ShopperSessions
from cartlake.streaming.layers import CartsToBronze, MaskedProfiles, ResponsesToLanding
from cartlake.streaming.revenue import CategoryRevenue
from cartlake.streaming.stock import StockAlerts
from tests.support import (
    assert_matches_sql,
    make_timestamp,
    cart,
    fetched,
    make_df,
    line,
    records,
    run_sql,
    values,
)

EXPECTED_SQL_BY_JOB = {
    ResponsesToLanding: sql.STREAM_RESPONSES_TO_LANDING,
    CartsToBronze: sql.STREAM_CARTS_TO_BRONZE,
    MaskedProfiles: sql.STREAM_MASKED_PROFILES,
    HourlyCarts: sql.STREAM_HOURLY_CARTS,
    CategoryRevenue: sql.STREAM_CATEGORY_REVENUE,
    StockAlerts: sql.STREAM_STOCK_ALERTS,
    ShopperSessions: sql.STREAM_SHOPPER_SESSIONS,
}


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(spark, inbox):
    def append_and_run(job, *rows):
        make_df(spark, job.feed, rows).write.mode("append").parquet(inbox)
        job.run(inbox)
        return job.read()

    return append_and_run


@pytest.fixture
def catalogue(spark):
    products = [
        {"product_id": 1, "category": "tea", "quantity_in_stock": 5},
        {"product_id": 2},
    ]
    return make_df(spark, "bronze_products", products)


def crash_before_checkpoint(job, inbox, monkeypatch):
    """Run the job's second micro-batch so that its output is written but not committed to the checkpoint."""
    if isinstance(job, CartsToBronze):
        job.run(inbox)
        for commit_file in Path(job.root).glob("_checkpoints/*/commits/*1*"):
            commit_file.unlink()
        return
    original_write_table = tables.write_table

    def write_and_crash(df, folder, mode):
        original_write_table(df, folder, mode)
        if folder.endswith("-change"):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(tables, "write_table", write_and_crash)
        job.run(inbox)


@pytest.mark.parametrize("kind", EXPECTED_SQL_BY_JOB)
def test_output_matches_sql_after_reordering_duplicates_and_crash(
    spark, awkward_dir, root, inbox, monkeypatch, kind
):
    static_dfs = (
        [Shop(spark, awkward_dir).catalogue]
        if kind in (CategoryRevenue, StockAlerts)
        else []
    )
    feed = pq.read_table(f"{awkward_dir}/{kind.feed}.parquet")
    shuffled_indices = random.Random(2).sample(range(feed.num_rows), feed.num_rows)
    for batch_id in range(3):
        pq.write_table(
            feed.take(shuffled_indices[batch_id::3] + shuffled_indices[:15]),
            f"{inbox}/{batch_id}.parquet",
        )
        if batch_id == 1:
            crash_before_checkpoint(kind(spark, root, *static_dfs), inbox, monkeypatch)
        kind(spark, root, *static_dfs).run(inbox)

    result_df = kind(spark, root, *static_dfs).read()
    if kind is ResponsesToLanding:
        result_df = with_check_value(result_df)
    expected_sql = EXPECTED_SQL_BY_JOB[kind]
    assert_matches_sql(
        result_df.select(run_sql(awkward_dir, expected_sql).column_names),
        awkward_dir,
        expected_sql,
    )


def test_cart_without_lines_produces_header(spark, root, deliver):
    job = CartsToBronze(spark, root)
    assert deliver(
        job, fetched(1, cart(1, 7), make_timestamp(), landed_at=make_timestamp(days=3))
    ).isEmpty()
    assert values(job.headers(), "cart_id", "run_date") == [(1, 20260104)]


def test_sensitive_fields_do_not_leak_to_profiles_or_state_store(spark, root, deliver):
    secrets = {
        "email": "secret@example.test",
        "password": "secret",
        "bank": {"iban": "secret"},
    }
    output = str(
        records(
            deliver(
                MaskedProfiles(spark, root),
                fetched(1, {"id": 1, "firstName": "Ann"} | secrets),
            )
        )
    )
    checkpoint = f"{root}/_checkpoints/profiles"
    state = str(
        [
            spark.read.load(checkpoint, "statestore", operatorId=operator_id).collect()
            for operator_id in (0, 1)
        ]
    )
    assert "Ann" in output and "Ann" in state
    assert "secret" not in output + state


def test_cart_update_retracts_previous_revenue(spark, root, deliver, catalogue):
    job = CategoryRevenue(spark, root, catalogue)
    assert values(deliver(job, fetched(1, cart(1, 7, line(1), line(1))))) == [
        ("tea", 2, 1, 2, 20.0, 20.0)
    ]
    assert values(deliver(job, fetched(3, cart(1, 7, line(2, percent=50.0))))) == [
        (None, 1, 1, 1, 10.0, 5.0)
    ]
    assert values(deliver(job, fetched(5, cart(1, 7)))) == []
    assert values(deliver(job, fetched(4, cart(1, 7, line(1))))) == []


def test_late_version_recomputes_stock_alerts(spark, root, deliver, catalogue):
    job = StockAlerts(spark, root, catalogue)
    columns = ("fetch_seq", "alert", "previous_stock")
    assert values(deliver(job, fetched(20, {"id": 1, "stock": 0})), *columns) == [
        (20, "sold_out", 5)
    ]
    assert values(deliver(job, fetched(10, {"id": 1, "stock": -1})), *columns) == [
        (10, "sold_out", 5)
    ]


def test_in_order_versions_skip_earlier_log_partitions(spark, root, deliver, catalogue):
    job = StockAlerts(spark, root, catalogue)
    deliver(job, fetched(1, {"id": 1, "stock": 0}))
    # Add a corrupt file so that any batch reading this partition fails.
    Path(root, "readings/batch=0/part-damaged.parquet").write_bytes(b"not parquet")
    assert values(deliver(job, fetched(2, {"id": 1, "stock": 3})), "alert") == [
        ("restocked",),
        ("sold_out",),
    ]


def test_late_event_recomputes_only_adjacent_sessions(spark, root, deliver):
    job = ShopperSessions(spark, root)
    deliver(
        job,
        *(
            fetched(day, cart(day, 1), make_timestamp(days=day, hours=12))
            for day in range(5)
        ),
    )
    # Corrupt a day partition between the late and on-time events so that any batch reading it fails.
    (
        sorted(Path(root, "events").glob("day=*/*"))[2] / "part-damaged.parquet"
    ).write_bytes(b"not parquet")
    late_event = fetched(8, cart(8, 1), make_timestamp(hours=12, minutes=30))
    on_time_event = fetched(9, cart(9, 1), make_timestamp(days=9))
    assert values(deliver(job, late_event, on_time_event), "documents") == [
        (1,)
    ] * 5 + [(2,)]
    assert values(job.sessions.changed_keys(1).distinct(), "session_start") == [
        (make_timestamp(hours=12),),
        (make_timestamp(days=9),),
    ]


def test_late_event_merges_two_sessions(spark, root, deliver):
    job = ShopperSessions(spark, root)
    assert (
        deliver(
            job,
            fetched(1, cart(1, 7), make_timestamp()),
            fetched(3, cart(1, 7, line(1)), make_timestamp(hours=1)),
        ).count()
        == 2
    )
    assert values(deliver(job, fetched(2, cart(2, 7), make_timestamp(minutes=30)))) == [
        (7, make_timestamp(), make_timestamp(hours=1), 3, 2, 10.0)
    ]


def test_job_resumes_with_live_data_after_replay(spark, root, inbox, deliver):
    archived_rows = [
        fetched(seq, cart(seq, 7), make_timestamp(minutes=seq)) for seq in range(3)
    ]
    job = HourlyCarts(spark, root).replay(
        make_df(spark, "cart_feed", archived_rows), inbox, deliveries=2
    )
    assert values(
        deliver(job, archived_rows[0], fetched(9, cart(1, 8))),
        "documents",
        "carts",
        "shoppers",
    ) == [(4, 3, 2)]


def test_running_query_processes_new_files(spark, root, inbox):
    job = HourlyCarts(spark, root)
    (query,) = job.start(inbox, interval="100 milliseconds")
    try:
        for seq in (1, 2):
            make_df(spark, "cart_feed", [fetched(seq, cart(seq, 7))]).write.mode(
                "append"
            ).parquet(inbox)
            query.processAllAvailable()
            assert values(job.read(), "documents") == [(seq,)]
    finally:
        query.stop()
