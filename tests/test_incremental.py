"""Tests for idempotency, late-arriving data and failure recovery in incremental jobs. All email addresses are synthetic."""

import hashlib

import pytest

from cartlake import schemas
from cartlake.incremental import bronze_runs, sql, upserts
from cartlake.incremental.backfill import LateProductBackfill
from cartlake.incremental.lakehouse import IncrementalLakehouse
from cartlake.incremental.review_masking import mask_stored_reviews
from cartlake.plans.shop import Shop
from cartlake.sources import scratch, tables
from cartlake.sources.raw import split_into_arrival_batches
from tests.support import (
    assert_matches_sql,
    make_timestamp,
    cart,
    fetched,
    file_states,
    get_final_plan,
    make_df,
    line,
    values,
)

REVIEW_RUNS_SCHEMA = f"{schemas.BRONZE['bronze_reviews']}, run_date INT"


def read_bronze_runs(spark, root, table):
    return tables.read_runs(spark, f"{root}/{table}", schemas.BRONZE[table])


def cart_feed(spark, *documents_by_day):
    rows = [
        fetched(fetch_seq, document, make_timestamp(days=day))
        for fetch_seq, (day, document) in enumerate(documents_by_day)
    ]
    return {"carts": make_df(spark, "cart_feed", rows * 2)}


def stop(*_):
    raise InterruptedError


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_day_is_appended_once(spark, tmp_path):
    root = str(tmp_path)
    feeds = cart_feed(
        spark, (0, cart(1, 7, line(1))), (1, cart(2, 7)), (2, cart(1, 7, line(2)))
    )
    assert bronze_runs.append_new_days(spark, feeds, root, 20260102)[
        "bronze_cart_items"
    ] == [20260101, 20260102]
    initial_mtimes = {
        path: mtime
        for path, mtime in file_states(root).items()
        if "run_date=" in str(path)
    }

    assert bronze_runs.append_new_days(spark, feeds, root, 20260131)[
        "bronze_cart_items"
    ] == [20260103]
    final_mtimes = file_states(root)
    assert initial_mtimes.items() <= final_mtimes.items()
    items_df = read_bronze_runs(spark, root, "bronze_cart_items")
    assert values(items_df, "run_date", "product_id") == [(20260101, 1), (20260103, 2)]

    assert not any(bronze_runs.append_new_days(spark, feeds, root, 20260131).values())
    assert file_states(root) == final_mtimes


def test_reprocessing_overwrites_only_partitions_in_range(spark, tmp_path):
    root, table = str(tmp_path), "bronze_cart_items"
    faulty_feeds = cart_feed(spark, *((day, cart(day, 7, line(0))) for day in range(4)))
    bronze_runs.append_new_days(spark, faulty_feeds, root, 20260104)
    out_of_range_dirs = [
        f"{root}/{table}/run_date={run_date}" for run_date in (20260101, 20260104)
    ]
    initial_mtimes = list(map(file_states, out_of_range_dirs))
    corrected_feeds = cart_feed(
        spark,
        (0, cart(0, 7, line(9))),
        (1, cart(1, 7, line(9), line(9))),
        (2, cart(2, 7)),
    )
    for _ in range(2):
        bronze_runs.reprocess_runs(
            spark, corrected_feeds, root, 20260102, 20260103, [table]
        )
        items = values(read_bronze_runs(spark, root, table), "run_date", "product_id")
        assert items == [(20260101, 0), (20260102, 9), (20260102, 9), (20260104, 0)]
    assert list(map(file_states, out_of_range_dirs)) == initial_mtimes


def test_reprocessing_preserves_partition_missing_from_archive(spark, tmp_path):
    root, table = str(tmp_path), "bronze_cart_header"
    bronze_runs.append_new_days(
        spark, cart_feed(spark, (0, cart(1, 7))), root, 20260101
    )
    bronze_runs.reprocess_runs(
        spark, cart_feed(spark, (1, cart(2, 7))), root, 20260101, 20260102, [table]
    )
    assert values(read_bronze_runs(spark, root, table), "run_date", "cart_id") == [
        (20260101, 1),
        (20260102, 2),
    ]


def test_as_of_snapshot_returns_latest_version_and_prunes_later_partitions(
    spark, tmp_path
):
    feed = [
        fetched(5, cart(1, 8), make_timestamp(days=1)),
        fetched(
            4, cart(1, 9, line(1)), make_timestamp(), landed_at=make_timestamp(days=2)
        ),
        fetched(6, cart(1, 10, line(1)), make_timestamp(days=3)),
    ]
    landing_df = make_df(
        spark, "landing_carts", [cart(1, 7, line(1)), cart(2, 7, line(1, quantity=3))]
    )
    bronze_runs.store_cart_history(
        landing_df, 20251231, make_df(spark, "cart_feed", feed), str(tmp_path)
    )
    # Add a corrupt file to the later partition so the query fails unless that partition is pruned.
    for partition_dir in tmp_path.glob("*/run_date=20260104"):
        (partition_dir / "part-damaged.parquet").write_bytes(b"not parquet")
    assert values(bronze_runs.carts_as_of(spark, str(tmp_path), 20260103)) == [
        (1, 20260102, 5, 8, 0.0, 0, 0),
        (2, 20251231, None, 7, 30.0, 1, 3),
    ]


def write_bronze_reviews(spark, root, *emails_by_run):
    rows = [
        {"product_id": 1, "reviewer_email": email, "run_date": run_date}
        for run_date, email in emails_by_run
    ]
    writer = (
        make_df(spark, REVIEW_RUNS_SCHEMA, rows)
        .write.mode("append")
        .partitionBy("run_date")
    )
    writer.parquet(f"{root}/bronze_reviews", compression="none")


def read_reviewer_emails(spark, root):
    return set(
        values(
            read_bronze_runs(spark, root, "bronze_reviews"),
            "run_date",
            "reviewer_email",
        )
    )


def test_stored_reviews_are_masked_exactly_once(spark, tmp_path):
    root, hash_like_email = str(tmp_path), "ab" * 32
    write_bronze_reviews(
        spark,
        root,
        (20260101, "ann@example.test"),
        (20260101, None),
        (20260102, hash_like_email),
    )
    assert mask_stored_reviews(spark, root) == [20260101, 20260102]
    assert mask_stored_reviews(spark, root) == []
    write_bronze_reviews(spark, root, (20260102, ""))
    assert mask_stored_reviews(spark, root) == [20260102]
    assert read_reviewer_emails(spark, root) == {
        (20260101, None),
        (20260101, sha256("ann@example.test")),
        (20260102, sha256(hash_like_email)),
        (20260102, sha256("")),
    }
    assert not any(b"example.test" in file.read_bytes() for file in file_states(root))


def test_reviews_stay_masked_when_runs_are_reprocessed_or_appended(spark, tmp_path):
    root = str(tmp_path)
    product = {"id": 1, "reviews": [{"reviewerEmail": "ann@example.test"}]}
    feeds = {
        "products": make_df(
            spark,
            "product_feed",
            [fetched(day, product, make_timestamp(days=day)) for day in range(2)],
        )
    }
    bronze_runs.append_new_days(spark, feeds, root, 20260101)
    mask_stored_reviews(spark, root)
    bronze_runs.reprocess_runs(
        spark, feeds, root, 20260101, 20260101, ["bronze_reviews"]
    )
    bronze_runs.append_new_days(spark, feeds, root, 20260102)
    assert read_reviewer_emails(spark, root) == {
        (run_date, sha256("ann@example.test")) for run_date in (20260101, 20260102)
    }
    assert mask_stored_reviews(spark, root) == []


def test_masking_recovers_partition_emptied_by_interrupted_overwrite(
    spark, tmp_path, monkeypatch
):
    root = str(tmp_path)
    write_bronze_reviews(
        spark, root, (20260101, "ann@example.test"), (20260102, "bo@example.test")
    )

    def truncate_partition_and_fail(df, folder):
        tables.write_table(
            df.drop("run_date").limit(0),
            tables.run_folder(folder, 20260101),
            "overwrite",
        )
        stop()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "write_runs", truncate_partition_and_fail)
        mask_stored_reviews(spark, root)
    mask_stored_reviews(spark, root)
    assert read_bronze_runs(spark, root, "bronze_reviews").count() == 2
    assert read_reviewer_emails(spark, root) == {
        (20260101, sha256("ann@example.test")),
        (20260102, sha256("bo@example.test")),
    }


@pytest.mark.parametrize("entity", ["products", "carts"])
def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path, entity
):
    shop = Shop(spark, awkward_dir)
    path = str(tmp_path)
    table, feed_name, expected_sql = {
        "products": (
            upserts.product_dimension(spark, path),
            "product_feed",
            sql.DIM_PRODUCTS_UPSERT,
        ),
        "carts": (
            upserts.order_fact(spark, path, shop.catalogue),
            "cart_feed",
            sql.FACT_ORDERS_MERGE,
        ),
    }[entity]
    table.load(getattr(shop, entity))
    early_batch, late_batch = split_into_arrival_batches(shop.raw(feed_name), 2)
    for batch in (late_batch, early_batch, late_batch):
        table.apply(batch)
    assert table.stored.changed_keys(table.stored.last_commit()).isEmpty()
    assert_matches_sql(table.read(), awkward_dir, expected_sql)


def test_pending_lines_are_backfilled_exactly_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    def make_product_batch(fetch_seq, category, day):
        return make_df(
            spark,
            "product_feed",
            [
                fetched(
                    fetch_seq, {"id": 2, "category": category}, make_timestamp(days=day)
                )
            ]
            * 2,
        )

    backfill = LateProductBackfill(spark, str(tmp_path))
    carts_df = make_df(
        spark, "landing_carts", [cart(1, 7, line(1), line(2), line(2), line(3))]
    )
    backfill.load(
        carts_df,
        make_df(spark, "bronze_products", [{"product_id": 1, "category": "known"}]),
    )
    assert values(backfill.fact.read(), "line_no") == [(1,)]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill.held, "replace", stop)
        backfill.release(make_product_batch(5, "second", day=2))
    for batch in (
        make_product_batch(5, "second", day=2),
        make_product_batch(6, "first", day=1),
        make_product_batch(4, "third", day=3),
    ):
        backfill.release(batch)
    assert values(backfill.fact.read(), "line_no", "category") == [
        (1, "known"),
        (2, "first"),
        (3, "first"),
    ]
    assert values(backfill.held.read(), "line_no", "released_at") == [
        (2, make_timestamp(days=1)),
        (3, make_timestamp(days=1)),
        (4, None),
    ]


def test_incremental_run_restates_only_affected_sales_and_retries_idempotently(
    spark, tmp_path, monkeypatch
):
    lakehouse = IncrementalLakehouse(spark, str(tmp_path))
    carts = [cart(1, 7, line(1), line(1)), cart(2, 7, line(2)), cart(3, 7, line(3))]
    products = [{"id": 1, "category": "tea"}, {"id": 2, "category": "pans"}]
    lakehouse.apply(
        {
            "carts": make_df(spark, "landing_carts", carts),
            "products": make_df(spark, "landing_products", products),
        }
    )

    recategorized = {"id": 1, "category": "coffee"}
    repriced = products[1] | {"price": 1.0}
    new_product = {"id": 3}
    updates = {
        "products": make_df(
            spark,
            "product_feed",
            map(fetched, (1, 2, 3), (recategorized, repriced, new_product)),
        )
    }
    fact_table = lakehouse.tables["fact_orders"]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fact_table, "replace", stop)
        lakehouse.apply(updates)
    assert lakehouse.apply(updates) == 1
    assert values(fact_table.read(), "cart_id", "category") == [
        (1, "coffee"),
        (1, "coffee"),
        (2, "pans"),
        (3, None),
    ]
    assert values(fact_table.changed_keys(1).distinct()) == [(1,), (3,)]
    final_mtimes = file_states(tmp_path)
    assert lakehouse.apply(updates) == 1 and file_states(tmp_path) == final_mtimes


@pytest.mark.usefixtures("as_if_large")
def test_avoids_shuffling_new_cart_documents_and_looks_up_only_unchanged_carts(
    spark, tmp_path, monkeypatch
):
    materialize = scratch.materialize
    shuffle_counts = []
    lookup_cart_ids = []

    def materialize_spy(df, *codec):
        if "products" in df.columns:
            shuffle_counts.append(get_final_plan(df).count("Exchange hashpartitioning"))
        if "line_total" in df.columns:
            lookup_cart_ids.extend(values(df, "cart_id"))
        return materialize(df, *codec)

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    lakehouse = IncrementalLakehouse(spark, str(tmp_path))
    carts_df = make_df(
        spark, "landing_carts", [cart(1, 7, line(1)), cart(2, 7, line(1))]
    )
    lakehouse.apply(
        {
            "carts": carts_df,
            "products": make_df(
                spark, "landing_products", [{"id": 1, "category": "tea"}]
            ),
        }
    )
    assert (shuffle_counts, lookup_cart_ids) == ([0], [])

    cart_updates = [
        fetched(version, cart(cart_id, 7, line(1, version)))
        for cart_id, version in [(2, 3), (2, 3), (2, 2), (None, 4)]
    ]
    recategorized_df = make_df(
        spark, "product_feed", [fetched(1, {"id": 1, "category": "coffee"})]
    )
    lakehouse.apply(
        {
            "carts": make_df(spark, "cart_feed", cart_updates),
            "products": recategorized_df,
        }
    )
    assert lookup_cart_ids == [(1,)]
    fact_df = lakehouse.tables["fact_orders"].read()
    assert values(fact_df, "cart_id", "quantity", "category") == [
        (1, 1, "coffee"),
        (2, 3, "coffee"),
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/bronze/bronze_cart_header/run_no=1"), "cart_id"
    ) == [(None,), (2,)]


def test_run_resumed_from_bronze_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch
):
    carts = [
        cart(1, 7, line(1), line(1), line(1, 2**40)),
        cart(2, None, line(1)),
        cart(None, 7, line(1)),
        cart(3, 7),
    ]
    documents = {
        "carts": make_df(spark, "landing_carts", carts),
        "products": make_df(spark, "landing_products", [(1,)]),
    }
    baseline, interrupted = (
        IncrementalLakehouse(spark, str(tmp_path / name))
        for name in ("undisturbed", "stopped")
    )
    baseline.apply(documents)
    monkeypatch.setattr(interrupted, "_store_lines", stop)
    with pytest.raises(InterruptedError):
        interrupted.apply(documents)
    assert interrupted.apply({}) == 0
    expected = values(baseline.tables["fact_orders"].read())
    assert (
        len(expected) == 3
        and values(interrupted.tables["fact_orders"].read()) == expected
    )
