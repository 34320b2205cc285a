"""Test that bucketed bronze tables yield the same silver rows with fewer shuffles. All users and carts are synthetic."""

import json
import re
from pathlib import Path

import pytest

from cartlake import schemas
from cartlake.incremental.review_masking import mask_stored_reviews
from cartlake.jobs import layers
from cartlake.jobs.journal import RunJournal
from cartlake.jobs.lakehouse import Lakehouse
from cartlake.plans import silver
from cartlake.sources import buckets, tables
from tests.support import cart, line, settings, values

RUN_DATE = 20260101

# Two landing files per entity, with interleaved IDs. One file has a duplicate ID, and both have documents with no ID.
LANDING_FILES = {
    "carts": [
        [
            cart(3, 7, line(1), line(1)),
            cart(1, 8, line(2)),
            cart(1, 8, line(9)),
            cart(None, 7, line(1)),
        ],
        [
            cart(2, 7, line(2)),
            cart(4, None, line(1)),
            cart(0, 7),
            cart(None, 7, line(2)),
        ],
    ],
    "products": [
        [
            {"id": 1, "reviews": [{"rating": 4}]},
            {"id": 1, "reviews": [{"rating": 1}]},
            {"id": 3},
            {"reviews": [None]},
        ],
        [{"id": 2, "category": "tea", "reviews": [None]}, {"reviews": [{"rating": 5}]}],
    ],
    "users": [
        [
            {"id": 7, "age": 30},
            {"id": 7, "company": {"name": "Teapot"}},
            {"id": 9},
            {"age": 50},
        ],
        [
            {"id": 8, "email": "ann@example.test", "address": {"city": "Oslo"}},
            {"age": 60},
        ],
    ],
}
EXPECTED_SILVER_ROW_COUNTS = {
    "silver_user_profiles": 10,
    "silver_products": 3,
    "silver_orders": 7,
}

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def lakehouse(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "the shop's 100% lake"))


def load_bronze(lakehouse, landing_files=LANDING_FILES, mode="overwrite", journal=None):
    for entity, files in landing_files.items():
        entity_dir = Path(lakehouse.folder("landing"), entity)
        entity_dir.mkdir(parents=True, exist_ok=True)
        for file_index, documents in enumerate(files):
            (entity_dir / f"{file_index}.json").write_text(
                "\n".join(map(json.dumps, documents))
            )
    layer_dirs = map(lakehouse.folder, ("landing", "bronze"))
    layers.landing_to_bronze(
        lakehouse.spark, *layer_dirs, RUN_DATE, mode=mode, journal=journal
    )


def run_and_verify_silver(lakehouse, how="inner"):
    """Run the silver job, check its output against non-bucketed joins, and return its row counts."""
    layer_dirs = map(lakehouse.folder, ("bronze", "silver"))
    row_counts = layers.bronze_to_silver(
        lakehouse.spark, *layer_dirs, run_date=RUN_DATE, mode="overwrite", how=how
    )
    for table, (inputs, transform) in silver.TABLES.items():
        actual_df = lakehouse.spark.read.parquet(
            f"{lakehouse.folder('silver')}/{table}"
        )
        expected_df = transform(*map(lakehouse.table, inputs), how)
        assert (actual_df.dtypes, values(actual_df)) == (
            expected_df.dtypes,
            values(expected_df),
        )
    return row_counts


def test_silver_shuffles_only_for_catalogue_join(spark, lakehouse, monkeypatch):
    shuffle_counts = {}
    write_table = tables.write_table
    initial_tables = spark.catalog.listTables("default")

    def write_and_count_shuffles(df, folder, *args, **kwargs):
        shuffle_counts[Path(folder).name] = (
            df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        )
        write_table(df, folder, *args, **kwargs)

    load_bronze(lakehouse)
    monkeypatch.setattr(tables, "write_table", write_and_count_shuffles)
    assert run_and_verify_silver(lakehouse) == EXPECTED_SILVER_ROW_COUNTS
    assert shuffle_counts == {
        "silver_user_profiles": 0,
        "silver_products": 0,
        "silver_orders": 2,
    }
    assert spark.catalog.listTables("default") == initial_tables


@pytest.mark.parametrize("how", ["inner", "left"])
def test_cart_lines_shuffle_only_join_key_when_catalogue_cannot_be_broadcast(
    spark, lakehouse, capsys, how
):
    load_bronze(lakehouse)
    inputs = buckets.read_cobucketed_tables(
        spark,
        lakehouse.folder("bronze"),
        silver.TABLES["silver_orders"].inputs,
        RUN_DATE,
    )
    with settings(spark, buckets.JOIN_SETTINGS):
        silver.orders(*inputs, how).explain("formatted")
    exchange_inputs = " ".join(
        re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    )
    line_columns = lakehouse.table("bronze_cart_items").columns
    assert [
        name for name in line_columns if re.search(rf"\b{name}#", exchange_inputs)
    ] == ["product_id"]


def test_reviews_join_to_products_after_masking_rewrite(spark, lakehouse):
    load_bronze(lakehouse)
    assert mask_stored_reviews(spark, lakehouse.folder("bronze")) == [RUN_DATE]
    assert run_and_verify_silver(lakehouse) == EXPECTED_SILVER_ROW_COUNTS


def test_left_joins_keep_unmatched_rows(lakehouse):
    load_bronze(lakehouse)
    assert run_and_verify_silver(lakehouse, "left") == {
        "silver_user_profiles": 12,
        "silver_products": 6,
        "silver_orders": 9,
    }


def test_duplicate_ids_join_across_landing_files(lakehouse):
    load_bronze(
        lakehouse,
        {
            entity: [first_file[:1], first_file[:1]]
            for entity, (first_file, _) in LANDING_FILES.items()
        },
    )
    assert run_and_verify_silver(lakehouse) == {
        "silver_user_profiles": 8,
        "silver_products": 2,
        "silver_orders": 16,
    }


def test_rows_appended_to_bucketed_run_join_with_existing_rows(lakehouse):
    load_bronze(lakehouse)
    load_bronze(lakehouse, mode="append")
    assert run_and_verify_silver(lakehouse) == {
        "silver_user_profiles": 80,
        "silver_products": 6,
        "silver_orders": 56,
    }


def test_resume_with_different_input_partitioning_preserves_all_rows(spark, lakehouse):
    class FailingJournal(RunJournal):
        def build(self, table, write):
            if table in (
                "bronze_cart_header",
                "bronze_reviews",
                "bronze_user_companies",
            ):
                raise InterruptedError
            return super().build(table, write)

    with pytest.raises(InterruptedError):
        load_bronze(
            lakehouse, journal=FailingJournal(spark, lakehouse.journal(RUN_DATE).folder)
        )
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        load_bronze(lakehouse, journal=lakehouse.journal(RUN_DATE, resume=True))
    assert run_and_verify_silver(lakehouse) == EXPECTED_SILVER_ROW_COUNTS


def test_writes_one_bucket_per_task_and_preserves_empty_table_schema(spark, lakehouse):
    with settings(spark, {"spark.sql.files.minPartitionNum": "6"}):
        load_bronze(
            lakehouse,
            {entity: [[{"id": i}] for i in range(6)] for entity in schemas.ENTITIES},
        )
    part_files = Path(lakehouse.folder("bronze"), "bronze_users").rglob("*.parquet")
    assert sorted(
        int(file.name.split(".")[0].rpartition("_")[2]) for file in part_files
    ) == list(range(6))
    items_df = spark.read.parquet(
        tables.run_folder(f"{lakehouse.folder('bronze')}/bronze_cart_items", RUN_DATE)
    )
    assert (items_df.dtypes, items_df.count()) == (
        lakehouse.table("bronze_cart_items").dtypes,
        0,
    )
