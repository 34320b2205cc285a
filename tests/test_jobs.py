"""Tests for layer jobs, end-to-end runs and SQL models. All personal data is synthetic."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from cartlake import schemas
from cartlake.jobs import layers
from cartlake.jobs.ingest import FailedResponseError, source_to_landing
from cartlake.jobs.journal import RunJournal
from cartlake.jobs.lakehouse import Lakehouse
from cartlake.jobs.models import Model, build_models, check_models
from cartlake.quality.census import compute_table_stats
from cartlake.sources import catalog
from tests.support import cart, file_states, make_df, line, response, values

RESPONSES = [
    response(
        1,
        "users",
        [
            {
                "id": 7,
                "firstName": "Ann",
                "lastName": "Lee",
                "age": 30,
                "email": "ann@example.test",
            }
        ],
    ),
    response(
        2,
        "products",
        [
            {"id": 1, "reviews": [{"rating": 4, "reviewerEmail": "ann@example.test"}]},
            {"id": 2},
        ],
    ),
    response(3, "carts", [cart(100, 7, line(1), line(2), line(3))]),
]
ROW_COUNTS_AFTER_ONE_RUN = dict(
    zip(schemas.TABLES, [1, 3, 2, 1, 1, 1, 1, 1, 1, 2, 1, 1, 2])
)


@pytest.fixture
def lakehouse(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    source_to_landing(
        make_df(spark, "api_responses", RESPONSES), lake.folder("landing")
    )
    return lake


def get_row_counts(lakehouse, table_names=schemas.TABLES):
    return dict(
        values(
            compute_table_stats({name: lakehouse.table(name) for name in table_names}),
            "table_name",
            "row_count",
        )
    )


def test_append_jobs_preserve_history_and_gold_is_overwritten(spark, lakehouse):
    landing, bronze, silver, gold = map(
        lakehouse.folder, ("landing", "bronze", "silver", "gold")
    )
    assert layers.landing_to_bronze(spark, landing, bronze, 20260101) == {
        "carts": 1,
        "products": 2,
        "users": 1,
    }
    first_run_files = file_states(bronze)
    layers.landing_to_bronze(spark, landing, bronze, 20260102, mask_review_emails=True)
    assert first_run_files.items() <= file_states(bronze).items()
    assert sorted(
        len(email)
        for (email,) in values(lakehouse.table("bronze_reviews"), "reviewer_email")
    ) == [16, 64]
    parquet_file = next(
        Path(bronze, "bronze_users/run_date=20260102").glob("*.parquet")
    )
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "SNAPPY"

    fanout_counts = {
        "silver_user_profiles": 8,
        "silver_products": 2,
        "silver_orders": 16,
    }
    assert layers.bronze_to_silver(spark, bronze, silver) == fanout_counts
    layers.silver_to_gold(spark, silver, gold)
    layers.bronze_to_silver(spark, bronze, silver, run_date=20260102)
    layers.silver_to_gold(spark, silver, gold)
    assert get_row_counts(lakehouse, schemas.GOLD) == {
        "dim_users": 9,
        "dim_products": 3,
        "fact_orders": 18,
    }


def test_bronze_uses_snappy_and_downstream_layers_use_zstd(lakehouse):
    lakehouse.build(20260101)
    for layer, codec in {"bronze": "SNAPPY", "silver": "ZSTD", "gold": "ZSTD"}.items():
        footers = map(
            pq.read_metadata, Path(lakehouse.folder(layer)).rglob("*.parquet")
        )
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {codec}


def test_bronze_load_scans_each_entity_once(spark, lakehouse, monkeypatch):
    landing, bronze = map(lakehouse.folder, ("landing", "bronze"))
    read_spy = Mock(wraps=layers.read_documents)
    write_tables = layers._write_tables

    def truncate_landing_then_write(*args):
        for entity in schemas.ENTITIES:
            (part_file,) = Path(landing, entity).rglob("part-*")
            part_file.write_text("")
        return write_tables(*args)

    monkeypatch.setattr(layers, "read_documents", read_spy)
    monkeypatch.setattr(layers, "_write_tables", truncate_landing_then_write)
    layers.landing_to_bronze(spark, landing, bronze, 20260101)
    assert read_spy.call_count == 3
    assert get_row_counts(lakehouse, schemas.BRONZE) == {
        name: ROW_COUNTS_AFTER_ONE_RUN[name] for name in schemas.BRONZE
    }


def test_malformed_json_lines_are_not_loaded_into_bronze(spark, lakehouse):
    landing, bronze = map(lakehouse.folder, ("landing", "bronze"))
    Path(landing, "carts/pretty.json").write_text('{\n  "id": 1,\n  "userId": 7\n}')
    with pytest.raises(layers.UnreadableLandingError, match="pretty.json"):
        layers.landing_to_bronze(spark, landing, bronze, 20260101)
    assert not Path(bronze).exists()
    assert (
        layers.landing_to_bronze(
            spark, landing, bronze, 20260101, skip_unreadable=True
        )["carts"]
        == 1
    )
    assert values(lakehouse.table("bronze_cart_header"), "cart_id") == [(100,)]
    assert values(
        spark.read.parquet(f"{bronze}/{layers.UNREADABLE}/run_date=20260101"), "texts"
    ) == [(4,)]


def test_catalog_tables_reflect_runs_after_registration(spark, lakehouse):
    database = catalog.create_scratch_database(spark, "lake")
    lakehouse.build(20260101)
    lakehouse.sync_catalog(database)
    assert values(spark.table(f"{database}.bronze_users"), "run_date") == [(20260101,)]
    lakehouse.refresh(
        make_df(spark, "api_responses", [response(4, "carts", [cart(100, 7)])]),
        20260102,
        database,
    )
    assert values(spark.table(f"{database}.bronze_users"), "run_date") == [
        (20260101,),
        (20260102,),
    ]
    assert spark.table(f"{database}.silver_orders").isEmpty()
    files_before = file_states(lakehouse.root)
    lakehouse.sync_catalog(database)
    assert file_states(lakehouse.root) == files_before


def test_refresh_is_idempotent_and_updates_gold_catalog_tables(spark, tmp_path):
    lakehouse = Lakehouse(spark, str(tmp_path))
    database = catalog.create_scratch_database(spark, "gold")
    for _ in range(2):
        lakehouse.refresh(
            make_df(spark, "api_responses", RESPONSES), 20260101, database
        )
        assert get_row_counts(lakehouse) == ROW_COUNTS_AFTER_ONE_RUN
        assert spark.table(f"{database}.fact_orders").count() == 2
    lakehouse.refresh(
        make_df(spark, "api_responses", [response(4, "carts", [cart(100, 7)])]),
        20260102,
        database,
    )
    assert spark.table(f"{database}.fact_orders").count() == 0
    assert spark.table(f"{database}.dim_users").count() == 1


@pytest.mark.parametrize("stopped_in", ["bronze_reviews", "silver_orders", "dim_users"])
def test_interrupted_run_resumes_without_rebuilds_or_duplicates(
    spark, lakehouse, stopped_in
):
    class FailingJournal(RunJournal):
        def build(self, table, write):
            if table == stopped_in:
                write()
                raise InterruptedError
            return super().build(table, write)

    journal = FailingJournal(spark, lakehouse.journal(20260101).folder)
    with pytest.raises(InterruptedError):
        lakehouse.build(20260101, journal)
    table_dirs = {
        table: Path(lakehouse.folder(layer), table)
        for table, layer in schemas.LAYER_OF.items()
    }
    # Simulate a truncated Parquet file so that any job reading the incomplete table fails.
    next(table_dirs[stopped_in].rglob("*.parquet")).with_name(
        "part-cut-off.parquet"
    ).write_bytes(b"PAR1")
    completed_table_files = {
        table: file_states(table_dirs[table]) for table in journal.finished()
    }
    assert set(
        schemas.LAYERS[schemas.LAYER_OF[stopped_in]]
    ) - completed_table_files.keys() == {stopped_in}

    lakehouse.resume(20260101)
    assert get_row_counts(lakehouse) == ROW_COUNTS_AFTER_ONE_RUN
    assert {
        table: file_states(table_dirs[table]) for table in completed_table_files
    } == completed_table_files


def test_resume_raises_if_refresh_failed_during_ingest(spark, lakehouse):
    with pytest.raises(FailedResponseError):
        lakehouse.refresh(
            make_df(spark, "api_responses", [response(9, "carts", status=500)]),
            20260101,
            "unused",
            True,
        )
    with pytest.raises(RuntimeError, match="refresh"):
        lakehouse.resume(20260101)


def test_journal_is_not_resumed_after_another_run_starts(spark, tmp_path):
    lakehouse = Lakehouse(spark, str(tmp_path))
    lakehouse.journal(20260101).build("silver_orders", lambda: 0)
    assert lakehouse.journal(20260101, resume=True).finished() == {"silver_orders"}
    lakehouse.journal(20260102)
    assert lakehouse.journal(20260101, resume=True).finished() == set()


def test_models_are_built_in_dependency_order_and_replaced(spark):
    id_checks = {"id": ["unique", "not_null"]}
    models = [
        Model("large", "SELECT id FROM {doubled} WHERE id > 1", tests=id_checks),
        Model(
            "doubled",
            "SELECT id FROM {numbers} UNION ALL SELECT nullif(id, 2) FROM {numbers}",
            "table",
            id_checks,
        ),
    ]
    spark.range(3).createOrReplaceTempView("model_numbers")
    database = catalog.create_scratch_database(spark, "models")
    for _ in range(2):
        build_models(spark, models, database, {"numbers": "model_numbers"})
    assert spark.catalog.getTable(f"{database}.large").tableType == "VIEW"
    assert values(
        check_models(spark, models, database),
        "model",
        "test",
        "row_count",
        "failures",
        "passed",
    ) == [
        ("doubled", "not_null", 6, 1, False),
        ("doubled", "unique", 6, 2, False),
        ("large", "not_null", 1, 0, True),
        ("large", "unique", 1, 0, True),
    ]


@pytest.mark.parametrize(
    ("sql", "problem"),
    [("SELECT * FROM {lost}", "unknown"), ("SELECT * FROM {own}", "cycle")],
)
def test_rejects_models_with_unknown_or_cyclic_dependencies(spark, sql, problem):
    with pytest.raises(ValueError, match=problem):
        build_models(spark, [Model("own", sql)], "never_created", {})
