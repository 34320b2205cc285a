import json
import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from cartlake.session import default_settings, run_concurrently
from cartlake.sources import catalog, landing, scratch, tables
from cartlake.sources.keyed import KeyedTable
from cartlake.sources.raw import split_into_arrival_batches
from tests.support import (
    make_timestamp,
    cart,
    fetched,
    file_states,
    get_final_plan,
    make_df,
    line,
    values,
)

ROW_SCHEMA = "key STRING, fetch_seq BIGINT, note STRING"


@pytest.fixture
def table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path / "table"), ROW_SCHEMA, ["key"])
    keyed_table.overwrite(
        make_df(
            spark,
            ROW_SCHEMA,
            [("a", None, "x"), ("a", None, "x"), ("b", 1, "y"), (None, 1, "z")],
        )
    )
    return keyed_table


def test_replace_supersedes_all_rows_per_key_without_rewriting_files(spark, table):
    before = file_states(table.path)
    table.replace(
        make_df(spark, ROW_SCHEMA, [("a", 2, "new"), ("c", 2, "added")]),
        cleared=make_df(spark, ROW_SCHEMA, [(None, 2)]),
    )
    assert values(table.read()) == [("a", 2, "new"), ("b", 1, "y"), ("c", 2, "added")]
    assert table.read(as_of=0).count() == 4
    assert before.items() <= file_states(table.path).items()


def test_failed_write_leaves_table_unchanged(spark, table):
    before = values(table.read())
    failing_df = spark.range(2, numPartitions=2).selectExpr(
        "'a' AS key", "IF(id = 1, raise_error('lost'), 'w') AS note"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert values(table.read()) == before


def test_files_without_success_marker_are_ignored_and_overwritten(spark, table):
    before = values(table.read())
    uncommitted_df = make_df(
        spark, f"{ROW_SCHEMA}, _commit BIGINT", [("b", 9, "half", 1)]
    )
    writer = uncommitted_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(f"{table.path}/0000000001-change")
    assert values(table.read()) == before
    table.replace(make_df(spark, ROW_SCHEMA, [("c", 2, "added")]))
    assert values(table.read()) == [*before, ("c", 2, "added")]


def test_numbered_commit_is_idempotent(spark, table):
    for note in ("first", "retry"):
        table.replace(make_df(spark, ROW_SCHEMA, [("b", 2, note)]), commit=1)
    assert values(table.read().filter("key = 'b'")) == [("b", 2, "first")]
    with pytest.raises(ValueError, match="another checkpoint"):
        table.replace(make_df(spark, ROW_SCHEMA, []), commit=0)


def test_compaction_preserves_rows_and_tombstone_versions(spark, table):
    table.replace(
        make_df(spark, ROW_SCHEMA, []), cleared=make_df(spark, ROW_SCHEMA, [("b", 5)])
    )
    before = values(table.read())
    table.compact()
    assert values(table.read()) == before
    assert all("0000000001-snapshot" in file for file in table.read().inputFiles())
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "0000000001-change",
        "0000000000-snapshot",
    ]
    candidates_df = make_df(
        spark, ROW_SCHEMA, [("a", -1), ("b", 4), ("b", 5), ("b", 6)]
    )
    assert values(table.newer(candidates_df), "key", "fetch_seq") == [
        ("a", -1),
        ("b", 6),
    ]


def test_read_raises_when_base_snapshot_has_expired(spark, table):
    table.replace(make_df(spark, ROW_SCHEMA, [("c", 2, "added")]))
    Path(table.path, "0000000000-snapshot", tables.SUCCESS_MARKER).unlink()
    for as_of in (None, 0):
        with pytest.raises(LookupError):
            table.read(as_of)


def test_many_commits_trigger_auto_compaction(spark, table):
    for version in range(17):
        table.replace(make_df(spark, ROW_SCHEMA, [("b", version, "again")]))
    assert len({Path(file).parent for file in table.read().inputFiles()}) < 5
    assert values(table.read(), "key", "fetch_seq") == [
        (None, 1),
        ("a", None),
        ("a", None),
        ("b", 16),
    ]


def test_small_commits_are_compacted_and_large_table_is_not_shuffled(spark, tmp_path):
    schema = "key BIGINT, fetch_seq BIGINT"
    large_table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    large_table.overwrite(
        spark.range(3_000_000).selectExpr(
            "id AS key", "-abs(xxhash64(id)) AS fetch_seq"
        )
    )
    for version in range(1, 19):
        large_table.replace(
            make_df(spark, schema, [(version % 5, version)]),
            make_df(spark, schema, [(10 + version, version)]),
        )
    live_folders = sorted(
        {Path(file).parent.name.lstrip("0") for file in large_table.read().inputFiles()}
    )
    assert live_folders == [
        "-snapshot",
        "16-fold-of-8",
        "17-change",
        "18-change",
        "8-fold-of-8",
    ]
    assert values(
        large_table.read().filter("key < 5 OR key BETWEEN 11 AND 28")
    ) == list(enumerate([15, 16, 17, 18, 14]))

    batch_df = make_df(spark, schema, [(1, 16), (12, 1), (2_999_999, 1)])
    assert values(large_table.read_keys(batch_df, as_of=10).filter("key < 99")) == [
        (1, 6)
    ]
    assert values(large_table.newer(batch_df)) == [(2_999_999, 1)]
    plan = get_final_plan(large_table.newer(batch_df))
    assert (
        re.search("BroadcastHashJoin .*LeftSemi", plan)
        and "PushedFilters: [Or(" in plan
    )
    assert "Exchange" not in plan.split("LeftSemi")[1].split("FileScan")[0]


def test_100_small_commits_compact_to_10_live_folders(spark, tmp_path):
    large_table = KeyedTable(
        spark, str(tmp_path), "key BIGINT, fetch_seq BIGINT", ["key"]
    )
    large_table.overwrite(
        spark.range(100_000).selectExpr("id AS key", "-abs(xxhash64(id)) AS fetch_seq")
    )
    for version in range(1, 101):
        large_table.replace(
            spark.range(version, version + 1, 1, 1).selectExpr(
                "id % 70 AS key", "id AS fetch_seq"
            )
        )
    live_folders = {
        Path(file).parent.name.lstrip("0") for file in large_table.read().inputFiles()
    }
    assert len(live_folders) == 10 and "64-fold-of-64" in live_folders
    assert values(large_table.read().filter("fetch_seq > 0")) == sorted(
        (version % 70, version) for version in range(31, 101)
    )
    assert large_table.read().count() == 100_000


def test_arrival_batches_contain_every_row_once_in_order(spark):
    feed_df = make_df(
        spark,
        "cart_feed",
        [fetched(seq, {"id": 1}, make_timestamp(hours=seq // 2)) for seq in range(30)],
    )
    batches = [
        values(batch_df, "fetch_seq")
        for batch_df in split_into_arrival_batches(feed_df)
    ]
    assert all(batches) and sum(batches, []) == values(feed_df, "fetch_seq")


def test_json_lines_and_multiline_layouts_yield_same_documents(spark, tmp_path):
    carts = [
        cart(1, 7, line(3)),
        cart(2, 8, line(4) | {"price": "2.5"}, total="ask us", coupon={"code": "X"}),
    ]
    for layout in ("lines", "files"):
        (tmp_path / layout / "carts").mkdir(parents=True)
    (tmp_path / "lines/carts/all.json").write_text("\n".join(map(json.dumps, carts)))
    for document in carts:
        (tmp_path / f"files/carts/cart {document['id']}.json").write_text(
            json.dumps(document, indent=2)
        )

    for layout in ("lines", "files"):
        carts_df = landing.read_documents(
            spark, str(tmp_path / layout), "carts", multi_line=layout == "files"
        )
        assert values(carts_df, "id", "userId", "total", "products.price") == [
            (1, 7, 10.0, [10.0]),
            (2, 8, None, [2.5]),
        ]
    (tmp_path / "files/carts/empty.json").touch()
    listed_files = values(
        landing.read_files(spark, str(tmp_path / "files")), "entity", "object_key"
    )
    assert listed_files == [
        ("carts", "carts/cart 1.json"),
        ("carts", "carts/cart 2.json"),
        ("carts", "carts/empty.json"),
    ]


def test_external_table_registration_is_idempotent_and_includes_all_partitions(
    spark, tmp_path
):
    schema = "note STRING, run_date INT"
    folder = str(tmp_path / "it's stored")
    tables.write_runs(
        make_df(spark, schema, [("a", 20260101), ("b", 20260102)]), folder
    )
    database = catalog.create_scratch_database(spark, "external")
    assert catalog.register_external_table(
        spark, database, "notes", folder, schema, ["run_date"]
    )
    assert not catalog.register_external_table(
        spark, database, "notes", str(tmp_path / "other"), "other INT"
    )
    assert values(spark.table(f"{database}.notes")) == [
        ("a", 20260101),
        ("b", 20260102),
    ]
    spark.sql(f"DROP TABLE {database}.notes")
    assert tables.list_run_dates(spark, folder) == {20260101, 20260102}


def test_scratch_uses_checkpoint_dir_and_scope_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = scratch.materialize(spark.range(2))
    before = set(checkpoint_dir.iterdir())
    with scratch.scope(spark):
        assert scratch.materialize(spark.range(3)).count() == 3
        run_concurrently(spark, lambda: scratch.materialize(spark.range(1)))
        assert len(set(checkpoint_dir.iterdir()) - before) == 2
    assert set(checkpoint_dir.iterdir()) == before and unscoped_df.count() == 2


def test_rejects_cluster_without_checkpoint_dir():
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(fake_session)


def test_default_settings_respect_session_config_and_revert_on_exit(spark):
    with default_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxRecordsPerFile": "5"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "5"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
