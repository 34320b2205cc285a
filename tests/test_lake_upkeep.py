"""Tests for schema inference, audited publishing, user erasure and CSV export. All personal data is synthetic."""

import csv
import gzip
import json
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartlake import cli, schemas
from cartlake.jobs import erasure, extract, inferred_load
from cartlake.jobs.erasure import erase_users
from cartlake.jobs.ingest import LandingArea, source_to_landing
from cartlake.jobs.lakehouse import Lakehouse
from cartlake.jobs.publishing import AuditedGold
from cartlake.sources import tables
from tests.support import (
    make_timestamp,
    cart,
    file_states,
    get_final_plan,
    make_df,
    line,
    response,
    values,
)


def inject_overwrite_failure(monkeypatch, path_suffix):
    """Make the next overwrite of a matching path fail after deleting the existing rows."""
    write_table = tables.write_table

    def write_or_fail(df, path, *args):
        write_table(df.limit(0) if path.endswith(path_suffix) else df, path, *args)
        if path.endswith(path_suffix):
            monkeypatch.undo()
            raise InterruptedError

    monkeypatch.setattr(tables, "write_table", write_or_fail)
    return pytest.raises(InterruptedError)


def test_schema_inference_preserves_fields_and_values(spark, tmp_path, capsys):
    bodies = [
        '{"id": 1, "Id": true, "a.b [c]": 1, "mixed": 12345678901234567.89, "blank": 1, "empty": {}, "none": null}',
        '{\n "id": 2.5,\n "mixed": {"k": 1},\n "blank": "",\n "deep": [[{"n": 99999999999999999999}, null], null]\n}',
        '{"id": 3',
    ]
    (tmp_path / "landing/carts").mkdir(parents=True)
    for i, body in enumerate(bodies):
        (tmp_path / f"landing/carts/{i}+.json").write_text(body)
    cli.main(["infer", str(tmp_path / "landing"), str(tmp_path / "out")])

    assert json.loads(capsys.readouterr().out) == {
        "carts": 2,
        "products": 0,
        "users": 0,
        "unreadable": 1,
    }
    assert sorted(pq.read_table(tmp_path / "out/carts")["mixed"].to_pylist()) == [
        "12345678901234567.89",
        '{"k": 1}',
    ]
    assert pq.read_table(tmp_path / "out/_quarantine")["object_key"].to_pylist() == [
        "carts/2+.json"
    ]
    field_stats_df = inferred_load.profile_fields(spark, str(tmp_path / "out"))
    assert values(field_stats_df, "path", "data_type", "value_count", "max_value") == [
        ("Id", "boolean", 1, None),
        ("a.b [c]", "integer", 1, 1.0),
        ("blank", "string", 2, None),
        ("deep[][].n", "integer", 1, 1e20),
        ("id", "double", 2, 2.5),
        ("mixed", "string", 2, None),
    ]


def make_star_schema(spark, user_ids, cart_ids):
    return {
        "dim_users": make_df(
            spark, "dim_users", [{"user_id": user_id} for user_id in user_ids]
        ),
        "dim_products": make_df(spark, "dim_products", []),
        "fact_orders": make_df(
            spark, "fact_orders", [{"cart_id": cart_id} for cart_id in cart_ids]
        ),
    }


def test_gold_candidate_is_published_atomically(spark, tmp_path, monkeypatch):
    gold = AuditedGold(spark, str(tmp_path / "gold"))
    gold.offer(make_star_schema(spark, range(10), [1, 2]))
    published_files = [file_states(f"{gold.root}/{table}") for table in schemas.GOLD]
    assert values(gold.offer(make_star_schema(spark, range(8), [1, 1, 2, 3]))) == [
        ("dim_products", 0, 0, 0, True, False, 0),
        ("dim_users", 0, 2, 0, False, False, 10),
        ("fact_orders", 1, 0, 1, True, False, 2),
    ]
    assert [
        file_states(f"{gold.root}/{table}") for table in schemas.GOLD
    ] == published_files

    with inject_overwrite_failure(monkeypatch, "gold/fact_orders"):
        gold.offer(make_star_schema(spark, range(9), [1, 2, 3]))
    assert [gold.read(table).count() for table in schemas.GOLD] == [9, 0, 3]
    gold.finish()
    assert tables.read_table(spark, gold.root, "fact_orders").count() == 3


def test_erasure_removes_pii_preserves_totals_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    def make_user(user_id, name):
        return {"id": user_id, "firstName": name, "email": f"{name}@example.test"}

    def make_review(name):
        return {
            "rating": 4,
            "reviewerName": name,
            "reviewerEmail": f"{name}@example.test",
        }

    lake = Lakehouse(spark, str(tmp_path / "lake"))
    reviewed_product = {
        "id": 1,
        "reviews": [
            make_review("Gone"),
            make_review("Gone2"),
            None,
            make_review("Kept"),
        ],
        "undeclared": [0.1],
    }
    batches = [
        [
            response(1, "users", [make_user(7, "Gone"), make_user(8, "Kept")]),
            response(2, "products", [reviewed_product]),
            response(3, "carts", [cart(100, 7, line(1)), cart(101, 8, line(1))]),
            response(4, "users", [make_user(7, "Gone")], status=206),
        ],
        [response(5, "users", [make_user(7, "Gone2")])],
    ]
    for day, responses in enumerate(batches):
        source_to_landing(
            make_df(spark, "api_responses", responses), lake.folder("landing")
        )
        Lakehouse(spark, lake.root, mask_review_emails=bool(day)).build(20260101 + day)

    erasure_requests_df = make_df(spark, "user_id BIGINT", [(7,), (7,), (None,)])
    with inject_overwrite_failure(monkeypatch, "lake/gold/fact_orders"):
        erase_users(lake.root, erasure_requests_df)
    erase_users(lake.root, erasure_requests_df)

    for path in file_states(lake.root):
        assert "Gone" not in str(
            pq.read_table(path).to_pylist()
            if path.suffix == ".parquet"
            else path.read_bytes()
        )
    assert values(lake.table("fact_orders"), "cart_id", "user_id") == [
        (100, -1),
        (101, 8),
    ]
    assert values(lake.table("bronze_user_locations"), "user_id") == [(8,), (8,)]
    assert (
        lake.table("bronze_reviews")
        .filter("product_rating = 4 AND reviewer_email IS NULL")
        .count()
        == 4
    )
    anonymized_review = {"rating": 4, "reviewerName": None, "reviewerEmail": None}
    documents_by_id = dict(
        values(
            LandingArea(spark, lake.folder("landing")).documents.read(),
            "id",
            "document",
        )
    )
    assert json.loads(documents_by_id[1]) == reviewed_product | {
        "reviews": [anonymized_review, anonymized_review, None, make_review("Kept")]
    }
    assert json.loads(documents_by_id[100]) == cart(
        100, -1, line(1)
    ) and documents_by_id.keys() == {1, 8, 100, 101}


@pytest.mark.parametrize(("suffix", "opened"), [(".txt", open), (".gz", gzip.open)])
def test_erasure_stages_carts_as_gzip_without_shuffle_and_preserves_format(
    spark, tmp_path, monkeypatch, suffix, opened
):
    carts_dir = tmp_path / "landing/carts"
    carts_dir.mkdir(parents=True)
    with opened(carts_dir / f"part-0{suffix}", "wt") as file:
        file.write('{"id":1,"userId":7}\n{"id":2,"userId":8}\n')
    original_write = erasure._ErasureTarget.write
    plans = []

    def write_or_fail(target, df, path, *args, **kwargs):
        if path == target.path:
            df.select("document").limit(0).write.mode("overwrite").text(path)
            raise InterruptedError
        plans.append(get_final_plan(df))
        original_write(target, df, path, *args, **kwargs)

    erasure_requests_df = make_df(spark, "user_id BIGINT", [(7,)])
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(erasure._ErasureTarget, "write", write_or_fail)
        erase_users(str(tmp_path), erasure_requests_df)
    assert {
        part_file.suffix for part_file in tmp_path.glob("_erasing/landing/carts/part-*")
    } == {".gz"}
    assert "Exchange hashpartitioning" not in plans[0]

    erase_users(str(tmp_path), erasure_requests_df)
    assert not list(tmp_path.glob("_erasing/**/part-*"))
    (part_file,) = carts_dir.glob("part-*")
    with opened(part_file, "rt") as file:
        assert (part_file.suffix, file.read()) == (
            suffix,
            '{"id":1,"userId":-1}\n{"id":2,"userId":8}\n',
        )


def test_extract_round_trips_values_and_is_readable_as_standard_csv(spark, tmp_path):
    titles = [
        None,
        "",
        "null",
        *map(
            "".join,
            product(['"', ",", "\\", "\n", "\r", " ", "\0", "#", "李"], repeat=3),
        ),
    ]
    sales = [
        {"cart_id": cart_id, "title": title, "line_total": 0.1 * cart_id}
        for cart_id, title in enumerate(titles)
    ]
    gold_dir = str(tmp_path / "gold")
    extract_dir = str(tmp_path / "extract")
    for table in schemas.GOLD:
        tables.write_table(
            make_df(spark, table, sales if table == "fact_orders" else []),
            f"{gold_dir}/{table}",
        )
    for _ in range(2):
        extract.export_sales(
            gold_dir,
            make_df(
                spark,
                "cart_dates",
                [(0, make_timestamp()), (0, make_timestamp(days=1))],
            ),
            extract_dir,
        )

    actual = values(
        extract.read_extract(spark, extract_dir), "cart_id", "title", "line_total"
    )
    assert actual == [tuple(sale.values()) for sale in sales]
    exported_titles = {}
    for path in Path(extract_dir).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            exported_titles |= {
                int(record["cart_id"]): record["title"]
                for record in csv.DictReader(file)
            }
    assert exported_titles == {
        cart_id: title or "" for cart_id, title in enumerate(titles)
    }
