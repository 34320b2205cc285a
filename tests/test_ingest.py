"""Tests for API response ingestion and landing file compaction. Malformed bodies are synthetic."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from cartlake.jobs import landing_files
from cartlake.jobs.ingest import (
    FailedResponseError,
    IngestReport,
    LandingArea,
    source_to_landing,
)
from tests.support import make_timestamp, file_states, make_df, response, values


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def land(spark, root):
    return lambda *responses, **options: source_to_landing(
        make_df(spark, "api_responses", responses), root, **options
    )


@pytest.fixture
def saved_files(spark):
    rows = [
        ("users/1.json", "users", make_timestamp(), '{"id": 1, "age": 30}'),
        (
            "users/copy of 1.json",
            "users",
            make_timestamp(hours=1),
            '{\n  "id": 1,\n  "age": "31",\n  "note": null\n}',
        ),
        ("users/2.json", "users", make_timestamp(), '{"id": 2, "ag'),
        ("users/3.json", "users", make_timestamp(), '{"age": 33}'),
    ]
    return make_df(spark, "landing_files", rows)


def landed(root, entity):
    lines = [
        line
        for file in Path(root, entity).rglob("part-*")
        for line in file.read_text().splitlines()
    ]
    return sorted(map(json.loads, lines), key=lambda document: document["id"])


def test_ingest_preserves_documents_and_reports_errors(spark, root, land):
    document = {
        "id": 2**53 + 1,
        "title": "two\nlines \U0001f642",
        "brand": None,
        "new": {"deep": [0.1, "7", True]},
    }
    report = land(
        response(1, "products", [document, None, {"title": "no id"}]),
        response(2, "users", [{"id": 5}], status=206),
        response(3, "users", body='{"users": [{"id": 6}'),
        response(3, "users", body='{"users": [{"id": 6}'),
    )
    assert report == IngestReport(
        {"carts": 0, "products": 1, "users": 0}, failed_responses=2, rejected_elements=2
    )
    assert landed(root, "products") == [document] and landed(root, "users") == []
    landing_area = LandingArea(spark, root)
    assert values(landing_area.failed_responses(), "fetch_seq", "outcome") == [
        (2, "bad_status"),
        (3, "bad_body"),
    ]
    assert values(landing_area.rejected_elements(), "position", "unusable_text") == [
        (2, "null"),
        (3, '{"title":"no id"}'),
    ]


def test_upsert_replaces_only_older_documents(root, land):
    land(
        response(
            5, "users", [{"id": 1, "age": 1}, {"id": 2, "age": 1}, {"id": 3, "age": 1}]
        )
    )
    report = land(
        response(4, "users", [{"id": 1, "age": 0}]),
        response(6, "users", [{"id": 2, "age": 2}, {"id": 2, "age": 3}]),
    )
    assert report.landed["users"] == 1
    assert landed(root, "users") == [
        {"id": 1, "age": 1},
        {"id": 2, "age": 3},
        {"id": 3, "age": 1},
    ]


@pytest.mark.parametrize("status", [503, None])
def test_strict_mode_fails_before_writing(root, land, status):
    with pytest.raises(FailedResponseError, match=f"status {status}"):
        land(
            response(1, "users", [{"id": 1}]),
            response(2, "carts", status=status),
            strict=True,
        )
    assert not Path(root).exists()


def test_unreadable_files_are_quarantined_with_raw_text(spark, tmp_path, saved_files):
    parsed_df = landing_files.read_with_quarantine(
        saved_files, str(tmp_path / "quarantine")
    )
    assert values(parsed_df.filter("outcome = 'ok'"), "users.age") == [(30,), (31,)]
    assert values(
        spark.read.parquet(str(tmp_path / "quarantine")), "object_key", "body", "reason"
    ) == [
        ("users/2.json", '{"id": 2, "ag', "malformed"),
        ("users/3.json", '{"age": 33}', "no_id"),
    ]


def test_ingest_preserves_previously_compacted_documents(
    spark, root, land, saved_files
):
    compacted_df = landing_files.compact(saved_files, root)
    assert values(compacted_df, "object_key", "copies") == [("users/copy of 1.json", 2)]
    assert spark.read.parquet(f"{root}/{landing_files.QUARANTINE}").count() == 2
    land(response(1, "users", [{"id": 9}]))
    assert landed(root, "users") == [{"id": 1, "age": "31", "note": None}, {"id": 9}]


def test_ingest_does_not_overwrite_uncompacted_files(spark, root, land):
    Path(root, "users").mkdir(parents=True)
    Path(root, "users/1.json").write_text(json.dumps({"id": 1}, indent=2))
    files_before = file_states(root)
    with pytest.raises(ValueError, match="compact it"):
        land(response(1, "users", [{"id": 9}]))
    with pytest.raises(ValueError, match="no responses"):
        LandingArea(spark, root).publish()
    assert file_states(root) == files_before


def test_unknown_entity_documents_are_stored_without_creating_a_directory(
    spark, root, land
):
    land(response(1, "../coupons", [{"id": 4, "code": "X"}]))
    assert values(LandingArea(spark, root).documents.read(), "id", "document") == [
        (4, '{"code":"X","id":4}')
    ]
    assert not list(Path(root).parent.rglob("coupons"))


def test_publish_does_not_overwrite_manually_added_files(root, land):
    land(response(1, "users", [{"id": 1}]))
    Path(root, "users/by hand.json").write_text('{"id": 2}')
    with pytest.raises(ValueError, match="by hand.json"):
        land(response(2, "users", [{"id": 3}]))
    assert Path(root, "users/by hand.json").exists()


def test_ingest_rejects_existing_part_files_with_duplicate_ids(root, land):
    Path(root, "users").mkdir(parents=True)
    Path(root, "users/part-0.json").write_text(
        '{"id": 1, "age": 1}\n{"id": 1, "age": 2}'
    )
    with pytest.raises(ValueError, match="one document per id"):
        land(response(1, "users", [{"id": 9}]))


def test_ingests_json_edge_cases_without_truncation_or_precision_loss(
    spark, root, land
):
    exact_literals = [
        "12345678901234567.89",
        "1e400",
        "1.2345678901234567890123e5",
        "0." + "1" * 50,
        "9" * 2000,
        r'"\ud800"',
    ]
    edge_cases = [
        *exact_literals,
        '1, "a": 2',
        f'"{"x" * 21_000_000}"',
        "[" * 1500 + "]" * 1500,
    ]
    documents = [f'{{"id": {i},\n "a": {value}}}' for i, value in enumerate(edge_cases)]
    pages = [
        f'{{"users": [{document}, {{"id": {100 + i}}}, "[]"]}}'
        for i, document in enumerate(documents)
    ]
    malformed_bodies = [
        page + suffix for page in (pages[1], pages[6]) for suffix in ("}", " x")
    ]
    malformed_bodies += [pages[6][:-1], '{"users": [NaN]}']
    bodies = [
        *pages,
        *malformed_bodies,
        '{"users": [{"id": 99}], "users": 1}',
        '{"users": 1, "\\u0075sers": [ ]}',
    ]
    report = land(*(response(i, "users", body=body) for i, body in enumerate(bodies)))

    assert (report.landed["users"], report.rejected_elements) == (
        2 * len(pages),
        len(pages),
    )
    landing_area = LandingArea(spark, root)
    for (_, actual), expected in zip(
        values(landing_area.documents.read(), "id", "document"), documents
    ):
        assert json.loads(actual, parse_float=Decimal) == json.loads(
            expected, parse_float=Decimal
        )
    outcomes = [
        outcome
        for _, outcome in values(
            landing_area.failed_responses(), "fetch_seq", "outcome"
        )
    ]
    assert outcomes == ["bad_body"] * len(malformed_bodies) + ["no_array"]


def test_reads_files_with_duplicate_keys_large_strings_or_quoted_ids(spark, tmp_path):
    bodies = [
        '{"id": 1, "age": 1, "age": "31.0"}',
        f'{{"id": 2, "username": "{"x" * 21_000_000}", "age": 32}}',
        f'{{"id": "3", "deep": {"[" * 1500 + "]" * 1500}, "age": "12d"}}',
        '{"id": "4x"}',
        '{"id": 5, "id": 5} x',
    ]
    files_df = make_df(
        spark,
        "landing_files",
        [(str(i), "users", make_timestamp(), body) for i, body in enumerate(bodies)],
    )
    parsed_df = landing_files.read_with_quarantine(
        files_df, str(tmp_path / "quarantine")
    )
    assert [
        row[1:] for row in values(parsed_df, "object_key", "outcome", "id", "users.age")
    ] == [
        ("ok", 1, 31),
        ("ok", 2, 32),
        ("ok", 3, None),
        ("no_id", None, None),
        ("malformed", None, None),
    ]


def test_publish_rewrites_only_changed_ranges(spark, root):
    landing_area = LandingArea(spark, root, documents_per_range=20)

    def publish_and_get_changed_dirs(*responses):
        files_before = file_states(root)
        landing_area.take(make_df(spark, "api_responses", responses))
        landing_area.publish()
        return {
            path.parent
            for path, _ in file_states(root).items() - files_before.items()
            if path.suffix == ".txt"
        }

    users = [{"id": user_id} for user_id in range(-200, 200, 2)]
    assert (
        len(
            publish_and_get_changed_dirs(
                response(1, "users", users), response(2, "carts", [{"id": 1}])
            )
        )
        > 5
    )
    (changed_dir,) = publish_and_get_changed_dirs(
        response(3, "users", [{"id": 0, "age": 1}])
    )
    assert changed_dir.parent.name == "users"
    publish_and_get_changed_dirs(
        response(4, "users", [{"id": user_id} for user_id in range(1, 100, 2)])
    )
    assert [user["id"] for user in landed(root, "users")] == sorted(
        [*range(-200, 200, 2), *range(1, 100, 2)]
    )
    assert {"id": 0, "age": 1} in landed(root, "users")
