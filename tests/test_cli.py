import inspect
import json

import pytest

from cartlake import cli, schemas
from cartlake.streaming.activity import HourlyCarts
from cartlake.streaming.revenue import CategoryRevenue
from tests.support import make_timestamp, cart, fetched, make_df, line, response, values


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return invoke_cli


@pytest.fixture
def responses(spark, tmp_path):
    pages = [
        response(
            1,
            "products",
            [
                {
                    "id": 1,
                    "category": "tea",
                    "reviews": [{"rating": 4, "date": "2025-05-06"}],
                }
            ],
        ),
        response(2, "carts", [cart(100, 7, line(1, quantity=2, percent=10.0))]),
    ]
    make_df(spark, "api_responses", pages).write.parquet(str(tmp_path / "responses"))
    return tmp_path / "responses"


def test_downstream_commands_run_on_refreshed_lakehouse(
    spark, tmp_path, run, responses
):
    lakehouse_dir = tmp_path / "lake"
    run(
        "refresh",
        responses,
        lakehouse_dir,
        "--run-date",
        20260101,
        "--database",
        "from_the_command_line",
    )
    run("resume", lakehouse_dir, "--run-date", 20260101)
    run("publish", lakehouse_dir / "landing")
    assert json.loads(
        run("compact", lakehouse_dir / "landing", tmp_path / "compacted")
    ) == {"documents": 2}
    assert json.loads(run("mask-reviews", lakehouse_dir / "bronze")) == {
        "rewritten_runs": [20260101]
    }

    make_df(spark, "cart_feed", [fetched(1, cart(1, 7, line(1)))]).write.parquet(
        str(tmp_path / "inbox")
    )
    run(
        "stream",
        "category-revenue",
        tmp_path / "inbox",
        tmp_path / "job",
        "--lakehouse",
        lakehouse_dir,
    )
    assert values(
        CategoryRevenue(spark, str(tmp_path / "job"), None).read(), "category", "net"
    ) == [("tea", 10.0)]


def test_feed_commands_are_idempotent(tmp_path, run, awkward_dir):
    rows_written = [
        json.loads(run("merge", "users", awkward_dir, tmp_path / "users"))[
            "rows_written"
        ]
        for _ in range(2)
    ]
    assert rows_written[0] > 0 == rows_written[1]
    assert (
        len({run("backfill", awkward_dir, tmp_path / "backfill") for _ in range(2)})
        == 1
    )
    loads = [
        json.loads(
            run("append", awkward_dir, tmp_path / "bronze", "--through", 20260101)
        )
        for _ in range(2)
    ]
    assert [load["bronze_users"] for load in loads] == [[20260101], []]
    run(
        "reprocess",
        awkward_dir,
        tmp_path / "bronze",
        "--first",
        20260101,
        "--last",
        20260101,
    )


def test_validate_reports_quarantined_cart_count(spark, tmp_path, run, awkward_dir):
    quarantined_count = json.loads(
        run("validate", awkward_dir, tmp_path / "sound", tmp_path / "broken")
    )["broken_carts"]
    assert (
        quarantined_count + spark.read.parquet(str(tmp_path / "sound")).count() == 200
    )


def test_stream_processes_available_input_and_terminates(spark, tmp_path, run):
    make_df(spark, "cart_feed", [fetched(1, cart(1, 7, line(1)))]).write.parquet(
        str(tmp_path / "inbox")
    )
    run("stream", "hourly-carts", tmp_path / "inbox", tmp_path / "job")
    assert values(HourlyCarts(spark, str(tmp_path / "job")).read()) == [
        (make_timestamp(), 1, 1, 1, 10.0, 0)
    ]


def test_query_runs_on_raw_tables(run, sample_dir):
    assert "products" in run("query", "landing_row_counts", sample_dir)


def test_rejects_invalid_run_date(run):
    with pytest.raises(SystemExit):
        run("bronze", "landing", "bronze", "--run-date", "20260231")


def test_required_report_inputs_exist_in_lakehouse():
    available_inputs = {*schemas.TABLES, "catalogue", "reviews", "cart_dates"}
    for report in cli.REPORT_QUERIES.values():
        parameters = inspect.signature(report).parameters
        assert {
            name for name, param in parameters.items() if param.default is param.empty
        } <= available_inputs
