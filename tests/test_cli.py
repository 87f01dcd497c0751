"""End-to-end CLI tests, from importing a landing directory to reporting on the updated tables."""

import pytest

from premium_ledger.cli import main
from tests.support.books import COVER_START, CUSTOMER
from tests.support.compare import sorted_tuples
from tests.support.spreadsheets import text_cell, build_workbook


def test_import_is_idempotent_and_visible_in_later_reports(
    books, spark, tmp_path, capsys
):
    books.policy(1)
    books.rule(1)
    books.add(
        "collections", id=7, status=3, customer_id=CUSTOMER, created_at=COVER_START
    )
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    (landing_dir / "a list.csv").write_text("POLICY_NUMBER\nP1\n")
    rows_xml = f'<row>{text_cell("A1", "POLICY_NUMBER")}</row><row>{text_cell("A2", "P2")}</row>'
    (landing_dir / "b.xlsx").write_bytes(build_workbook(rows_xml))
    base_args = [
        "--data",
        books.warehouse().data_dir,
        "--state",
        str(tmp_path / "state"),
    ]

    def run(output_name: str, *command: str):
        main([*base_args, "--out", str(tmp_path / output_name), *command])
        return spark.read.parquet(str(tmp_path / output_name))

    assert sorted_tuples(
        run("first", "import", "--folder", str(landing_dir)),
        "source_filename",
        "success_rows",
    ) == [
        ("a list.csv", 1),
        ("b.xlsx", 1),
    ]
    assert run("again", "import", "--folder", str(landing_dir)).isEmpty()
    assert sorted_tuples(run("queue", "query", "pending_queue"), "policy_number") == [
        ("P1",),
        ("P2",),
    ]
    lookup_sql = "SELECT processed_flag FROM {staging} WHERE policy_number = :number"
    assert sorted_tuples(
        run("found", "sql", lookup_sql, "number=P2"), "processed_flag"
    ) == [(1,)]
    main([*base_args, "quote", "P1", "--paid", "2026-03-15"])
    assert "42.35000" in capsys.readouterr().out
    assert sorted_tuples(
        run("policy", "find", "P1", "P2"), "request_id", "policy_id"
    ) == [(1, 1), (2, None)]
    assert sorted_tuples(run("day", "dashboard", "--day", "2026-01-01"), "total") == [
        (1,)
    ]
    assert sorted_tuples(
        run("list", "report", "--day", "2026-01-01"), "collection_id"
    ) == [("7",)]
    assert sorted_tuples(run("one", "details", "7"), "customer_name") == [("Customer",)]


def test_job_requires_state_directory(spark, tmp_path):
    with pytest.raises(SystemExit, match="--state"):
        main(["--data", str(tmp_path), "post"])
