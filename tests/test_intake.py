"""Test file ingestion into staging and the resulting upload report."""

import itertools
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from premium_ledger.reports.desk import search_records
from premium_ledger.schemas import conform
from premium_ledger.sources.report_files import export_report_csv, read_report_csv
from tests.support.books import RUN_TIME
from tests.support.compare import sorted_tuples


def _make_report(spark, rows):
    return conform(
        spark.createDataFrame(
            rows, "row_no bigint, created_at timestamp_ntz, policy_number string"
        ),
        "upload_report",
    )


def test_csv_export_round_trips_edge_case_strings(spark, tmp_path):
    fragments = [
        "a",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "#",
        "\0",
        "\ufeff",
        "وث",
    ]
    texts = [None, "", "NA", "null", "007", "x" * 200_000]
    texts += [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in itertools.product(fragments, repeat=size)
    ]
    output_dir = str(tmp_path / "out")
    export_report_csv(
        _make_report(spark, [(n, RUN_TIME, text) for n, text in enumerate(texts)]),
        output_dir,
    )
    assert sorted_tuples(
        read_report_csv(spark, output_dir), "row_no", "policy_number"
    ) == list(enumerate(texts))


def test_export_filters_by_date_prefix_and_never_overwrites(spark, tmp_path):
    report_df = _make_report(
        spark, [(month, datetime(2024, month, 5), "P") for month in (1, 2)]
    )
    export_report_csv(report_df, str(tmp_path / "out"), date_prefix="2024-02")
    assert [
        partition.name for partition in (tmp_path / "out").glob("report_date=*")
    ] == ["report_date=2024-02-05"]
    with pytest.raises(AnalysisException, match="already exists"):
        export_report_csv(report_df, str(tmp_path / "out"))
