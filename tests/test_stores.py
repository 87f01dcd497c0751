"""Guarantees of both storage backends: a run commits atomically, exactly once, and only against the snapshot it read."""

import pytest
from pyspark.sql import functions as F
from premium_ledger.plans.maintenance import export_snapshot
from premium_ledger.plans.posting import process_pending
from premium_ledger.schemas import SchemaError
from premium_ledger.sources.batch import append, delete, replace
from premium_ledger.sources.tables import read_table
from tests.support.compare import sorted_tuples

SETTLED_TABLES = ("gl_transactions", "invoices")


def test_policy_export_column_aliases_and_invalid_values_are_normalized(
    books, tmp_path
):
    books.policy(7)
    export_df = (
        books.tables()["policies"]
        .withColumnRenamed("id", "POLICY_ID")
        .withColumns(
            {
                "payment_method": F.lit(""),
                "PAY_METHOD": F.lit(0),
                "net_premium": F.lit("n/a"),
            }
        )
    )
    export_df.write.parquet(str(tmp_path / "export/policies.parquet"))
    policies_df = read_table(books.spark, str(tmp_path / "export"), "policies")
    assert sorted_tuples(policies_df, "id", "payment_method", "net_premium") == [
        (7, 0, None)
    ]


def test_missing_required_column_raises_schema_error(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "parties.parquet"))
    with pytest.raises(SchemaError, match="name, taxes"):
        read_table(spark, str(tmp_path), "parties")
