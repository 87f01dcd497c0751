"""Compare Spark and DuckDB results as multisets of rows, ignoring row order."""

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from premium_ledger.queries.statements import statement
from premium_ledger.schemas import BUSINESS_TABLES
from tests.support.spreadsheets import reference_parse_upload

UPLOAD_FILES = pa.schema(
    {
        "job_id": pa.int64(),
        "created_at": pa.timestamp("us"),
        "source_filename": pa.string(),
        "error_code": pa.string(),
    }
)
UPLOAD_ROWS = pa.schema(
    {
        "job_id": pa.int64(),
        "row_no": pa.int64(),
        "policy_number": pa.string(),
        "element_id": pa.string(),
    }
)


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def open_in_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with views of the business tables and the reference parser's upload results."""
    conn = duckdb.connect()
    for name in BUSINESS_TABLES:
        conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    files, rows = [], []
    uploads_sql = (
        "SELECT DISTINCT id, created_at, source_filename, content FROM desk_requests"
    )
    for job_id, created_at, name, content in conn.execute(
        f"{uploads_sql} WHERE kind = 'upload'"
    ).fetchall():
        error_code, records = reference_parse_upload(name, content)
        files.append((job_id, created_at, name, error_code))
        rows += [(job_id, row_no, *record) for row_no, record in enumerate(records, 2)]
    conn.register("upload_files", _to_arrow_table(files, UPLOAD_FILES))
    conn.register("upload_rows", _to_arrow_table(rows, UPLOAD_ROWS))
    return conn


def expected(conn: duckdb.DuckDBPyConnection, query_name: str) -> pa.Table:
    return conn.sql(statement(query_name)).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(map(_normalize_value, table.to_pylist()))


def assert_same_rows(
    actual: DataFrame | pa.Table, reference: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == reference.schema.names
    unexpected = to_multiset(actual)
    missing = to_multiset(reference)
    unexpected, missing = list(unexpected - missing), list(missing - unexpected)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows such as {sorted(unexpected, key=str)[:3]}, "
        f"{len(missing)} missing rows such as {sorted(missing, key=str)[:3]}"
    )


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted ascending with nulls first."""
    return [
        tuple(row)
        for row in df.select(*columns)
        .coalesce(1)
        .sortWithinPartitions(*columns)
        .collect()
    ]
