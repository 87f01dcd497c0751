"""Small test corpora and shared test helpers. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_ledger.llm.queries import statement
from tests.support.compare import assert_same_rows

DOCUMENT_COLUMNS = dict(
    doc_id="int64", text="string", lang="string", source="string", n_chars="int64"
)
SYLLABLES = "ba ker lo min ta ver su pol ni dra go fen ri wat che mo".split()
COMMON_WORDS = "the of and to a in is that it for was on with as".split()

# Column names the operators use internally, for testing name collisions with input columns.
CLASHING_NAMES = """
    key row size pool piece start length ids offset sequence_id score spans words kept digest node
    component class_id bands copies target position count rank host path rule verdict label
""".split()


def generate_prose(n_words: int, seed: int = 0) -> str:
    """Generate English-like sentences from stop words and synthetic words."""
    rng, words = random.Random(seed), []
    for index in range(n_words):
        if rng.random() < 0.3:
            [word] = rng.choices(
                COMMON_WORDS, [1 / rank for rank in range(1, len(COMMON_WORDS) + 1)]
            )
        else:
            word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        words.append(
            word.capitalize()
            if index % 12 == 0
            else f"{word}." if index % 12 == 11 else word
        )
    return " ".join(words)


def table(spark: SparkSession, rows: list[tuple], **column_types) -> DataFrame:
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source[, lang]])`` tuples."""

    def build_row(doc_id, text, source="web", lang="en"):
        return doc_id, text, lang, source, None if text is None else len(text)

    return table(spark, [build_row(*row) for row in rows], **DOCUMENT_COLUMNS)


EDGE_CASE_ROWS = [
    (1, generate_prose(80, 1)),
    (1, generate_prose(80, 1)),
    (1, generate_prose(70, 2)),
    (2, None),
    (3, ""),
    (4, " \t\n\x0b\x0c\r "),
    (5, "word"),
    (6, generate_prose(30_000, 3)),
    (7, "x" * 20_000),
    (8, "naïve 😀 İstanbul é 中文 text here \x00 <|endoftext|> it's  two\n\n lines "),
    (-9, generate_prose(60, 4), None, None),
    (None, generate_prose(65, 5)),
    (None, None, None, None),
]


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in [*CLASHING_NAMES, "dotted.name"] if name not in rows.columns
    ]
    return rows.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def sorted_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def assert_equals_sql(result_df: DataFrame, data_dir: str, statement_name: str) -> None:
    """Assert that ``result_df`` matches the named SQL statement run in DuckDB, on that statement's columns."""
    connection = duckdb.connect()
    for view in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'")
    expected = connection.sql(statement(statement_name)).to_arrow_table()
    assert_same_rows(result_df.select(*expected.schema.names), expected)


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
