"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR WORK_DIR

Each stage is checkpointed to Parquet and read back as the next stage's input, so losing an executor only
recomputes part of one stage, and a rerun on the same directory resumes after the last completed stage.
See each stage's operator for how it handles edge-case rows. Empty input produces empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from premium_ledger.llm.mixing import cycling_weights, mix_sources
from premium_ledger.llm.near_duplicates import drop_near_duplicates
from premium_ledger.llm.packing import pack_pieces
from premium_ledger.llm.quality import drop_low_quality
from premium_ledger.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    read_table,
    training_pieces,
)
from premium_ledger.llm.secret_scan import redact_secrets
from premium_ledger.session import build_session, new_work_folder
from premium_ledger.sources.files import Folder


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, short, repetitive or unlike ordinary prose."""
    return drop_low_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest document id per cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact keys, tokens and passwords. No rows are dropped, and documents without secrets are unchanged."""
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents that contain words, up to three times each, to match the source weights."""
    return mix_sources(docs, cycling_weights(SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return token id chunks with their sequence positions."""
    packed_df = pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", keep_prose),
    ("near_dedup", keep_one_copy),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. ``work_dir`` defaults to a new directory under the shared one."""
    work_folder = Folder(spark, work_dir or new_work_folder(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not work_folder.has(f"{name}.done"):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(
                f"{work_folder.path}/{attempt_dir}"
            )
            work_folder.create(f"{name}.done", attempt_dir)
        docs = spark.read.parquet(
            f"{work_folder.path}/{work_folder.read(f'{name}.done')}"
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "work_dir",
        help="folder, shared by all executors, for the output of every stage",
    )
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data_dir, options.work_dir).drop(
        "ids"
    ).show()


if __name__ == "__main__":
    main()
