"""Queries that run each operator on a full table in a data directory, using production settings."""

from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_ledger.llm.classifier import classify, fit_classifier
from premium_ledger.llm.html_text import extract_main_text
from premium_ledger.llm.mixing import cycling_weights, plan_mix
from premium_ledger.llm.multi_index import find_nearest_neighbours
from premium_ledger.llm.near_duplicates import assign_duplicate_classes
from premium_ledger.llm.packing import tokenize_into_pieces, pack_pieces
from premium_ledger.llm.quality import assess_quality
from premium_ledger.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    find_secrets,
    format_spans,
)
from premium_ledger.llm.token_files import read_token_files, write_token_files
from premium_ledger.llm.tokens import resolve_tokenizer_path
from premium_ledger.llm.url_filter import ALLOW, BLOCK, host_has_word, classify_urls
from premium_ledger.session import new_work_folder

SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
# Hostname keywords that indicate gambling, drug, adult and advertising sites.
UNWANTED_HOST_WORDS = (
    "ads adult bets betting casino pills poker porn spam viagra xxx".split()
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def statement(name: str) -> str:
    """Load ``<name>.sql``, the DuckDB reference SQL that tests use to verify a query's exact columns."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces for sequence packing, with their token ids and a checksum of the ids."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return pack_pieces(
        training_pieces(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    model = fit_classifier(
        docs, labels.filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    )
    return (
        classify(docs, model)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            F.col("probabilities")[1].alias("score"),
        )
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def token_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read back each document's offset, length and checksum."""
    folder = folder or new_work_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, folder, resolve_tokenizer_path(FILE_TOKENIZER), FILE_END_ID)
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base kind, a digest of the base spans, and all spans.

    A base span covers its rule's full match, so an assignment's span starts at the name, not the value.
    """
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str):
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the same size as the corpus."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), cycling_weights(SOURCE_WEIGHTS)
    )
    sampled_words = F.col("copies") * F.col("size")
    return plan.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, distances from typical prose, and ``kept`` flag."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the lowest id among its exact and near duplicates."""
    return assign_duplicate_classes(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. Template labels come from the rules and unwanted hostname keywords."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, is_bad=host_has_word(F.col("url"), UNWANTED_HOST_WORDS)
    )
