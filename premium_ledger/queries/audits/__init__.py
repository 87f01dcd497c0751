"""Consistency and reconciliation checks on the ledger tables."""

from pyspark.sql import DataFrame, SparkSession

from premium_ledger.reports import audits
from premium_ledger.sources.warehouse import open_tables


def unbalanced_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return journals that lack a header or lines, or whose debits and credits differ."""
    return audits.unbalanced_journals(open_tables(spark, data_dir))


def journal_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps and duplicate numbers in the yearly journal series."""
    return audits.journal_number_gaps(open_tables(spark, data_dir)["gl_transactions"])


def journal_counter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored journal counter is behind, ahead of or in sync with the ledger."""
    return audits.journal_counter_drift(open_tables(spark, data_dir))


def orphan_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journals and open items of collections that no longer exist."""
    return audits.orphan_journals(open_tables(spark, data_dir))


def double_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return premiums that were collected more than once."""
    return audits.double_collections(open_tables(spark, data_dir)["collections"])


def acceptance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match accepted policies to their collections and report netted collections with no acceptance record."""
    tables = open_tables(spark, data_dir)
    return audits.acceptance_reconciliation(tables["accepted"], tables["collections"])


def dues_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debit notes whose three recorded outstanding balances do not match."""
    return audits.dues_reconciliation(open_tables(spark, data_dir))


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and orphaned foreign keys for each relationship between policy and ledger tables."""
    return audits.broken_references(open_tables(spark, data_dir))


def booked_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare foreign-currency lines with the exchange rate for their date."""
    return audits.booked_rate_check(open_tables(spark, data_dir))
