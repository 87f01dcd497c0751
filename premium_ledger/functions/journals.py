"""Column expressions for journal codes, narrations and accounts."""

from dataclasses import asdict

from pyspark.sql import Column
from pyspark.sql import functions as F

from premium_ledger.codes import JournalType
from premium_ledger.config import DEFAULTS, PostingConfig


def segment_code(
    trt_code: Column, day: Column, journal_no: Column, config: PostingConfig = DEFAULTS
) -> Column:
    """Build a code like ``CN-COL-01-24-01-000042``; null for types other than credit notes and receipts.

    The journal number is zero-padded to six digits and never truncated.
    """
    prefix = F.when(
        trt_code == JournalType.CREDIT_NOTE, config.credit_note_prefix
    ).when(trt_code == JournalType.RECEIPT, config.receipt_prefix)
    digits = journal_no.cast("string")
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(6)), "0")
    return F.concat(prefix, F.date_format(day, "-yy-MM-"), padded)


def commission_accounts(comm_type: Column, config: PostingConfig = DEFAULTS) -> Column:
    """Return the matching ``CommissionType`` as a struct, or null for an unknown type."""
    return F.coalesce(
        *(
            F.when(
                comm_type == commission_type.code,
                F.struct(
                    *(
                        F.lit(value).alias(name)
                        for name, value in asdict(commission_type).items()
                    )
                ),
            )
            for commission_type in config.commission_types
        )
    )


def journal_notes(
    trt_code: Column,
    commission_name: Column,
    serial: Column,
    config: PostingConfig = DEFAULTS,
) -> Column:
    """Build the journal narration that references the given collection serial."""
    commission_narration = F.format_string(
        config.commission_narration, commission_name, serial
    )
    return (
        F.when(commission_name.isNotNull(), commission_narration)
        .when(
            trt_code == JournalType.RECEIPT,
            F.format_string(config.receipt_narration, serial),
        )
        .otherwise(F.format_string(config.voucher_narration, serial))
    )
