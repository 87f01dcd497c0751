"""Fuzzy-match mistyped policy numbers with a symmetric delete index, avoiding pairwise comparison.

Two strings are within edit distance 1 if and only if they are equal, or become equal after deleting one
character from either, or from both at the same position. Known numbers are aggregated per deletion variant
and probed with the variants of the mistyped numbers, so even a number with a million near matches joins
to only one row per variant.

A short variant is keyed by its remaining text. A longer one is keyed by a 128-bit hash: the XOR of the
hashes of its (character, position) pairs. Each hash is derived incrementally from the previous one, so
time and space are linear in the length of the number.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from premium_ledger.functions.columns import alias_columns
from premium_ledger.functions.text import ascii_upper
from premium_ledger.operators.keyed import (
    distinct_keys,
    first_per_key,
    semi_join,
    lookup,
)
from premium_ledger.operators.ordered import assign_ids
from premium_ledger.operators.scope import id_sieve
from premium_ledger.session import pin
from premium_ledger.sources.tables import apply_key_filter

NO_DELETION = 0
VARIANT_COLUMNS = ["place", "rest"]
HASH_SEEDS = (1, 2)
MAX_BROADCAST_VARIANTS = 2_000_000
# Hashing saves no space up to this length, since a 128-bit key takes 32 hexadecimal characters.
MAX_SHORT_VARIANT_LENGTH = 32


def _normalize_number(number_col: str) -> Column:
    return F.translate(ascii_upper(number_col), "-", "/")


def _delete_char_at(text: Column, position: Column) -> Column:
    return F.when(position == NO_DELETION, text).otherwise(
        F.overlay(text, F.lit(""), position, 1)
    )


def _with_normalized_text(numbers: DataFrame) -> DataFrame:
    normalized = numbers.select(
        "number_id", _normalize_number("policy_number").alias("text")
    )
    return normalized.withColumn("length", F.length("text"))


def _short_deletion_variants(numbers: DataFrame) -> DataFrame:
    """Generate variants of at most ``MAX_SHORT_VARIANT_LENGTH`` characters, without a shuffle or sort."""
    text = F.col("text")
    length = F.col("length")
    position = F.col("place")
    first_position = F.when(length <= MAX_SHORT_VARIANT_LENGTH, NO_DELETION).when(
        length == MAX_SHORT_VARIANT_LENGTH + 1, 1
    )
    starts_run = (position == 1) | (
        F.substring(text, position, 1) != F.substring(text, position - 1, 1)
    )
    return (
        _with_normalized_text(numbers)
        .withColumn("place", F.explode(F.sequence(first_position, length)))
        .select(
            "number_id",
            length,
            position,
            _delete_char_at(text, position).alias("rest"),
            starts_run.alias("starts_run"),
        )
    )


def _long_deletion_variants(numbers: DataFrame) -> DataFrame:
    """Generate hash keys for longer variants. Each contains a hyphen, so it never equals normalized text."""
    position = F.col("place")
    character = F.col("character")
    window = Window.partitionBy("number_id").orderBy(position)

    def char_hash(seed: int, shift: int) -> Column:
        return F.when(position == NO_DELETION, 0).otherwise(
            F.xxhash64(F.lit(seed), character, position - shift)
        )

    def cumulative_xor(seed: int, shift: int, frame_end: int) -> Column:
        return F.bit_xor(char_hash(seed, shift)).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def full_hash(seed: int) -> Column:
        return cumulative_xor(seed, 0, Window.unboundedFollowing)

    def variant_hash(seed: int) -> Column:
        prefix = cumulative_xor(seed, 0, Window.currentRow).bitwiseXOR(
            char_hash(seed, 0)
        )
        suffix = cumulative_xor(seed, 1, Window.unboundedFollowing).bitwiseXOR(
            cumulative_xor(seed, 1, Window.currentRow)
        )
        return F.when(position == NO_DELETION, full_hash(seed)).otherwise(
            prefix.bitwiseXOR(suffix)
        )

    characters = F.array_prepend(F.regexp_extract_all("text", F.lit("(?s)."), 0), "")
    key = F.concat_ws("-", *(F.hex(variant_hash(seed)) for seed in HASH_SEEDS))
    return (
        _with_normalized_text(
            numbers.filter(F.octet_length("policy_number") > MAX_SHORT_VARIANT_LENGTH)
        )
        .repartition("number_id")
        .select(
            "number_id", "length", F.posexplode(characters).alias("place", "character")
        )
        .select(
            "number_id",
            "length",
            position,
            key.alias("rest"),
            (character != F.lag(character).over(window)).alias("starts_run"),
        )
        .filter(
            F.col("length") - (position != NO_DELETION).cast("int")
            > MAX_SHORT_VARIANT_LENGTH
        )
    )


def _deletion_variants(numbers: DataFrame) -> DataFrame:
    """Return the original ``length`` and variant key (``rest``) per ``number_id`` and deleted ``place``.

    Deleting any character in a run of identical ones gives the same variant; ``starts_run`` flags the first.
    """
    return _short_deletion_variants(numbers).unionByName(
        _long_deletion_variants(numbers)
    )


def _probes(input_variants: DataFrame) -> DataFrame:
    """Build the index lookup keys for each mistyped number with the character at ``typed_place`` deleted.

    A variant with no deletion may match exactly or be missing a character at any position. A deleted
    character may have been a substitution or an insertion.
    """
    position = F.col("place")
    no_deletion = F.lit(NO_DELETION)
    positions = (
        F.when(position == NO_DELETION, F.sequence(no_deletion, F.col("length") + 1))
        .when(F.col("starts_run"), F.array(position, no_deletion))
        .otherwise(F.array(position))
    )
    return input_variants.select(
        "number_id",
        "rest",
        *alias_columns(typed_place=position, place=F.explode(positions)),
    )


def _prefilter_variants(variants: DataFrame, lookup_variants: DataFrame) -> DataFrame:
    """Filter to the variants in ``lookup_variants``, allowing false positives.

    Broadcasts one small row per distinct ``rest`` in ``lookup_variants``.
    """
    position = F.col("place")
    position_ranges = lookup_variants.groupBy(F.xxhash64("rest").alias("wanted")).agg(
        F.min(F.when(position != NO_DELETION, position)).alias("first_place"),
        F.max(position).alias("last_place"),
    )
    is_in_range = (position == NO_DELETION) | position.between(
        F.col("first_place"), F.col("last_place")
    )
    return variants.join(
        F.broadcast(position_ranges),
        (F.xxhash64("rest") == F.col("wanted")) & is_in_range,
        "left_semi",
    )


def _verified_suggestion() -> Column:
    """Return the suggestion after comparing the variant texts of its ``hit``. A hash collision fails the job."""

    def variant_text(number_col: str, position_col: str) -> Column:
        return _delete_char_at(_normalize_number(number_col), F.col(position_col))

    is_collision = variant_text("policy_number", "hit.typed_place") != variant_text(
        "suggestion", "hit.place"
    )
    return F.when(
        is_collision, F.raise_error("two different cuts share a key")
    ).otherwise(F.col("suggestion"))


def suggest_policy_numbers(
    input_numbers: DataFrame,
    policies: DataFrame,
    max_broadcast_cuts: int = MAX_BROADCAST_VARIANTS,
) -> DataFrame:
    """Find the closest matches for input numbers not in ``policies``, ignoring case and hyphen versus slash.

    Returns the edit ``distance`` (0 or 1), the count of ``candidates`` and the lowest one as ``suggestion``.
    """
    registered = distinct_keys(policies, "policy_number").withColumn(
        "is_known", F.lit(True)
    )
    numbers = pin(
        registered.join(
            distinct_keys(input_numbers, "policy_number"), "policy_number", "full"
        )
    )
    known = assign_ids(
        numbers.filter("is_known").drop("is_known"), ["policy_number"], "number_id"
    )
    unknown = numbers.filter(F.isnull("is_known")).drop("is_known")
    mistyped = pin(unknown.withColumn("number_id", F.monotonically_increasing_id()))
    input_variants = pin(_deletion_variants(mistyped))

    probes = _probes(input_variants)
    if input_variants.count() <= max_broadcast_cuts:
        known_variants = pin(_prefilter_variants(_deletion_variants(known), probes))
        # These variants contain only keys that were just broadcast, so the same size limit holds.
        probes = _prefilter_variants(probes, known_variants)
    else:
        known_variants = pin(
            semi_join(_deletion_variants(known), probes, VARIANT_COLUMNS)
        )
    index = known_variants.groupBy(*VARIANT_COLUMNS).agg(
        F.count("*").alias("numbers"),
        F.count_if("starts_run").alias("numbers_once"),
        F.min("number_id").alias("lowest"),
    )

    input_has_deletion = F.col("typed_place") != NO_DELETION
    known_has_deletion = F.col("place") != NO_DELETION
    match_count = F.when(
        known_has_deletion & ~input_has_deletion, F.col("numbers_once")
    ).otherwise(F.col("numbers"))
    matches_by_distance = (
        lookup(probes, index, VARIANT_COLUMNS, "inner")
        .groupBy(
            "number_id",
            (input_has_deletion | known_has_deletion).cast("int").alias("distance"),
        )
        .agg(
            F.sum(match_count).alias("candidates"),
            F.min(F.struct("lowest", "place", "typed_place")).alias("hit"),
        )
        .withColumn("lowest", F.col("hit.lowest"))
    )
    candidates = apply_key_filter(
        known, "number_id", id_sieve(known_variants.select("number_id"))
    )
    suggestions = candidates.select(
        F.col("number_id").alias("lowest"), F.col("policy_number").alias("suggestion")
    )
    best_matches = first_per_key(matches_by_distance, "number_id", "distance").join(
        suggestions, "lowest"
    )
    return mistyped.join(best_matches, "number_id", "left").select(
        "policy_number",
        "distance",
        F.zeroifnull("candidates").alias("candidates"),
        _verified_suggestion().alias("suggestion"),
    )
