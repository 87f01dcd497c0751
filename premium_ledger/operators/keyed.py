"""Per-key reductions and joins that stay balanced when one key holds a large share of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_ledger.session import pin

BROADCAST_BYTES = 16 << 20
PAIRS_PER_SALT = 500_000

Keys = str | Sequence[str]


def _to_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _deduplicate_by_key(rows: DataFrame, keys: Keys, order_by: Keys, pick) -> DataFrame:
    keys = _to_key_list(keys)
    rest = F.struct(*(column for column in rows.columns if column not in keys))
    chosen = rows.groupBy(*keys).agg(
        pick(rest, F.struct(*_to_key_list(order_by))).alias("_row")
    )
    return chosen.select(*keys, "_row.*")


def first_per_key(rows: DataFrame, keys: Keys, order_by: Keys) -> DataFrame:
    """Each key's lowest row. Every task sends on one row per key, however hot the key is."""
    return _deduplicate_by_key(rows, keys, order_by, F.min_by)


def last_per_key(rows: DataFrame, keys: Keys, order_by: Keys) -> DataFrame:
    """Each key's highest row. Every task sends on one row per key, however hot the key is."""
    return _deduplicate_by_key(rows, keys, order_by, F.max_by)


def force_reshuffle(rows: DataFrame, keys: Keys) -> DataFrame:
    """The same rows, which the next join or grouping on ``keys`` will shuffle anew.

    Restating a key as an expression hides that the rows already lie partitioned by it.
    """
    return rows.withColumns({key: F.greatest(key, key) for key in _to_key_list(keys)})


def lookup(
    rows: DataFrame, table: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Join ``rows``, in which a key may be hot, to a ``table`` with few rows per key.

    Adaptive execution splits a hot partition only if both sides of the join come straight from a
    shuffle. A table that was just grouped by the key would be joined where it lies, and the hot key
    would land in one task.
    """
    return rows.join(force_reshuffle(table, keys), _to_key_list(keys), how)


def compute_salt_counts(
    left_counts: DataFrame, right: DataFrame, key: str
) -> DataFrame:
    """The keys whose rows multiply into more than one task should make, each with its number of ``salts``.

    ``left_counts`` has a key and its number of left rows. Adaptive execution cannot find these keys, as
    it sees only the bytes that go into a join.
    """
    repeated = right.groupBy(key).count().filter(F.col("count") > 1)
    both = repeated.join(left_counts.toDF(key, "rows").filter(F.col("rows") > 1), key)
    salts = F.least("rows", F.ceil(F.col("rows") / PAIRS_PER_SALT * F.col("count")))
    return both.select(key, salts.alias("salts")).filter(F.col("salts") > 1)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, salts: DataFrame
) -> DataFrame:
    """An inner join that deals a key's left rows over its ``salts``, and copies only its right rows."""
    if salts.isEmpty():
        return lookup(left, right, key, "inner")
    salts = pin(salts)
    n_salts = F.coalesce("salts", F.lit(1))
    dealt = lookup(left, salts, key).withColumn(
        "salts", F.pmod(F.xxhash64(*left.columns), n_salts)
    )
    copied = lookup(right, salts, key).withColumn(
        "salts", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    # A broadcast would leave the left rows where they lie.
    return dealt.join(copied.hint("merge"), [key, "salts"]).drop("salts")


def distinct_keys(rows: DataFrame, keys: Keys) -> DataFrame:
    """The distinct keys without nulls."""
    return rows.select(*_to_key_list(keys)).dropna().distinct()


def semi_join(rows: DataFrame, others: DataFrame, keys: Keys) -> DataFrame:
    """The rows whose key occurs in ``others``."""
    return lookup(rows, distinct_keys(others, keys), keys, "left_semi")


def anti_join(rows: DataFrame, others: DataFrame, keys: Keys) -> DataFrame:
    """The rows whose key is null or does not occur in ``others``."""
    return lookup(rows, distinct_keys(others, keys), keys, "left_anti")


def with_match_flag(
    rows: DataFrame, others: DataFrame, keys: Keys, flag: str
) -> DataFrame:
    """Add the column ``flag``, never null, telling whether the row's key occurs in ``others``."""
    marked = distinct_keys(others, keys).withColumn(flag, F.lit(True))
    return lookup(rows, marked, keys).withColumn(flag, F.col(flag).isNotNull())


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """The optimizer's estimate, which starts from the sizes of the files. Runs no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a setup list for broadcast if its files are small; a larger one is joined by shuffle."""
    return F.broadcast(table) if estimate_size_in_bytes(table) <= max_bytes else table


def highest(rows: DataFrame, *columns: Column | str) -> list[int]:
    """The greatest value of each column, 0 where there is none. New ids continue from these."""
    return [value or 0 for value in rows.agg(*map(F.max, columns)).first()]


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """The rows of all frames, by column name; a column that a frame lacks is null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
