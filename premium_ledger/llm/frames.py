"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_ledger.session import default_settings, pin

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint and let Spark delete its upstream shuffle files immediately."""
    # Spark reads this setting when a DataFrame is created.
    with default_settings(df.sparkSession, {SHUFFLE_CLEANUP_CONF: "true"}):
        cleanup_enabled_df = df.select("*")
    return pin(cleanup_enabled_df)


def with_surrogate_key(
    df: DataFrame, keep: Sequence[str] = ("*",), **derived_cols: Column
) -> DataFrame:
    """Return a unique ``key``, the ``keep`` columns nested in a ``row`` struct, and ``derived_cols``.

    The key distinguishes duplicate rows. The result is checkpointed so keys are stable across task retries.
    """
    return pin(
        df.select(
            F.monotonically_increasing_id().alias("key"),
            F.struct(*keep).alias("row"),
            *(column.alias(name) for name, column in derived_cols.items()),
        )
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, as AQE coalesces by size, not compute cost."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def uniform_hash(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1). Unlike ``rand``, it is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def cache_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Return a getter that calls ``factory(*args)`` once per Python worker and caches it across tasks.

    The arguments are broadcast, so their size must not grow with the data.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
