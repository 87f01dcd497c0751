"""Gap-free row numbers, running sums and forward fills that avoid single-partition windows.

A plain window would send a whole queue, year or agent to one task. Instead, rows are range-partitioned
on the full sort key, so a long series spans many partitions. Each partition is processed independently
and then offset by the totals of the preceding partitions. The partitioned data is materialized because
range boundaries are sampled and must be the same in both passes.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from premium_ledger.session import pin

Order = Sequence[Column | str]


def assign_ids(
    df: DataFrame, order_by: Order, id_col: str, after: int = 0
) -> DataFrame:
    """Add ``id_col`` with consecutive ids in ``order_by`` order, starting at ``after + 1``."""
    partitioned = pin(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets, next_id = [], after + 1
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets += [None] * (partition_id - len(offsets)) + [next_id - min_row_id]
        next_id += row_count
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), F.col("_range")
    )
    return partitioned.withColumn(id_col, F.col("_place") + offset).drop(
        "_range", "_place"
    )


@dataclass(frozen=True)
class _RunningAggregate:
    """A running sum or last non-null value over an ordered series."""

    name: str
    value: Column
    is_sum: bool

    def before(self, prefix: str, window: WindowSpec) -> Column:
        """Aggregate the preceding rows in ``window``, excluding the current row."""
        column = f"{prefix}_{self.name}"
        aggregate = F.sum(column) if self.is_sum else F.last(column, ignorenulls=True)
        return aggregate.over(window.rowsBetween(Window.unboundedPreceding, -1))

    def joined(self, earlier_prefix: str, later_prefix: str) -> Column:
        """Merge the partial aggregates of two adjacent row ranges."""
        earlier_col = f"{earlier_prefix}_{self.name}"
        later_col = f"{later_prefix}_{self.name}"
        merged = (
            F.zeroifnull(earlier_col) + F.zeroifnull(later_col)
            if self.is_sum
            else F.coalesce(later_col, earlier_col)
        )
        return merged.alias(self.name)


def _aggregate_within_ranges(
    df: DataFrame,
    order_by: Order,
    partition_by: Sequence[str],
    aggregates: Sequence[_RunningAggregate],
) -> DataFrame:
    """Add each row's ``_own`` input values and the ``_local`` aggregates of preceding rows in its range."""
    range_window = Window.partitionBy("_range", "_series").orderBy(*order_by)
    return (
        df.repartitionByRange(*partition_by, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_series": F.struct(*partition_by) if partition_by else F.lit(0),
                **{f"_own_{agg.name}": agg.value for agg in aggregates},
            }
        )
        .withColumns(
            {
                "_is_last": F.lead("_range").over(range_window).isNull(),
                **{
                    f"_local_{agg.name}": agg.before("_own", range_window)
                    for agg in aggregates
                },
            }
        )
    )


def _compute_range_carries(
    partials: DataFrame, aggregates: Sequence[_RunningAggregate]
) -> DataFrame:
    """Compute the aggregates that each series carries into a range from the preceding ranges.

    Only one series can span each range boundary, so the result has fewer rows than there are ranges.
    """
    series_window = Window.partitionBy("_series").orderBy("_range")
    return (
        partials.filter("_is_last")
        .withColumns(
            {f"_total_{agg.name}": agg.joined("_local", "_own") for agg in aggregates}
        )
        .select(
            "_range",
            "_series",
            *(
                agg.before("_total", series_window).alias(f"_carry_{agg.name}")
                for agg in aggregates
            ),
        )
        .dropna(subset=["_carry_position"])
    )


def with_running_aggregates(
    df: DataFrame,
    order_by: Order,
    partition_by: Sequence[str] = (),
    *,
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each series, excluding the current row.

    ``position`` is the 1-based row number within the series. Each entry in ``sums`` sums an expression
    over the preceding rows (0 if there are none), and each entry in ``latest`` takes its last non-null
    preceding value. Nulls in ``partition_by`` are grouped like any other value.
    """
    aggregates = [
        _RunningAggregate("position", F.lit(1), is_sum=True),
        *(
            _RunningAggregate(name, value, is_sum=True)
            for name, value in (sums or {}).items()
        ),
        *(
            _RunningAggregate(name, value, is_sum=False)
            for name, value in (latest or {}).items()
        ),
    ]
    partials = pin(_aggregate_within_ranges(df, order_by, partition_by, aggregates))
    return (
        partials.join(
            F.broadcast(_compute_range_carries(partials, aggregates)),
            ["_range", "_series"],
            "left",
        )
        .select(*df.columns, *(agg.joined("_carry", "_local") for agg in aggregates))
        .withColumn("position", F.col("position") + 1)
    )
