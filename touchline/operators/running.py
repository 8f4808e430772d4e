"""Running totals, row numbers and ranks over groups of any size.

A standard window processes each group in a single task. `over` instead range-partitions the rows
into even slices, evaluates the window within each slice, and then applies a carry from the
preceding slices. Only a slice's first group can start in an earlier slice, so the carry is one row
per slice regardless of data size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.sources.scratch import materialize


@dataclass(frozen=True)
class RunningMeasure:
    """A window function that can be computed across slice boundaries.

    `local` computes the value within a slice. `carry` aggregates the last local values of preceding
    slices, ignoring nulls. `combine` computes the final value from the carry, which may be null,
    and the local value.
    """

    local: Callable[[WindowSpec], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _add_carry(carry: Column, local: Column) -> Column:
    return F.coalesce(carry, F.lit(0)) + local


def total(value: Column | str) -> RunningMeasure:
    """Compute the running sum of a non-null value, including the current row."""
    return RunningMeasure(
        local=lambda window: F.sum(value).over(_frame_through_current_row(window)),
        carry=lambda last, window: F.sum(last).over(_frame_through_current_row(window)),
        combine=_add_carry,
    )


def running_count_if(condition: Column) -> RunningMeasure:
    """Count the rows that match `condition`, up to and including the current row."""
    return total(F.when(condition, 1).otherwise(0))


def row_number() -> RunningMeasure:
    """Number rows starting at 1. Tied rows get consecutive numbers."""
    return total(F.lit(1))


def rank(*tie_cols: Column | str) -> RunningMeasure:
    """Rank rows starting at 1, with gaps after ties. Rows tie when all `tie_cols` are equal."""

    def local(window: WindowSpec) -> Column:
        return F.struct(
            F.struct(*tie_cols).alias("value"),
            F.rank().over(window).alias("rank"),
            F.row_number().over(window).alias("rows"),
        )

    def carry(last: Column, window: WindowSpec) -> Column:
        row_count = F.sum(last["rows"]).over(_frame_through_current_row(window))
        previous_value = F.last(last["value"], ignorenulls=True).over(
            _frame_before_current_row(window)
        )
        # A tie that spans several slices keeps its rank from the first slice.
        starts_tie = ~last["value"].eqNullSafe(previous_value)
        tie_rank = F.when(starts_tie, row_count - last["rows"] + last["rank"])
        return F.struct(
            previous_value.alias("value"),
            F.max(tie_rank).over(_frame_through_current_row(window)).alias("rank"),
            row_count.alias("rows"),
        )

    def combine(carried: Column, current: Column) -> Column:
        continues_tie = current["value"] == carried["value"]
        return F.when(continues_tie, carried["rank"]).otherwise(
            _add_carry(carried["rows"], current["rank"])
        )

    return RunningMeasure(local, carry, combine)


def preceding_max(value: Column | str) -> RunningMeasure:
    """Compute the maximum over all preceding rows, or null for the first row."""
    return RunningMeasure(
        local=lambda window: F.struct(
            F.max(value).over(_frame_before_current_row(window)).alias("before"),
            F.max(value).over(_frame_through_current_row(window)).alias("so_far"),
        ),
        carry=lambda last, window: F.max(last["so_far"]).over(
            _frame_through_current_row(window)
        ),
        combine=lambda carry, local: F.greatest(carry, local["before"]),
    )


def recent(value: Column | str, n: int) -> RunningMeasure:
    """Collect a non-null value from the last `n` rows into an array, ending at the current row."""

    def tail(values: Column) -> Column:
        return F.when(F.size(values) > n, F.slice(values, -n, n)).otherwise(values)

    # Each slice has two rows in the carry window and contributes at least one value.
    return RunningMeasure(
        local=lambda window: F.collect_list(value).over(window.rowsBetween(1 - n, 0)),
        carry=lambda last, window: tail(
            F.flatten(F.collect_list(last).over(window.rowsBetween(-2 * n, 0)))
        ),
        combine=lambda carry, local: F.coalesce(tail(F.concat(carry, local)), local),
    )


def over(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: RunningMeasure
) -> DataFrame:
    """Add a column per measure, grouped by `partition_by` (may be empty) and sorted by `order_by`."""
    # Adding the input partition ID to the range key lets a long run of ties be split across slices.
    sliced = (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*partition_by, *order_by, "_origin")
        .withColumn("_slice", F.spark_partition_id())
    )
    window = Window.partitionBy("_slice", *partition_by).orderBy(*order_by)
    # Range boundaries are sampled, so materialize the slices before reading them twice.
    local = materialize(
        sliced.select(
            *rows.columns,
            "_slice",
            F.lit(True).alias("_all"),
            F.lead("_slice").over(window).isNull().alias("_ends_group"),
            *[measure.local(window).alias(name) for name, measure in measures.items()],
        )
    ).withColumn("_group", F.struct("_all", *partition_by))

    # The broadcast has one row per slice, so it is bounded by the number of shuffle partitions.
    with_carry = local.join(
        F.broadcast(_compute_slice_carries(local, measures)),
        ["_slice", "_group"],
        "left",
    )
    return with_carry.select(
        *rows.columns,
        *[
            measure.combine(F.col("_carry")[name], F.col(name)).alias(name)
            for name, measure in measures.items()
        ],
    )


def _compute_slice_carries(
    local: DataFrame, measures: dict[str, RunningMeasure]
) -> DataFrame:
    """Return one row per slice with its first group and that group's carry from earlier slices."""
    slice_bounds = (
        local.filter("_ends_group")
        .groupBy("_slice")
        .agg(
            F.min("_group").alias("first_group"),
            F.max("_group").alias("last_group"),
            F.max_by(F.struct(*measures), "_group").alias("last_values"),
        )
    )
    is_slice_end = F.col("leaving")
    boundary_rows = slice_bounds.withColumn(
        "leaving", F.explode(F.lit([False, True]))
    ).select(
        "_slice",
        "leaving",
        F.when(is_slice_end, F.col("last_group"))
        .otherwise(F.col("first_group"))
        .alias("_group"),
        F.when(is_slice_end, F.col("last_values")).alias("values"),
    )
    window = Window.partitionBy("_group").orderBy("_slice", "leaving")
    carry = [
        measure.carry(F.col("values")[name], window).alias(name)
        for name, measure in measures.items()
    ]
    slice_starts = boundary_rows.withColumn("_carry", F.struct(*carry)).filter(
        ~is_slice_end
    )
    return slice_starts.select("_slice", "_group", "_carry")
