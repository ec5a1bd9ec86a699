"""Skew-resistant running aggregates over the ordered rows of each key.

A standard window sends all rows for a key to one task, but a shared player id or one of three log
partitions can account for a third of a table. This module splits such hot keys into contiguous slices;
see :mod:`playlake.functions.slicing`. Windows are evaluated within each slice, then combined with the
aggregates of preceding slices through a summary with one row per slice. If there are no hot keys, the
plan uses a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playlake.functions.frames import Transform, unchanged
from playlake.functions.slicing import MIN_SLICE_ROWS, find_slice_boundaries
from playlake.session import get_parallelism

# Weight column: the number of input rows that a row represents; see ``OrderedFrame.by``.
COPIES = "copies"

SLICE = "_slice"


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` that can be computed per slice and then combined."""

    value: Column
    over_window: Callable[[Column], Column]
    over_slice: Callable[[Sequence[str]], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Build a running sum of ``value``, which is 0 if there are no values."""
    return RunningAggregate(
        value,
        over_window=F.sum,
        over_slice=lambda _order_cols: F.sum(value),
        combine=lambda current, preceding: F.zeroifnull(current)
        + F.zeroifnull(preceding),
    )


def highest(value: Column) -> RunningAggregate:
    """Build a running maximum of ``value``, which is null if there are no values."""
    return RunningAggregate(
        value,
        over_window=F.max,
        over_slice=lambda _order_cols: F.max(value),
        combine=F.greatest,
    )


def last_non_null(value: Column) -> RunningAggregate:
    """Build a forward fill of the last non-null ``value``. Rows tied in the sort order must have the same value."""
    return RunningAggregate(
        value,
        over_window=partial(F.last, ignorenulls=True),
        over_slice=lambda order_cols: F.max_by(
            value, F.when(value.isNotNull(), F.struct(*order_cols))
        ),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedFrame:
    """Rows partitioned by ``keys`` and ordered by the ``order`` columns, ascending with nulls first."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_hot: Column | None = None
    folded: bool = False

    @classmethod
    def by(
        cls,
        source_df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        *,
        prepare: Transform = unchanged,
        row_count: int | None = None,
    ) -> Self:
        """Order ``prepare(source_df)`` and slice its hot keys; see ``find_slice_boundaries`` for the arguments.

        A slice boundary cannot separate identical rows. If they fill a whole slice, they are collapsed
        into one row, so callers must weight each row by ``COPIES`` or call ``unfolded``.

        ``source_df`` is scanned more than once, so materialize it first if it is expensive to compute.
        """
        slices = find_slice_boundaries(source_df, keys, order_cols, prepare, row_count)
        prepared_df = prepare(source_df)
        weighted_df = prepared_df.withColumn(COPIES, F.lit(1).cast("bigint"))
        if slices is None:
            return cls(weighted_df, keys, order_cols)
        if slices.has_large_tie:
            hot_df = (
                prepared_df.filter(slices.is_hot)
                .groupBy(*prepared_df.columns)
                .agg(F.count("*").alias(COPIES))
            )
            weighted_df = weighted_df.filter(~slices.is_hot).unionByName(hot_df)
        sliced_df = slices.assign(weighted_df, SLICE).withColumn(
            SLICE, F.struct(*keys, SLICE)
        )
        return cls(sliced_df, keys, order_cols, slices.is_hot, slices.has_large_tie)

    def before(self, **aggregates: RunningAggregate) -> Self:
        """Add a column for each aggregate, computed over all preceding rows with the same key."""
        return self._scan(aggregates, _preceding_rows_window)

    def through(self, **aggregates: RunningAggregate) -> Self:
        """Like ``before``, but including the current row and all rows tied with it."""
        return self._scan(aggregates, _cumulative_range_window)

    def unfolded(self) -> DataFrame:
        """Expand collapsed duplicates back to one row per input row, numbering each group from 1 in ``copy_no``."""
        one = F.lit(1).cast("bigint")
        if not self.folded:
            return self.rows.withColumn("copy_no", one)
        chunk_start = F.col("_first_copy")
        return (
            self.rows.withColumn(
                "_first_copy", F.explode(F.sequence(one, COPIES, F.lit(MIN_SLICE_ROWS)))
            )
            .repartition(
                get_parallelism(self.rows.sparkSession),
                *self.keys,
                *self.order,
                chunk_start,
            )
            .withColumn(
                "copy_no",
                F.explode(
                    F.sequence(
                        chunk_start, F.least(COPIES, chunk_start + MIN_SLICE_ROWS - 1)
                    )
                ),
            )
        )

    def _scan(
        self,
        aggregates: Mapping[str, RunningAggregate],
        apply_frame: Callable[[WindowSpec], WindowSpec],
    ) -> Self:
        partition_cols = self.keys if self.is_hot is None else [SLICE]
        window = apply_frame(Window.partitionBy(*partition_cols).orderBy(*self.order))
        df = self.rows.withColumns(
            {
                name: aggregate.over_window(aggregate.value).over(window)
                for name, aggregate in aggregates.items()
            }
        )
        if self.is_hot is None:
            df = df.withColumns(
                {_summary_column_name(name): F.lit(None) for name in aggregates}
            )
        else:
            # The window has already partitioned the rows by slice, so this join shuffles only the summaries.
            df = df.join(
                self._earlier_slices(aggregates),
                F.col(SLICE) == F.col(_summary_column_name(SLICE)),
                "left",
            )
        combined_cols = [
            aggregate.combine(F.col(name), F.col(_summary_column_name(name))).alias(
                name
            )
            for name, aggregate in aggregates.items()
        ]
        return replace(self, rows=df.select(*self.rows.columns, *combined_cols))

    def _earlier_slices(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """For each slice of a hot key, compute the aggregates over all preceding slices."""
        window = _preceding_rows_window(Window.partitionBy(*self.keys).orderBy(SLICE))
        summary_df = (
            self.rows.filter(self.is_hot)
            .groupBy(*self.keys, SLICE)
            .agg(
                *(
                    aggregate.over_slice(self.order).alias(name)
                    for name, aggregate in aggregates.items()
                )
            )
            .withColumns(
                {
                    name: aggregate.over_window(F.col(name)).over(window)
                    for name, aggregate in aggregates.items()
                }
            )
        )
        return summary_df.toDF(*map(_summary_column_name, summary_df.columns))


def with_row_number(ordered: OrderedFrame, name: str) -> DataFrame:
    """Add a 1-based row number within each key; a skew-resistant equivalent of ``row_number``."""
    input_cols = ordered.rows.drop(COPIES, SLICE).columns
    counted_df = ordered.before(_earlier=total(F.col(COPIES))).unfolded()
    return counted_df.select(*input_cols, F.expr("_earlier + copy_no").alias(name))


def with_rank(df: DataFrame, score_col: str, unique: str, name: str) -> DataFrame:
    """Add a global rank by ``score_col`` descending, nulls last; a scalable equivalent of ``rank``.

    The ``unique`` column allows a large group of tied scores to be split across slices.
    """
    sort_key = F.struct(
        F.isnull(score_col).alias("unscored"), F.negative(score_col).alias("negated")
    )
    ordered = OrderedFrame.by(
        df.withColumn("_standing", sort_key), [], ["_standing", unique]
    )
    numbered = ordered.before(
        _ahead=total(F.lit(1)), _previous=highest(F.col("_standing"))
    )
    rank_aggregate = highest(F.expr("IF(_standing <=> _previous, NULL, _ahead + 1)"))
    return numbered.through(**{name: rank_aggregate}).rows.select(*df.columns, name)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_range_window(window: WindowSpec) -> WindowSpec:
    return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)


def _summary_column_name(name: str) -> str:
    return f"_summary_{name}"
