"""Window operations over groups that may be too large for one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_BLOCK = "_block"
_CARRY = "_carry"
_RANK = "_rank"


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per group. Spark also limits each task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(_RANK, rank).where(F.col(_RANK) <= n).drop(_RANK)


def last_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group."""
    return top_n_per_group(df, group_by, [F.desc(name) for name in order_by])


@dataclass(frozen=True, eq=False)
class BlockedWindow:
    """Window functions over groups with non-null keys and a unique sort order.

    ``block`` splits each group into contiguous blocks, so it must be non-decreasing in the sort
    order. Each block is windowed independently, and only one summary row per block is sorted across
    the group to carry values between blocks. Without ``block``, each group runs in a single task.
    """

    group: Sequence[str]
    order: Sequence[str]
    block: Column | None = None

    def with_total_before(
        self, df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add the sum of ``value`` over the group's preceding rows."""

        def sum_preceding(column: Column, window: WindowSpec) -> Column:
            return (
                F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0))
                - column
            )

        return self._scan(
            df,
            output_col,
            value,
            sum_preceding,
            F.sum(value),
            lambda local, carry: local + carry,
        )

    def with_previous(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the lag of ``value``, which must be non-null. A group's first row gets null."""
        last = F.max_by(value, F.struct(*self.order))
        return self._scan(
            df, output_col, value, lambda c, w: F.lag(c).over(w), last, F.coalesce
        )

    def with_next(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the lead of ``value``, which must be non-null. A group's last row gets null."""
        first = F.min_by(value, F.struct(*self.order))
        return self._scan(
            df, output_col, value, lambda c, w: F.lead(c).over(w), first, F.coalesce
        )

    def with_highest_so_far(
        self, df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add the maximum non-null ``value`` over the group's preceding rows."""

        def max_preceding(column: Column, window: WindowSpec) -> Column:
            return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

        return self._scan(
            df, output_col, value, max_preceding, F.max(value), F.greatest
        )

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
        block_agg: Column,
        combine_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        group_window = Window.partitionBy(*self.group)
        if self.block is None:
            return df.withColumn(
                output_col, window_fn(value, group_window.orderBy(*self.order))
            )
        block_keys = [*self.group, _BLOCK]
        blocked = df.withColumn(_BLOCK, self.block)
        carries = (
            blocked.groupBy(*block_keys)
            .agg(block_agg.alias(_CARRY))
            .withColumn(_CARRY, window_fn(F.col(_CARRY), group_window.orderBy(_BLOCK)))
        )
        block_result = window_fn(
            value, Window.partitionBy(*block_keys).orderBy(*self.order)
        )
        return (
            blocked.withColumn(output_col, block_result)
            .join(carries, block_keys)
            .select(
                *df.columns,
                combine_fn(F.col(output_col), F.col(_CARRY)).alias(output_col)
            )
        )
