"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Mapping
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BINS_PER_DOUBLING = 256


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Compute each named quantile q as the value at rank ceil(n * q) of a group's n non-null values.

    Rows are first counted per distinct value. A log-scale histogram with a bounded number of bins
    then identifies the bins containing the target ranks, and only those bins are sorted.
    """
    value = F.col(value_col).cast("double")
    count = F.col("count")
    bin_index = F.floor(F.signum(value) * F.log2(1 + F.abs(value)) * _BINS_PER_DOUBLING)
    value_counts = df.groupBy(
        group_col, F.coalesce(bin_index, F.lit(0)).alias("bin"), value_col
    ).count()

    def contains_quantile(q: Fraction) -> Column:
        """Check whether the ``count`` values ending at rank ``through`` include quantile ``q``."""
        cumulative_count = F.col("through")
        scaled_rank = F.col("n") * q.numerator
        return ((cumulative_count - count) * q.denominator < scaled_rank) & (
            scaled_rank <= cumulative_count * q.denominator
        )

    group_window = Window.partitionBy(group_col)
    histogram = value_counts.groupBy(group_col, "bin").agg(F.sum(count).alias("count"))
    target_bins = (
        histogram.withColumn("through", F.sum(count).over(group_window.orderBy("bin")))
        .withColumn("n", F.sum(count).over(group_window))
        .where(reduce(or_, map(contains_quantile, quantiles.values())))
        .select(group_col, "bin", "n", (F.col("through") - count).alias("before"))
    )
    bin_window = Window.partitionBy(group_col, "bin").orderBy(value_col)
    aggs = [
        F.min(F.when(contains_quantile(q), F.col(value_col))).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        value_counts.join(target_bins, [group_col, "bin"])
        .withColumn("through", F.col("before") + F.sum(count).over(bin_window))
        .groupBy(group_col)
        .agg(*aggs)
    )
