"""Distributed ranking that avoids a single-partition window."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foregauge.session import checkpoint_dataframe, get_parallelism


def with_ranks(
    df: DataFrame,
    value_col: str,
    rank_groups: Mapping[str, Sequence[str]],
    spread_ties_by: str | None = None,
) -> DataFrame:
    """Add rank columns: 1 plus the number of rows in the group with a smaller ``value_col``.

    ``rank_groups`` maps each output column to its grouping columns. An empty sequence ranks
    globally, and nulls form their own group. ``value_col`` must be numeric and non-null.

    Rows are split into range buckets of roughly equal size, ranked within each bucket and offset
    by the row count of the preceding buckets. A very frequent value becomes a split point with
    its own bucket. All local ranks in that bucket are 1, so it can be salted with
    ``spread_ties_by`` to distribute it across tasks.
    """
    bucketed_df = _with_range_buckets(checkpoint_dataframe(df), value_col)
    salt_cols = (
        [F.when(F.col("on_cut"), F.col(spread_ties_by))] if spread_ties_by else []
    )
    bucket_window = Window.partitionBy("part", *salt_cols).orderBy(value_col)

    ranked_df = bucketed_df
    for rank_col, group_cols in rank_groups.items():
        partition_key = F.struct(*group_cols, "slice").alias("part")
        local_ranks = ranked_df.select("*", partition_key).withColumn(
            rank_col, F.rank().over(bucket_window)
        )
        # Apply the window first, or it would reuse the join's shuffle, which sends ties to one task.
        joined_df = local_ranks.join(
            _compute_bucket_offsets(bucketed_df, group_cols).select(
                partition_key, "offset"
            ),
            "part",
        )
        ranked_df = joined_df.withColumn(
            rank_col, F.col("offset") + F.col(rank_col)
        ).drop("part", "offset")
    return ranked_df.select(*df.columns, *rank_groups)


def _compute_bucket_offsets(
    bucketed_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each bucket's ``offset`` in its group. The window holds only one row per bucket."""
    bucket_counts = bucketed_df.groupBy(*group_cols, "slice").count()
    # The predicate is always true; it only provides a partition key when group_cols is empty.
    cumulative_window = Window.partitionBy(F.col("count") > 0, *group_cols).orderBy(
        "slice"
    )
    return bucket_counts.withColumn(
        "offset", F.sum("count").over(cumulative_window) - F.col("count")
    )


def _with_range_buckets(df: DataFrame, value_col: str) -> DataFrame:
    """Add a bucket ID (``slice``), non-decreasing in value, and a split point flag (``on_cut``)."""
    num_buckets = max(2, get_parallelism(df.sparkSession))
    quantiles = df.approxQuantile(
        value_col, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    split_points = sorted(set(quantiles)) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *split_points, math.inf],
        inputCol=value_col,
        outputCol="bucket",
    )
    bucketed_df = bucketizer.transform(df).withColumn(
        "on_cut", F.col(value_col).isin(split_points)
    )
    bucket_id = 2 * F.col("bucket").cast("int") - F.col("on_cut").cast("int")
    return bucketed_df.withColumn("slice", bucket_id)
