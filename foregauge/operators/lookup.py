"""Dimension joins for large DataFrames with skewed join keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from foregauge.session import checkpoint_dataframe, get_parallelism

BROADCAST_LIMIT_BYTES = 64 * 2**20
BYTES_PER_ROW = 32
BYTES_PER_FIELD = 8
FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampNTZType)


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the size in bytes by scanning the data, as compressed file sizes are misleading."""
    row_size = F.lit(BYTES_PER_ROW + BYTES_PER_FIELD * len(df.columns))
    for field in df.schema:
        if not isinstance(field.dataType, FIXED_WIDTH_TYPES):
            row_size += F.coalesce(
                F.octet_length(df[field.name].cast("string")), F.lit(0)
            )
    return df.agg(F.sum(row_size)).first()[0] or 0


def join_dimension(
    df: DataFrame,
    dim_df: DataFrame,
    join_key: Sequence[str],
    spread_by: Sequence[str],
    how: Literal["inner", "left"] = "left",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join ``df`` to a dimension that is unique on ``join_key``.

    A dimension within ``broadcast_limit`` bytes is broadcast to avoid a shuffle. Larger ones use a
    salted shuffle join: hot keys are salted with a hash of ``spread_by``, and their dimension rows
    are replicated for each salt value. Measuring the size scans the dimension, so materialize it
    first if it is expensive to compute.
    """
    join_key = list(join_key)
    output_cols = df.columns + [name for name in dim_df.columns if name not in join_key]
    if measure_size_bytes(dim_df) <= broadcast_limit:
        return df.join(F.broadcast(dim_df), join_key, how).select(output_cols)

    # Struct fields compare null-safely, so keys containing nulls can be salted too.
    keyed_df = df.withColumn("key", F.struct(join_key))
    keyed_dim_df = (
        dim_df.dropna(subset=join_key)
        .withColumn("key", F.struct(join_key))
        .drop(*join_key)
    )
    hot_keys = F.broadcast(_find_hot_keys(keyed_df))
    num_salts = F.coalesce("slices", F.lit(1))
    salted_df = keyed_df.join(hot_keys, "key", "left").withColumn(
        "slice", F.pmod(F.hash(*spread_by), num_salts)
    )
    salted_dim_df = keyed_dim_df.join(hot_keys, "key", "left").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("slices")
        .join(salted_dim_df.drop("slices"), ["key", "slice"], how)
        .select(output_cols)
    )


def _find_hot_keys(keyed_df: DataFrame) -> DataFrame:
    """Find keys that exceed the average row count per task, with the number of salts for each.

    There are always fewer hot keys than tasks.
    """
    key_counts = checkpoint_dataframe(keyed_df.groupBy("key").count())
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 1
    rows_per_task = total_rows / get_parallelism(keyed_df.sparkSession)
    hot_keys = key_counts.filter(F.col("count") > rows_per_task)
    return hot_keys.select(
        "key", F.ceil(F.col("count") / rows_per_task).alias("slices")
    )
