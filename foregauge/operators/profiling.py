"""Single-pass table profiling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foregauge.functions.ranges import nan_to_null

# 2^14 hashes per sketch: exact up to about 16,000 values, and a standard error of 0.8% beyond.
SKETCH_SIZE_LOG2 = 14


def profile_dataframe(df: DataFrame) -> DataFrame:
    """Return each column's data type and its row, non-null and null counts. NaN counts as null."""

    def profile_column(name: str, data_type: str) -> Column:
        non_null_count = F.count(
            nan_to_null(name) if data_type in ("double", "float") else name
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            non_null_count.alias("non_null_count"),
        )

    column_profiles = F.array(
        [profile_column(name, data_type) for name, data_type in df.dtypes]
    )
    counts = df.agg(F.count("*").alias("row_count"), column_profiles.alias("columns"))
    null_count = (F.col("row_count") - F.col("non_null_count")).alias("null_count")
    return counts.select("row_count", F.inline_outer("columns")).select(
        "column_name", "data_type", "row_count", "non_null_count", null_count
    )


def estimate_distinct(keys: Mapping[str, Sequence[str]]) -> list[Column]:
    """Build aggregate expressions that estimate each key's distinct count in fixed memory.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect the result.
    """
    sketches = {
        name: F.theta_sketch_agg(F.xxhash64(*key_cols), SKETCH_SIZE_LOG2)
        for name, key_cols in keys.items()
    }
    return [
        F.theta_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    ]
