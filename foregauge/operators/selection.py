"""Helpers for deduplicating, filtering by key and unioning DataFrames."""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KeepStrategy = Literal["first", "last"]


def deduplicate(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str | Column],
    keep: KeepStrategy = "first",
) -> DataFrame:
    """Keep the first or last row per key, sorted by ``order_by`` rather than by input order.

    Spark also applies the window group limit before the shuffle, so each task emits one row per
    key and heavily duplicated keys cause no skew. A later join on the key reuses the shuffle.
    """
    sort_func = {"first": F.asc, "last": F.desc}[keep]
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(*map(sort_func, order_by))
    )
    return df.withColumn("turn", row_number).filter("turn = 1").drop("turn")


def deduplicate_with_count(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: str,
    count_as: str,
    keep: KeepStrategy = "first",
) -> DataFrame:
    """Keep one row per key, like :func:`deduplicate`, and add the key's row count as ``count_as``.

    Uses an aggregation because a window count would send all duplicates of a key to one task.
    """
    agg_func = {"first": F.min_by, "last": F.max_by}[keep]
    non_key_struct = F.struct([name for name in df.columns if name not in key_cols])
    row_count = F.count("*").alias(count_as)
    deduplicated_df = df.groupBy(*key_cols).agg(
        agg_func(non_key_struct, order_by).alias("one"), row_count
    )
    return deduplicated_df.select(*key_cols, "one.*", count_as).select(
        *df.columns, count_as
    )


def filter_new_records(
    batch_df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch_df`` whose key is not in ``existing_df``."""
    return batch_df.join(
        existing_df.select(*key_cols), list(key_cols), "left_anti"
    ).select(batch_df.columns)


def union_with_label(dfs: dict[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source.

    Columns are matched by name, and missing columns are filled with null.
    """
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df, True), labelled_dfs)
