"""Add per-group aggregates to rows, using salting to handle skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foregauge.session import get_parallelism


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, tuple[Column, Callable[[str], Column]]],
    having: Column | None = None,
) -> DataFrame:
    """Add aggregates grouped by ``keys`` to each row, and filter the groups by ``having``.

    ``aggs`` maps each output column to a partial aggregate and the function that merges the
    partial results. Each group is salted by ``doc_id`` into as many buckets as there are tasks, so
    the merge only handles one row per bucket. All rows of a document get the same salt, so
    distinct document counts can be summed. Rows with a null key are dropped. The input is
    scanned twice.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), F.lit(get_parallelism(df.sparkSession)))
    )
    partials = salted.groupBy(*keys, "salt").agg(
        *[partial.alias(name) for name, (partial, _) in aggs.items()]
    )
    window = Window.partitionBy(*keys)
    merged = partials.select(
        *keys,
        "salt",
        *[merge(name).over(window).alias(name) for name, (_, merge) in aggs.items()]
    )
    if having is not None:
        merged = merged.filter(having)
    return salted.join(merged, [*keys, "salt"]).drop("salt")
