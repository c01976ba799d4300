"""Prefilter a large table, without shuffling it, to the series that a change may affect.

A series is the set of rows sharing a date and all key columns except the last. Series are hashed
into a fixed number of buckets, so any set of buckets is small enough to broadcast. Hash collisions
produce false positives, which add work but are eliminated by the subsequent exact join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foregauge.schemas import DATE, Table

BUCKETS = 2**20
BUCKET = "series_bucket"


def bucket(table: Table) -> Column:
    """Return the hash bucket for a row of a dated table. Rows with the same key share a bucket."""
    return F.pmod(_series_hash(table), BUCKETS)


def distinct_buckets(df: DataFrame, table: Table) -> DataFrame:
    return df.select(bucket(table).alias(BUCKET)).distinct()


def shared_buckets(left_df: DataFrame, right_df: DataFrame, table: Table) -> DataFrame:
    """Return the buckets of series found in both inputs. Each task shuffles one hash per series."""
    series_hash = _series_hash(table).alias("series")
    left_hashes, right_hashes = [
        df.select(series_hash).distinct() for df in (left_df, right_df)
    ]
    shared_hashes = left_hashes.join(
        right_hashes.hint("shuffle_hash"), "series", "left_semi"
    )
    return shared_hashes.select(F.pmod("series", BUCKETS).alias(BUCKET)).distinct()


def filter_in_buckets(df: DataFrame, table: Table, buckets: DataFrame) -> DataFrame:
    return df.join(F.broadcast(buckets), bucket(table) == F.col(BUCKET), "left_semi")


def filter_not_in_buckets(df: DataFrame, table: Table, buckets: DataFrame) -> DataFrame:
    return df.join(F.broadcast(buckets), bucket(table) == F.col(BUCKET), "left_anti")


def _series_hash(table: Table) -> Column:
    """Hash the series key and date.

    Keys are cast to the table schema because equal values of different types hash differently.
    """
    key_cols = [
        F.col(name).cast(table.schema[name].dataType) for name in table.key[:-1]
    ]
    return F.xxhash64(*key_cols, F.col(table.dated_by).cast(DATE))
