"""Tests that code paths for large or skewed data match their unoptimized equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from foregauge.operators.cities import filter_by_city_name, make_place_filter
from foregauge.operators.lookup import join_dimension
from foregauge.operators.ranking import with_ranks
from foregauge.plans.inputs import Inputs
from foregauge.schemas import LOCATION_KEY
from tests.comparing import assert_same_table


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark, awkward_dir, how):
    inputs = Inputs(spark, awkward_dir)
    readings_df = inputs.readings
    hot_key_dfs = [
        readings_df.withColumns(dict.fromkeys(LOCATION_KEY, F.lit(value)))
        for value in (-0.0, None)
    ]
    skewed_df = readings_df.union(hot_key_dfs[0]).union(hot_key_dfs[1])
    salted_df = join_dimension(
        skewed_df, inputs.cities, LOCATION_KEY, ["reading_id"], how, broadcast_limit=0
    )
    assert_same_table(
        salted_df,
        skewed_df.join(inputs.cities, LOCATION_KEY, how).select(salted_df.columns),
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_distributes_hot_key_across_partitions(spark):
    join_key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(400_000).select(
        "id", join_key.alias("code"), F.sha1(F.hex("id")).alias("load")
    )
    dimension_df = spark.range(1000).select(
        F.col("id").alias("code"), F.lit("x").alias("name")
    )
    joined_df = join_dimension(
        skewed_df, dimension_df, ["code"], ["id"], broadcast_limit=0
    )
    is_hot_key = F.col("code") == 0
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(is_hot_key), F.max("load")
    )
    assert (
        max(hot_row_count for _, hot_row_count, _ in partition_stats_df.collect())
        < 200_000
    )


def test_distributed_ranks_match_single_window_ranks(spark):
    rng = random.Random(1)
    rows = [
        (row_id, rng.choice(["a", "A", None]), rng.choice([0.0, 1.5, rng.gauss(1, 2)]))
        for row_id in range(600)
    ]
    scores_df = spark.createDataFrame(rows, "id long, land string, score double")
    groups = {"overall": [], "in_land": ["land"]}
    window_ranks = {
        name: F.rank()
        .over(Window.partitionBy(*partition_cols).orderBy("score"))
        .cast("long")
        for name, partition_cols in groups.items()
    }
    assert_same_table(
        with_ranks(scores_df, "score", groups, "id"),
        scores_df.withColumns(window_ranks),
    )


def test_ids_beyond_double_precision_are_ranked_exactly(spark):
    ids = [-(2**63), -1, *range(2**60, 2**60 + 300, 7), 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in reversed(ids)], "id long")
    assert sorted(with_ranks(df, "id", {"turn": []}).collect()) == list(
        zip(ids, range(1, 99))
    )


def test_place_filter_join_fallback_matches_predicate_for_same_name_cities(
    spark, awkward_dir
):
    inputs = Inputs(spark, awkward_dir)
    cities_df = filter_by_city_name(inputs.cities, "Velmora")
    joined_df = make_place_filter(cities_df, most_in_filter=1)(inputs.actuals).select(
        inputs.actuals.columns
    )
    assert_same_table(joined_df, make_place_filter(cities_df)(inputs.actuals))
