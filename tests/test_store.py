"""Tests for table storage and partition layout."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from foregauge.jobs.compaction import compact
from foregauge.jobs.keyed import insert_new, upsert
from foregauge.schemas import DIM_CITIES, FACT_ACTUAL, FACT_FORECAST
from foregauge.sources import layout
from foregauge.sources.store import MissingTableError
from foregauge.sources.tables import bootstrap_tables, read_table
from tests.building import at, city, fact, make_dataframe, values
from tests.comparing import assert_same_table


def actuals(spark, temperatures_by_hour):
    rows = [
        fact(hour, 0, temperature) for hour, temperature in temperatures_by_hour.items()
    ]
    return make_dataframe(spark, FACT_ACTUAL, rows)


def list_parquet_files(store) -> set[Path]:
    return set(Path(store.root.path).rglob("*.parquet"))


def list_partition_dates(store) -> list[str]:
    return sorted(
        folder.rpartition("=")[2] for folder in store.listing(FACT_ACTUAL).folders
    )


def test_create_makes_empty_table_with_declared_schema(store):
    with pytest.raises(MissingTableError):
        store.read(FACT_ACTUAL)
    store.create(FACT_ACTUAL)
    assert store.read(FACT_ACTUAL).schema == FACT_ACTUAL.schema
    assert store.read(FACT_ACTUAL).isEmpty()


def test_columns_are_matched_by_name(spark, store):
    df = actuals(spark, {1: 5.0})
    store.append(FACT_ACTUAL, df.select(df.columns[::-1]))
    assert_same_table(store.read(FACT_ACTUAL), df)


def test_partitioned_export_is_read_until_table_is_bootstrapped(spark, store):
    df = actuals(spark, {1: 5.0, 25: 6.0})
    writer = df.withColumn("batch", F.lit(1)).write.partitionBy("batch", "latitude")
    writer.parquet(store.root / "fact_actual.parquet")
    assert_same_table(read_table(spark, store.root.path, FACT_ACTUAL), df)
    bootstrap_tables(store, store.root.path, [FACT_ACTUAL])
    store.drop(FACT_ACTUAL)
    with pytest.raises(MissingTableError):
        read_table(spark, store.root.path, FACT_ACTUAL)


def test_drop_retains_files_and_recreated_table_is_empty(spark, store):
    store.drop(DIM_CITIES)
    store.append(DIM_CITIES, make_dataframe(spark, DIM_CITIES, [city(1, "A")]))
    files = list_parquet_files(store)
    store.drop(DIM_CITIES)
    assert not store.exists(DIM_CITIES)
    store.create(DIM_CITIES)
    assert store.read(DIM_CITIES).isEmpty()
    assert list_parquet_files(store) == files
    assert store.unused_folders() == [str(path.parent) for path in files]


def test_failed_write_leaves_table_unchanged(spark, store):
    store.append(FACT_ACTUAL, actuals(spark, {1: 5.0}))
    failing_df = store.read(FACT_ACTUAL).withColumn(
        "rain", F.raise_error("disk full").cast("double")
    )
    with pytest.raises(Exception, match="disk full"):
        store.replace(FACT_ACTUAL, failing_df)
    with pytest.raises(RuntimeError, match="1 rows instead of 2"):
        store.replace(FACT_ACTUAL, actuals(spark, {1: 6.0}), expected_count=2)
    assert values(store.read(FACT_ACTUAL), "temperature_2m") == [5.0]


def test_reads_have_snapshot_isolation(spark, store):
    store.append(FACT_ACTUAL, actuals(spark, {1: 5.0}))
    before_df = store.read(FACT_ACTUAL)
    store.replace(FACT_ACTUAL, actuals(spark, {1: 6.0}))
    assert values(before_df, "temperature_2m") == [5.0]
    assert values(store.read(FACT_ACTUAL), "temperature_2m") == [6.0]


def test_listing_returns_latest_version_and_ignores_drafts(store):
    for _ in range(51):
        store.create(DIM_CITIES)
        store.drop(DIM_CITIES)
    store.root.create_text(
        "dim_cities/_listings/000002/00000200.json.left.draft", "half writ"
    )
    assert store.listing(DIM_CITIES).number == 102


def test_second_writer_cannot_overwrite_listing(store):
    store.root.create_text("listing.json", "first")
    with pytest.raises(FileExistsError):
        store.root.create_text("listing.json", "second")
    assert store.root.read_text("listing.json") == "first"


def test_date_partitions_can_be_filtered_by_native_parquet_reader(spark, store):
    insert_new(store, FACT_ACTUAL, actuals(spark, {1: 5.0, 25: 6.0, 49: 7.0}))
    assert list_partition_dates(store) == ["2026-07-30", "2026-07-31", "2026-08-01"]
    filtered_df = spark.read.parquet(store.root / "fact_actual").filter(
        "layout_date = DATE '2026-07-31'"
    )
    assert values(filtered_df, "temperature_2m") == [6.0]


def test_read_prunes_partitions_by_row_date_range(spark, store):
    for row in [fact(30, 24, 1.0), fact(24 * 400, 24 * 399, 2.0), fact(47, -1, 3.0)]:
        store.append(FACT_FORECAST, make_dataframe(spark, FACT_FORECAST, [row]))

    def read_temperatures(*dates: date) -> list[float]:
        return values(store.read(FACT_FORECAST, reaching=dates), "temperature_2m")

    assert read_temperatures(at(30).date()) == [1.0, 3.0]
    assert read_temperatures(at(0).date(), at(24 * 400).date()) == [2.0]


def test_insert_does_not_scan_unrelated_partitions(spark, store):
    store.append(FACT_ACTUAL, actuals(spark, {1: 5.0, 25: 6.0}))
    for path in list_parquet_files(store):
        if "2026-07-30" in str(path):
            path.write_text("made unreadable for the test")
    assert insert_new(store, FACT_ACTUAL, actuals(spark, {25: 7.0, 26: 8.0})).count == 1


def test_backfill_exceeding_hour_filter_limit_inserts_only_new_keys(
    spark, store, monkeypatch
):
    monkeypatch.setattr(layout, "MOST_HOURS_IN_FILTER", 2)
    store.append(FACT_ACTUAL, actuals(spark, {1: 5.0, 9: 6.0}))
    insert_new(store, FACT_ACTUAL, actuals(spark, {1: 0.0, 2: 7.0, 3: 8.0}))
    assert values(store.read(FACT_ACTUAL), "temperature_2m") == [5.0, 6.0, 7.0, 8.0]


def test_upsert_rewrites_only_partitions_with_updated_keys(spark, store):
    first, second, third = store.append(
        FACT_ACTUAL, actuals(spark, {1: 1, 25: 2, 49: 3})
    ).folders
    merged_df = upsert(store, FACT_ACTUAL, actuals(spark, {25: None, 50: 4}), ["time"])
    expected = [(1, "kept"), (3, "kept"), (4, "inserted"), (None, "updated")]
    assert values(merged_df, "temperature_2m", "action") == expected
    assert_same_table(store.read(FACT_ACTUAL), merged_df.drop("action"))
    assert {first, second, third} & set(store.listing(FACT_ACTUAL).folders) == {
        first,
        third,
    }
    assert store.unused_folders() == [store.root / f"fact_actual/{second}"]


def test_upsert_shuffles_only_affected_series(spark, store, monkeypatch):
    existing_rows = [
        fact(lead, lead, 1.0, (lat, 0.0)) for lat in range(50) for lead in (1, 2)
    ]
    store.append(FACT_FORECAST, make_dataframe(spark, FACT_FORECAST, existing_rows))
    original_conf = spark.conf.getAll
    shuffled_row_counts = []

    def into_folders_spy(table, df, sizes):
        shuffled_row_counts.append(df.count())
        return layout.into_folders(table, df, sizes)

    monkeypatch.setattr("foregauge.sources.store.into_folders", into_folders_spy)
    updates_df = make_dataframe(spark, FACT_FORECAST, [fact(1, 1, 9.0, (7, -0.0))])
    merged_df = upsert(store, FACT_FORECAST, updates_df, ["time"])
    assert values(merged_df, "temperature_2m", "action") == [(1, "kept")] * 99 + [
        (9, "updated")
    ]
    assert shuffled_row_counts == [2]
    assert spark.conf.getAll == original_conf


def test_upsert_handles_bucket_collisions_between_series(spark, store, monkeypatch):
    monkeypatch.setattr("foregauge.operators.sieve.BUCKETS", 2)
    existing_rows = [fact(1, 0, lat, (lat, 0.0)) for lat in range(20)]
    store.append(FACT_ACTUAL, make_dataframe(spark, FACT_ACTUAL, existing_rows))
    batch_df = make_dataframe(
        spark, FACT_ACTUAL, [fact(1, 0, None, (19, 0.0)), fact(2, 0, 30, (3, 0.0))]
    )
    merged_df = upsert(store, FACT_ACTUAL, batch_df, ["time"])
    expected = [(temperature, "kept") for temperature in range(19)] + [
        (30, "inserted"),
        (None, "updated"),
    ]
    assert values(merged_df, "temperature_2m", "action") == expected


def test_compaction_leaves_one_folder_per_date_and_preserves_rows(spark, store):
    for batch in [{1: 1}, {2: None}, {25: 3, 49: 4}, {73: 5}]:
        insert_new(store, FACT_ACTUAL, actuals(spark, batch))
    before_df = store.read(FACT_ACTUAL)
    assert list_partition_dates(store).count("2026-07-30") == 2
    assert len(compact(store, FACT_ACTUAL)) == 2
    assert list_partition_dates(store) == [
        "2026-07-30",
        "2026-07-31",
        "2026-08-01",
        "2026-08-02",
    ]
    assert_same_table(store.read(FACT_ACTUAL), before_df)
    assert compact(store, FACT_ACTUAL) == []
