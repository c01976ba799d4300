"""Fact tables keyed by city id instead of coordinates, loaded with stricter validation."""

import logging
from collections import Counter
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foregauge.jobs.keyed import insert_new
from foregauge.jobs.quarantine import REJECTED_READINGS, count_reasons, quarantine
from foregauge.operators import cleaning, facts
from foregauge.operators.cities import with_city
from foregauge.operators.responses import accepted
from foregauge.operators.selection import deduplicate
from foregauge.schemas import (
    ACTUAL,
    FORECAST,
    INT,
    LONG,
    MEASURE_TYPES,
    LOCATION_KEY,
    PLACE_TYPES,
    STRING,
    TIMESTAMP,
    Table,
    struct_of,
)
from foregauge.session import run_concurrently, staged
from foregauge.sources.store import Store

log = logging.getLogger(__name__)

TIME_COLUMNS = {ACTUAL: "observed_time", FORECAST: "target_time"}


def _city_fact_schema(fact: str):
    time_fields = {TIME_COLUMNS[fact]: TIMESTAMP, "fetch_time": TIMESTAMP}
    return struct_of(
        id=LONG, city_id=LONG, **time_fields, lead_time_hours=LONG, **MEASURE_TYPES
    )


CITY_ACTUALS = Table(
    "city_actual",
    _city_fact_schema(ACTUAL),
    key=["city_id", "observed_time"],
    dated_by="observed_time",
    row_id="id",
)
CITY_FORECASTS = Table(
    "city_forecast",
    _city_fact_schema(FORECAST),
    key=["city_id", "fetch_time", "target_time"],
    dated_by="fetch_time",
    row_id="id",
)
CITY_FACT_TABLES = {ACTUAL: CITY_ACTUALS, FORECAST: CITY_FORECASTS}
# The strict load also stores per-row counts of imputed and missing measures.
CITY_FACT_TABLES_WITH_GAP_COUNTS = {
    fact: table.extended(filled_count=INT, missing_count=INT)
    for fact, table in CITY_FACT_TABLES.items()
}
PLACES_WITHOUT_CITY = Table(
    "places_without_city",
    struct_of(fact=STRING, **PLACE_TYPES, row_count=LONG),
    key=["fact", *LOCATION_KEY],
)


def migrate(
    store: Store, source_facts: Mapping[str, DataFrame], cities: DataFrame
) -> None:
    """Copy facts into the city-keyed tables, and count rows with no matching city per location.

    Previously migrated rows keep their ids.
    """

    def copy_fact_table(fact: str) -> None:
        matched = with_city(source_facts[fact], cities, ["city_id"]).filter(
            F.isnotnull("city_id")
        )
        _insert(store, CITY_FACT_TABLES, fact, matched)

    def report_unmatched() -> None:
        by_location = facts.union_facts(source_facts).groupBy("fact", *LOCATION_KEY)
        unmatched = by_location.agg(F.count("*").alias("row_count")).join(
            cities, LOCATION_KEY, "left_anti"
        )
        if store.replace(PLACES_WITHOUT_CITY, unmatched).count:
            log.warning(
                "Some rows have no city; see %s", store.root / PLACES_WITHOUT_CITY.name
            )

    run_concurrently(
        store.spark,
        [*[partial(copy_fact_table, fact) for fact in source_facts], report_unmatched],
    )


def validate_and_load(
    store: Store, readings: DataFrame, cities: DataFrame, gap_strategy: str = "flag"
) -> dict[str, int]:
    """Load raw readings without clamping, and return how many rows each rule rejected.

    Rows with a null time, no matching city or an out-of-range value are quarantined. Each fetch's
    row with the nearest lead time becomes the actual, even if the fetch hour itself is missing.
    ``gap_strategy`` is applied before that selection, and never imputes from quarantined rows.
    """
    reason = (
        F.when(F.isnull("time"), "null_time")
        .when(F.isnull("city_id"), "unknown_place")
        .otherwise(cleaning.broken_rules())
    )
    enriched = with_city(cleaning.replace_nan_measures(readings), cities, ["city_id"])
    validated = enriched.withColumn("reason", reason)
    dedup_key = ["city_id", "fetch_time", "time"]
    deduplicated = facts.with_lead_time(
        deduplicate(accepted(validated).drop(*LOCATION_KEY), dedup_key, ["reading_id"])
    )
    cleaned = cleaning.handle_gaps(
        deduplicated, gap_strategy, series=["city_id", "fetch_time"]
    )

    with staged(facts.mark_nearest_lead(cleaned, ["city_id"])) as marked:
        batches = facts.split_by_nearest_lead(marked, ["city_id"])
        tasks = [
            partial(_insert, store, CITY_FACT_TABLES_WITH_GAP_COUNTS, *batch)
            for batch in batches.items()
        ]
        tasks.append(partial(quarantine, store, REJECTED_READINGS, validated))
        *_, reason_counts = run_concurrently(
            store.spark, [*tasks, partial(count_reasons, validated)]
        )

    rule_counts = Counter()
    for rules, count in reason_counts.items():
        rule_counts.update(dict.fromkeys(rules.split(","), count))
    for rule, count in rule_counts.items():
        log.warning("Rule %s rejected %d rows", rule, count)
    return dict(rule_counts)


def read_city_facts(
    store: Store, tables: Mapping[str, Table] = CITY_FACT_TABLES
) -> DataFrame:
    """Union both city-keyed fact tables, using ``target_time`` as the common time column."""
    return facts.union_facts(
        {
            fact: store.read(table).withColumnRenamed(TIME_COLUMNS[fact], "target_time")
            for fact, table in tables.items()
        }
    )


def _insert(
    store: Store, tables: Mapping[str, Table], fact: str, rows: DataFrame
) -> None:
    renamed = rows.withColumnsRenamed(
        {"time": TIME_COLUMNS[fact], "lead_time": "lead_time_hours"}
    )
    insert_new(store, tables[fact], renamed)
