"""Onboard cities for which only the request coordinates are known.

The service snaps each request to its own grid, and the facts use those grid coordinates. A city's
location is therefore resolved from the first valid response for its request coordinates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foregauge.jobs.archiving import Service
from foregauge.jobs.loading import add_cities
from foregauge.operators import responses
from foregauge.operators.cities import CITY_COLUMNS, has_valid_coordinates
from foregauge.operators.lookup import join_dimension
from foregauge.operators.selection import deduplicate, union_with_label
from foregauge.schemas import CITY_CONFIG, DIM_CITIES, LOCATION_KEY, REQUEST_COORDINATES
from foregauge.session import checkpoint_dataframe
from foregauge.sources.city_list import read_plain_list
from foregauge.sources.store import Store
from foregauge.sources.tables import bootstrap_tables, read_table


def onboard(
    store: Store, data_dir: str, service: Service, json_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Onboard a city list. Return its entries with resolved locations, and each entry's status.

    The list is read from ``data_dir`` by default. If ``json_path`` is given, that list is used
    instead and overwrites the store's city config.
    """
    bootstrap_tables(store, data_dir, [DIM_CITIES])
    if json_path:
        resolved = _resolve_places(read_plain_list(store.spark, json_path), service)
        store.replace(CITY_CONFIG, resolved)
    else:
        resolved = _resolve_places(
            read_table(store.spark, data_dir, CITY_CONFIG).drop(*LOCATION_KEY), service
        )

    cities = union_with_label(
        {"known": store.read(DIM_CITIES), "added": add_cities(store, resolved)},
        "origin",
    )
    first_entries = resolved.groupBy(LOCATION_KEY).agg(
        F.min("entry_id").alias("first_entry_id")
    )
    listed_cities = checkpoint_dataframe(cities.join(first_entries, LOCATION_KEY))
    matched = join_dimension(
        resolved.select("entry_id", *REQUEST_COORDINATES, *LOCATION_KEY),
        listed_cities,
        LOCATION_KEY,
        ["entry_id"],
    )
    status = (
        F.when(~has_valid_coordinates("request_"), "bad_coordinates")
        .when(F.isnull("city_id"), "unanswered")
        .when(F.col("origin") == "known", "known")
        .when(F.col("entry_id") == F.col("first_entry_id"), "added")
        .otherwise("repeated")
    )
    return resolved, matched.select(
        "entry_id", status.alias("status"), *CITY_COLUMNS, *LOCATION_KEY
    )


def _resolve_places(entries: DataFrame, service: Service) -> DataFrame:
    raw_responses = service.answers(entries.filter(has_valid_coordinates("request_")))
    decoded = responses.decode_snapshots(
        raw_responses.withColumnRenamed("asked_at", "fetched_at")
    )
    order_cols = ["fetched_at", "answer_id"]
    first_location = [F.col("locations")[0][name].alias(name) for name in LOCATION_KEY]
    valid_responses = responses.accepted(decoded).select(
        *REQUEST_COORDINATES, *order_cols, *first_location
    )
    locations = checkpoint_dataframe(
        deduplicate(valid_responses, REQUEST_COORDINATES, order_cols).drop(*order_cols)
    )
    return checkpoint_dataframe(
        join_dimension(entries, locations, REQUEST_COORDINATES, spread_by=["entry_id"])
    )
