"""City list validation, the city dimension and joins from readings to cities.

Readings are matched to cities on exact coordinates. These are the coordinates returned by the
API, which usually differ slightly from the requested ones.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foregauge.operators.lookup import join_dimension
from foregauge.operators.ranking import with_ranks
from foregauge.operators.selection import deduplicate
from foregauge.schemas import DIM_CITIES, FORECAST_DAYS, MEASURES, LOCATION_KEY
from foregauge.session import checkpoint_dataframe

CITY_COLUMNS = ["city_id", "city_name", "country"]
MAX_PLACES_IN_FILTER = 32


def has_valid_coordinates(prefix: str = "") -> Column:
    """Check that the prefixed latitude and longitude are in range. The result is never null."""
    latitude = F.col(f"{prefix}latitude")
    longitude = F.col(f"{prefix}longitude")
    return (latitude.between(-90, 90) & longitude.between(-180, 180)).eqNullSafe(True)


def validate_city_list(entries: DataFrame) -> DataFrame:
    """Set ``problem`` to the first failed check: ``bad_coordinates``, ``repeated``, ``no_name``."""
    first_entries = entries.groupBy(LOCATION_KEY).agg(
        F.min("entry_id").alias("first_entry_id")
    )
    joined_df = join_dimension(
        entries,
        checkpoint_dataframe(first_entries),
        LOCATION_KEY,
        spread_by=["entry_id"],
    )
    validation_error = (
        F.when(
            ~(has_valid_coordinates("request_") & has_valid_coordinates()),
            "bad_coordinates",
        )
        .when(F.col("first_entry_id") < F.col("entry_id"), "repeated")
        .when(F.coalesce(F.trim("city_name"), F.lit("")) == "", "no_name")
    )
    return joined_df.select(*entries.columns, validation_error.alias("problem"))


def build_forecast_requests(
    entries: DataFrame,
    forecast_days: int = FORECAST_DAYS,
    most_locations: int | None = None,
) -> DataFrame:
    """Batch each collector's valid request coordinates into parallel arrays, in entry order.

    By default, each collector makes one request. Setting ``most_locations`` splits longer lists
    into multiple requests with a zero-based ``request_no``, which also bounds the row size.
    """
    locations = entries.filter(has_valid_coordinates("request_")).select(
        "collector_id", "entry_id", "request_latitude", "request_longitude"
    )
    request_key = ["collector_id"]
    if most_locations:
        ranked_df = with_ranks(locations, "entry_id", {"position": ["collector_id"]})
        locations = ranked_df.withColumn(
            "request_no", F.floor((F.col("position") - 1) / most_locations)
        )
        request_key.append("request_no")
    location = F.struct("entry_id", "request_latitude", "request_longitude")
    batched_df = locations.groupBy(request_key).agg(
        F.sort_array(F.collect_list(location)).alias("points")
    )
    return batched_df.select(
        *request_key,
        F.col("points.request_latitude").alias("latitudes"),
        F.col("points.request_longitude").alias("longitudes"),
        F.size("points").cast("long").alias("location_count"),
        F.lit(MEASURES).alias("hourly"),
        F.lit(forecast_days).alias("forecast_days"),
    )


def build_new_cities(entries: DataFrame, existing_cities: DataFrame) -> DataFrame:
    """Build dimension rows for new locations, with IDs continuing from the maximum ``city_id``.

    For duplicate locations, the first entry determines the name and the ID order.
    """
    candidates = entries.dropna(subset=LOCATION_KEY).select(
        "entry_id", "city_name", "country", *LOCATION_KEY
    )
    new_cities = deduplicate(candidates, LOCATION_KEY, ["entry_id"]).join(
        existing_cities, LOCATION_KEY, "left_anti"
    )
    max_city_id = existing_cities.agg(F.max("city_id")).first()[0] or 0
    ranked_df = with_ranks(new_cities, "entry_id", {"turn": []})
    return ranked_df.withColumn("city_id", F.col("turn") + max_city_id).select(
        DIM_CITIES.columns
    )


def with_city(
    readings: DataFrame, cities: DataFrame, columns: Sequence[str] = CITY_COLUMNS
) -> DataFrame:
    """Left join city columns to readings on coordinates. Unmatched readings get nulls."""
    salt_cols = [
        name
        for name in ("time", "fetch_time", "reading_id")
        if name in readings.columns
    ]
    return join_dimension(
        readings, cities.select(*LOCATION_KEY, *columns), LOCATION_KEY, salt_cols
    )


def filter_by_city_name(cities: DataFrame, city_name: str) -> DataFrame:
    """Return all cities whose name matches exactly. Names are not unique."""
    return cities.filter(F.col("city_name") == F.lit(city_name))


def make_place_filter(
    cities: DataFrame, most_in_filter: int = MAX_PLACES_IN_FILTER
) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that filters rows to the locations in ``cities``.

    Up to ``most_in_filter`` locations use a literal predicate, which is pushed down to the scan
    to skip the row groups of other locations. Larger sets use a semi join.
    """
    locations = cities.select(LOCATION_KEY)
    coordinates = locations.take(most_in_filter + 1)
    if len(coordinates) > most_in_filter:
        return lambda df: df.join(locations, LOCATION_KEY, "left_semi")
    conditions = [
        _zero_safe_equals("latitude", lat) & _zero_safe_equals("longitude", lon)
        for lat, lon in coordinates
    ]
    return lambda df: df.filter(reduce(operator.or_, conditions, F.lit(False)))


def _zero_safe_equals(name: str, value: float) -> Column:
    """Test equality, avoiding pushdown for zero since Parquet filters distinguish 0.0 from -0.0."""
    return F.col(name) == value if value else F.abs(name) == 0.0
