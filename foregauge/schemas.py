"""The data model: measures, keys and the schema of every table.

There are two time axes, both naive UTC timestamps: ``time`` is the hour a value describes and
``fetch_time`` the hour it was retrieved. Their difference in whole hours is the lead time.
A reading with lead time 0 is the *actual*; any other is one version of a *forecast*.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The hourly variables that are requested from the forecast service, in column order.
MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "apparent_temperature",
    "precipitation",
    "precipitation_probability",
    "rain",
    "pressure_msl",
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_direction_80m",
    "wind_speed_80m",
]
TEMPERATURE = "temperature_2m"
DIRECTION_BY_HEIGHT = {10: "wind_direction_10m", 80: "wind_direction_80m"}
SCALAR_MEASURES = [
    name for name in MEASURES if name not in DIRECTION_BY_HEIGHT.values()
]
HOURLY_ARRAY_FIELDS = ["time", *MEASURES]
FORECAST_DAYS = 16

LOCATION_KEY = ["latitude", "longitude"]
REQUEST_COORDINATES = ["request_latitude", "request_longitude"]
SERIES_KEY = [*LOCATION_KEY, "fetch_time"]
TARGET_KEY = [*LOCATION_KEY, "time"]
VERSION_KEY = [*SERIES_KEY, "time"]

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """Table metadata used by readers and writers.

    ``key`` lists the primary key columns. ``dated_by`` names the timestamp column used for date
    partitioning; rows with the same key must agree on it. ``row_id`` names an ID column that the
    store generates when it is missing from the input. ``reaches`` names a second timestamp
    column whose date range is recorded for every partition.
    """

    name: str
    schema: StructType
    key: Sequence[str] = ()
    dated_by: str | None = None
    row_id: str | None = None
    reaches: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def extended(self, **columns: DataType) -> "Table":
        """Return a copy with extra columns, which readers using the original schema ignore."""
        return replace(self, schema=StructType([*self.schema, *struct_of(**columns)]))


MEASURE_TYPES = dict.fromkeys(MEASURES, DOUBLE)
PLACE_TYPES = dict.fromkeys(LOCATION_KEY, DOUBLE)
READING_TYPES = {
    "time": TIMESTAMP,
    **MEASURE_TYPES,
    **PLACE_TYPES,
    "fetch_time": TIMESTAMP,
}
SNAPSHOT_TYPES = {
    "snapshot_id": LONG,
    "collector_id": LONG,
    "fetched_at": TIMESTAMP,
    "http_status": INT,
    "body": STRING,
}

HOURLY_SCHEMA = struct_of(
    time=ArrayType(STRING), **dict.fromkeys(MEASURES, ArrayType(DOUBLE))
)
LOCATION_SCHEMA = struct_of(**PLACE_TYPES, hourly=HOURLY_SCHEMA)
SERIES_TYPES = {
    "series_id": LONG,
    "fetch_stamp": STRING,
    **PLACE_TYPES,
    "hourly": HOURLY_SCHEMA,
}
FACT_SCHEMA = struct_of(**READING_TYPES, lead_time=LONG)

READING_COLUMNS = list(READING_TYPES)
FACT_COLUMNS = FACT_SCHEMA.fieldNames()

# Input tables, from the least to the most processed.
CITY_CONFIG = Table(
    "city_config",
    struct_of(
        entry_id=LONG,
        collector_id=LONG,
        city_name=STRING,
        country=STRING,
        request_latitude=DOUBLE,
        request_longitude=DOUBLE,
        **PLACE_TYPES,
    ),
    key=["entry_id"],
)
SERVICE_ANSWERS = Table(
    "service_answers",
    struct_of(
        answer_id=LONG,
        **dict.fromkeys(REQUEST_COORDINATES, DOUBLE),
        asked_at=TIMESTAMP,
        attempt=INT,
        http_status=INT,
        body=STRING,
    ),
    key=["answer_id"],
)
RAW_SNAPSHOTS = Table(
    "raw_snapshots",
    struct_of(**SNAPSHOT_TYPES),
    key=["snapshot_id"],
    dated_by="fetched_at",
    row_id="snapshot_id",
)
HOURLY_ARCHIVE = Table(
    "hourly_archive",
    struct_of(
        collector_id=LONG,
        fetch_time=TIMESTAMP,
        snapshot_id=LONG,
        file_name=STRING,
        body=STRING,
    ),
    key=["collector_id", "fetch_time"],
    dated_by="fetch_time",
)
ARCHIVE_FILES = Table(
    "archive_files", struct_of(file_path=STRING, body=STRING), key=["file_path"]
)
LOCATION_SERIES = Table(
    "location_series", struct_of(**SERIES_TYPES), key=["series_id"], row_id="series_id"
)
RAW_READINGS = Table(
    "raw_readings", struct_of(reading_id=LONG, **READING_TYPES), row_id="reading_id"
)

# The star schema.
DIM_CITIES = Table(
    "dim_cities",
    struct_of(
        city_id=LONG,
        city_name=STRING,
        country=STRING,
        longitude=DOUBLE,
        latitude=DOUBLE,
    ),
    key=LOCATION_KEY,
)
FACT_ACTUAL = Table("fact_actual", FACT_SCHEMA, key=TARGET_KEY, dated_by="time")
FACT_FORECAST = Table(
    "fact_forecast", FACT_SCHEMA, key=VERSION_KEY, dated_by="fetch_time", reaches="time"
)

ACTUAL = "actual"
FORECAST = "forecast"
FACT_TABLES = {ACTUAL: FACT_ACTUAL, FORECAST: FACT_FORECAST}
STAR_TABLES = [DIM_CITIES, FACT_ACTUAL, FACT_FORECAST]
