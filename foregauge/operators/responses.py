"""Decode, validate and flatten raw responses into readings without a shuffle.

The ``decode_*`` and ``validate_*`` functions add a ``reason`` column, null for valid input, and
never drop rows. This matters because Spark fails silently on malformed input: ``from_json``
returns null and ``arrays_zip`` pads shorter arrays.
"""

import operator
import uuid
from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from foregauge.functions.clock import floor_to_hour, parse_stamp, parse_time
from foregauge.functions.labels import fetch_time_in_path
from foregauge.schemas import (
    DOUBLE,
    HOURLY_ARRAY_FIELDS,
    LOCATION_SCHEMA,
    MEASURES,
    LOCATION_KEY,
    STRING,
    struct_of,
)

FETCH_FAILED = "fetch_failed"
BAD_PATH = "bad_path"
BAD_STAMP = "bad_stamp"
BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
RAGGED_ARRAYS = "ragged"
BAD_TIME = "bad_time"

FIRST_ERROR_STATUS = 400
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
# Generated randomly per process so that it cannot collide with response content.
JSON_SENTINEL = uuid.uuid4().hex


def is_successful_response() -> Column:
    """Check for a non-error status and a non-null body of any content. The result is never null."""
    is_successful = (F.col("http_status") < FIRST_ERROR_STATUS) & F.col(
        "body"
    ).isNotNull()
    return is_successful.eqNullSafe(True)


def with_fetch_time(snapshots: DataFrame) -> DataFrame:
    """Add ``fetch_time`` by truncating ``fetched_at`` to the hour."""
    return snapshots.withColumn("fetch_time", floor_to_hour(F.col("fetched_at")))


def decode_snapshots(
    snapshots: DataFrame, optional_measures: Collection[str] = ()
) -> DataFrame:
    """Decode responses, adding ``fetch_time`` and the columns from :func:`decode_bodies`."""
    fetch_error = F.when(~is_successful_response(), FETCH_FAILED)
    return decode_bodies(with_fetch_time(snapshots), fetch_error, optional_measures)


def decode_archive_files(
    files: DataFrame, optional_measures: Collection[str] = ()
) -> DataFrame:
    """Decode archived files, adding ``fetch_time`` and the columns from :func:`decode_bodies`."""
    timestamped_df = files.withColumn(
        "fetch_time", fetch_time_in_path(F.col("file_path"))
    )
    return decode_bodies(
        timestamped_df,
        F.when(F.col("fetch_time").isNull(), BAD_PATH),
        optional_measures,
    )


def decode_bodies(
    df: DataFrame, earlier_reason: Column, optional_measures: Collection[str] = ()
) -> DataFrame:
    """Decode ``body`` into ``locations`` with parsed times, or set ``reason`` to the first error.

    Arrays in ``optional_measures`` may be missing from a location and are then filled with nulls.

    Only rejected rows keep their body, for quarantine. Valid bodies are parsed once. Bodies that
    do not match the schema are parsed again without it, to distinguish malformed JSON from a type
    mismatch.
    """
    body = F.when(earlier_reason.isNull(), F.col("body"))
    typed_df = _with_parsed_json(df, "typed", body, LOCATION_SCHEMA)
    unparsed_body = F.when(F.col("typed").isNull(), body)
    normalized_locations = F.transform(
        "typed",
        lambda loc: loc.withField(
            "hourly", _normalize_hourly(loc["hourly"], optional_measures)
        ).dropFields("fence"),
    )
    parsed_df = _with_parsed_json(
        typed_df, "untyped", unparsed_body, StructType()
    ).withColumn("timed", normalized_locations)

    validation_error = (
        F.when(
            F.col("typed").isNotNull(),
            _first_rejection_reason(lambda predicate: F.exists("timed", predicate)),
        )
        .when(F.col("untyped").isNotNull(), MISSING_FIELD)
        .otherwise(BAD_JSON)
    )
    validated_df = parsed_df.select(
        *df.columns,
        _pushdown_barrier(
            reason=F.coalesce(earlier_reason, validation_error),
            locations=F.col("timed"),
        ),
    )
    is_valid = F.col("reason").isNull()
    return validated_df.withColumns(
        {
            "body": F.when(~is_valid, F.col("body")),
            "locations": F.when(is_valid, F.col("locations")),
        }
    )


def validate_series(series: DataFrame) -> DataFrame:
    """Validate decoded locations, adding ``fetch_time``, ``reason`` and ``timed``.

    ``timed`` is ``hourly`` with parsed times. Only rejected rows keep the original ``hourly``, for
    quarantine.
    """
    parsed_df = series.withColumns(
        {
            "fetch_time": parse_stamp(F.col("fetch_stamp")),
            "timed": _normalize_hourly(F.col("hourly")),
        }
    )
    location = F.struct(*LOCATION_KEY, F.col("timed").alias("hourly"))
    validation_error = _first_rejection_reason(lambda predicate: predicate(location))
    reason = F.when(F.col("fetch_time").isNull(), BAD_STAMP).otherwise(validation_error)
    validation_result = _pushdown_barrier(reason=reason, timed=F.col("timed"))
    validated_df = parsed_df.select(*series.columns, "fetch_time", validation_result)
    return validated_df.withColumn(
        "hourly", F.when(F.isnotnull("reason"), F.col("hourly"))
    )


def validate_hourly_arrays(series: DataFrame) -> DataFrame:
    """Add ``reason``, checking only that the hourly arrays are present and of equal length."""
    hourly = F.col("hourly")
    reason = F.when(_has_missing_array(hourly), MISSING_FIELD).when(
        _has_length_mismatch(hourly), RAGGED_ARRAYS
    )
    return series.withColumn("reason", reason)


def accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reason").isNull()).drop("reason", "body")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reason").isNotNull())


def reading_count() -> Column:
    """Return the number of readings in a decoded response, or null if it was rejected."""
    hour_counts = F.transform("locations", lambda loc: F.size(loc["hourly"]["time"]))
    return F.aggregate(hour_counts, F.lit(0).cast("long"), lambda acc, x: acc + x)


def explode_locations(decoded_df: DataFrame) -> DataFrame:
    """Explode to one row per location, with ``location_pos``, coordinates and ``hourly``."""
    exploded_df = decoded_df.select(
        "*", F.posexplode("locations").alias("location_pos", "location")
    )
    return exploded_df.select("*", "location.*").drop("locations", "location")


def explode_hours(series: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode the ``hourly`` arrays to one row per position, with ``hour_pos``, time and measures.

    With ``keep_empty``, a location with empty arrays produces one row with nulls in those columns.
    """
    zipped_hours = F.arrays_zip(
        *[F.col(f"hourly.{name}").alias(name) for name in HOURLY_ARRAY_FIELDS]
    )
    explode_func = F.posexplode_outer if keep_empty else F.posexplode
    exploded_df = series.select(
        "*", explode_func(zipped_hours).alias("hour_pos", "hour")
    )
    return exploded_df.select("*", "hour.*").drop("hourly", "hour")


def _with_parsed_json(
    df: DataFrame, output_col: str, body: Column, schema: StructType
) -> DataFrame:
    """Parse ``body`` into an array column, null unless it is an object or non-empty object array.

    The JSON reader ignores trailing content after a complete value. To detect it, the body is
    wrapped between two sentinels in a three-element array. Anything other than exactly one
    complete value either fails to parse or displaces the closing sentinel.
    """
    sentinel = f'{{"fence":"{JSON_SENTINEL}"}}'
    is_array = body.rlike(r"\A\s*\[")
    prefix = F.when(is_array, f'{{"listed":[[{sentinel}],').otherwise(
        f'{{"bare":[{sentinel},'
    )
    suffix = F.when(is_array, f",[{sentinel}]]}}").otherwise(f",{sentinel}]}}")
    item_schema = StructType([*schema, StructField("fence", STRING)])
    envelope_schema = struct_of(
        listed=ArrayType(ArrayType(item_schema)),
        bare=ArrayType(item_schema),
        unreadable=STRING,
    )
    parsed_json = F.from_json(
        F.concat(prefix, body, suffix), envelope_schema, STRICT_JSON
    )

    envelope = F.col("envelope")
    parts = F.coalesce(
        envelope["listed"], F.transform(envelope["bare"], lambda obj: F.array(obj))
    )
    first, objects, last = [F.get(parts, position) for position in range(3)]
    has_sentinels = (F.get(first, 0)["fence"] == JSON_SENTINEL) & (
        F.get(last, 0)["fence"] == JSON_SENTINEL
    )
    is_complete = (
        envelope["unreadable"].isNull() & has_sentinels & (F.size(objects) > 0)
    )
    is_valid = is_complete & F.forall(objects, lambda obj: obj.isNotNull())
    return df.withColumn("envelope", parsed_json).withColumn(
        output_col, F.when(is_valid, objects)
    )


def _pushdown_barrier(**columns: Column) -> Column:
    """Project columns through a generator to block predicate pushdown.

    Otherwise, a downstream filter would repeat the parsing for every reference to these columns.
    """
    return F.inline(
        F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    )


def _normalize_hourly(
    hourly: Column, optional_measures: Collection[str] = ()
) -> Column:
    """Parse the time array and replace missing optional measures with arrays of nulls."""
    normalized = hourly.withField("time", F.transform(hourly["time"], parse_time))
    for name in optional_measures:
        null_array = F.array_repeat(F.lit(None).cast(DOUBLE), F.size(hourly["time"]))
        normalized = normalized.withField(name, F.coalesce(hourly[name], null_array))
    return normalized


def _first_rejection_reason(
    any_location: Callable[[Callable[[Column], Column]], Column],
) -> Column:
    def has_missing_field(loc: Column) -> Column:
        return (
            loc["latitude"].isNull()
            | loc["longitude"].isNull()
            | _has_missing_array(loc["hourly"])
        )

    def has_invalid_time(loc: Column) -> Column:
        return F.exists(loc["hourly"]["time"], lambda time: time.isNull())

    return (
        F.when(any_location(has_missing_field), MISSING_FIELD)
        .when(
            any_location(lambda loc: _has_length_mismatch(loc["hourly"])), RAGGED_ARRAYS
        )
        .when(any_location(has_invalid_time), BAD_TIME)
    )


def _has_missing_array(hourly: Column) -> Column:
    return reduce(operator.or_, [hourly[name].isNull() for name in HOURLY_ARRAY_FIELDS])


def _has_length_mismatch(hourly: Column) -> Column:
    expected_length = F.size(hourly["time"])
    return reduce(
        operator.or_, [F.size(hourly[name]) != expected_length for name in MEASURES]
    )
