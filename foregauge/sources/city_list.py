"""Read and write the manually maintained city list as JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foregauge.schemas import CITY_CONFIG, LONG

PLAIN_LIST_SCHEMA = (
    "array<struct<name string, city_name string, country string, latitude double, longitude double,"
    " request_latitude double, request_longitude double>>"
)


def write_city_list(entries: DataFrame, output_dir: str) -> None:
    """Write the entries as JSON Lines to ``output_dir``, which must not exist yet."""
    entries.select(CITY_CONFIG.columns).write.json(output_dir, ignoreNullFields=False)


def read_city_list(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read entries from JSON Lines, or from one JSON array per file if ``multiline`` is set.

    Fields are matched by name and missing ones are null. A malformed entry fails the read, since
    skipping it would silently stop its city from being fetched.
    """
    return spark.read.json(
        path, CITY_CONFIG.schema, multiLine=multiline, mode="FAILFAST"
    )


def read_plain_list(spark: SparkSession, path: str) -> DataFrame:
    """Read one file of ``name``, ``country`` and the ``latitude`` and ``longitude`` to request.

    The file is a JSON array or JSON Lines, and may also use the ``CITY_CONFIG`` field names.
    Entries are numbered in file order and all assigned to collector 1.
    """
    text = F.btrim("value", F.lit(" \t\r\n"))
    lines_as_array = F.concat(
        F.lit("["), F.regexp_replace(text, r"\s*\n\s*", ","), F.lit("]")
    )
    json_array = F.when(text.startswith("["), text).otherwise(lines_as_array)
    entries = F.from_json(json_array, PLAIN_LIST_SCHEMA, {"mode": "FAILFAST"})
    exploded = spark.read.text(path, wholetext=True).select(
        F.posexplode(entries).alias("at", "one")
    )
    return exploded.select(
        (F.col("at") + 1).cast(LONG).alias("entry_id"),
        F.lit(1).cast(LONG).alias("collector_id"),
        F.coalesce("one.city_name", "one.name").alias("city_name"),
        "one.country",
        F.coalesce("one.request_latitude", "one.latitude").alias("request_latitude"),
        F.coalesce("one.request_longitude", "one.longitude").alias("request_longitude"),
    )
