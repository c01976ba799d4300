"""Stage responses as series and readings with surrogate ids, as input for the cleaning jobs.

Staging is incremental: series are built from unprocessed responses, and readings from unprocessed
series. Each step is a single commit, so if a run fails between them, the next run resumes there.
Ids increase in arrival order and may have gaps, which avoids computing a running sum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foregauge.functions.clock import format_stamp, format_time, parse_stamp, parse_time
from foregauge.jobs.load_log import read_unprocessed_snapshots
from foregauge.jobs.loading import staged_snapshots
from foregauge.jobs.quarantine import REJECTED_SNAPSHOTS, quarantine
from foregauge.operators import responses
from foregauge.operators.ranking import with_ranks
from foregauge.schemas import INT, LOCATION_SERIES, LONG, RAW_READINGS
from foregauge.sources.store import Store
from foregauge.sources.tables import bootstrap_tables

STAGED_SERIES = LOCATION_SERIES.extended(snapshot_id=LONG, location_pos=INT)
STAGED_READINGS = RAW_READINGS.extended(
    series_id=LONG, snapshot_id=LONG, location_pos=INT, hour_pos=INT
)


def stage(store: Store, data_dir: str) -> None:
    """Append series and readings for the responses in ``data_dir`` that are not yet staged."""
    bootstrap_tables(store, store.root.path, [LOCATION_SERIES, RAW_READINGS])
    _add_series(store, data_dir)
    _add_readings(store)


def _add_series(store: Store, data_dir: str) -> None:
    snapshots, bookmark = read_unprocessed_snapshots(store, STAGED_SERIES, data_dir)
    with staged_snapshots(snapshots) as decoded:
        quarantine(store, REJECTED_SNAPSHOTS, decoded)
        valid_responses = responses.accepted(decoded)
        snapshot_ranks = with_ranks(
            valid_responses.select("snapshot_id"), "snapshot_id", {"turn": []}
        )
        first_id = store.next_id(STAGED_SERIES) + (F.col("turn") - 1) * _max_array_size(
            valid_responses, "locations"
        )
        series = responses.explode_locations(
            valid_responses.join(snapshot_ranks, "snapshot_id")
        ).withColumns(
            {
                "series_id": first_id + F.col("location_pos"),
                "fetch_stamp": format_stamp(F.col("fetch_time")),
                "hourly": F.col("hourly").withField(
                    "time", F.transform("hourly.time", format_time)
                ),
            }
        )
        store.append(STAGED_SERIES, series, notes=bookmark)


def _add_readings(store: Store) -> None:
    metadata = store.listing(STAGED_READINGS).notes
    change = store.change_since(STAGED_SERIES, metadata)
    high_watermark = metadata.get("last_series_id", 0)
    series = store.read_folders(STAGED_SERIES, change.added).filter(
        F.isnotnull("snapshot_id") & (F.col("series_id") > high_watermark)
    )
    series_offset = F.col("series_id") - (
        series.agg(F.min("series_id")).first()[0] or 0
    )
    first_id = store.next_id(STAGED_READINGS) + series_offset * _max_array_size(
        series, "hourly.time"
    )
    with_fetch_time = series.withColumn("fetch_time", parse_stamp(F.col("fetch_stamp")))
    readings = responses.explode_hours(with_fetch_time).withColumns(
        {"reading_id": first_id + F.col("hour_pos"), "time": parse_time(F.col("time"))}
    )
    bookmark = {"last_series_id": change.now.notes.get("last_id", 0), **change.bookmark}
    store.append(STAGED_READINGS, readings, notes=bookmark)


def _max_array_size(df: DataFrame, array_col: str) -> Column:
    return F.lit(df.agg(F.max(F.size(array_col))).first()[0]).cast(LONG)
