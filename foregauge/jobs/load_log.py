"""Load each response exactly once and log the outcome.

The log is written last, together with a bookmark of the responses it covers. An interrupted run
is completed by the next one, whose counts come from the stored facts and so include rows from
the first attempt. Progress does not depend on wall-clock time, so late responses are still loaded.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foregauge.functions.ranges import CLAMPED_RANGES
from foregauge.jobs.keyed import read_overlapping_rows
from foregauge.jobs.loading import TRACED_FACTS, load_decoded, staged_snapshots
from foregauge.jobs.quarantine import REJECTED_SNAPSHOTS
from foregauge.operators import responses
from foregauge.operators.facts import union_facts
from foregauge.operators.selection import filter_new_records
from foregauge.schemas import BOOLEAN, LONG, RAW_SNAPSHOTS, TIMESTAMP, Table, struct_of
from foregauge.sources.layout import Footprint
from foregauge.sources.store import Store
from foregauge.sources.tables import read_table

CLAMP_COUNTS = {
    "temperature_clamped": "temperature_2m",
    "humidity_clamped": "relative_humidity_2m",
    "probability_clamped": "precipitation_probability",
}
COUNTS = [
    "reading_count",
    *CLAMP_COUNTS,
    "actuals_added",
    "forecasts_added",
    "ignored_count",
]
LOAD_LOG = Table(
    "load_log",
    struct_of(
        snapshot_id=LONG,
        fetch_time=TIMESTAMP,
        loaded=BOOLEAN,
        **dict.fromkeys(COUNTS, LONG),
    ),
    key=["snapshot_id"],
)


def load_unlogged(
    store: Store, data_dir: str, strict: bool = False, optional: Collection[str] = ()
) -> None:
    """Load the responses in ``data_dir`` that are not in the load log yet, and log them."""
    snapshots, bookmark = read_unprocessed_snapshots(store, LOAD_LOG, data_dir)
    with staged_snapshots(snapshots, optional) as decoded:
        footprints = load_decoded(
            store, decoded, ["snapshot_id"], REJECTED_SNAPSHOTS, strict, TRACED_FACTS
        )
        store.append(
            LOAD_LOG, _build_log_entries(store, decoded, footprints), notes=bookmark
        )


def read_unprocessed_snapshots(
    store: Store, log_table: Table, data_dir: str
) -> tuple[DataFrame, dict]:
    """Return the responses whose id is not in ``log_table``, and the bookmark to save there.

    For a stored table, only writes since the last bookmark are read. For an export, only the
    id column is scanned up to the first new response.
    """
    source = Store(store.spark, data_dir)
    listing = store.listing(log_table)
    change = source.change_since(RAW_SNAPSHOTS, listing.notes)
    if change.now.exists:
        snapshots = source.read_folders(RAW_SNAPSHOTS, change.added)
    else:
        snapshots = read_table(store.spark, data_dir, RAW_SNAPSHOTS)

    def build_min_id_filter(df: DataFrame) -> Column:
        return F.col("snapshot_id") >= df.agg(F.min("snapshot_id")).first()[0]

    if listing.folders:
        processed = store.read_folders(log_table, listing.folders).filter(
            build_min_id_filter(snapshots)
        )
        is_recent = build_min_id_filter(
            filter_new_records(snapshots, processed, RAW_SNAPSHOTS.key)
        )
        snapshots = filter_new_records(
            snapshots.filter(is_recent), processed.filter(is_recent), RAW_SNAPSHOTS.key
        )
    return snapshots, change.bookmark


def _build_log_entries(
    store: Store, decoded: DataFrame, footprints: Mapping[str, Footprint]
) -> DataFrame:
    def count_clamped(measure: str) -> Column:
        values = F.flatten(f"locations.hourly.{measure}")
        return F.array_size(F.filter(values, CLAMPED_RANGES[measure].broken_by)).cast(
            LONG
        )

    snapshot_stats = decoded.select(
        "snapshot_id",
        "fetch_time",
        F.isnull("reason").alias("loaded"),
        responses.reading_count().alias("reading_count"),
        *[count_clamped(measure).alias(name) for name, measure in CLAMP_COUNTS.items()],
    )
    overlapping_facts = union_facts(
        {
            fact: read_overlapping_rows(store, table, footprints[fact])
            for fact, table in TRACED_FACTS.items()
        }
    )
    added_counts = overlapping_facts.groupBy("snapshot_id").agg(
        *[
            F.count_if(F.col("fact") == fact).alias(f"{fact}s_added")
            for fact in TRACED_FACTS
        ]
    )
    ignored_count = (
        F.col("reading_count") - F.col("actuals_added") - F.col("forecasts_added")
    )
    return (
        snapshot_stats.join(added_counts, "snapshot_id", "left")
        .fillna(0)
        .withColumn("ignored_count", ignored_count)
    )
