"""Load the star schema.

Tables are written independently, without a cross-table transaction. Each write is idempotent and
inserts only missing rows, so an interrupted load can be completed by rerunning it.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foregauge.jobs.curves import refresh_curves_if_present
from foregauge.jobs.keyed import insert_new, upsert
from foregauge.jobs.quarantine import (
    REJECTED_ENTRIES,
    REJECTED_FILES,
    REJECTED_READINGS,
    REJECTED_SNAPSHOTS,
    fail_if_rejected,
    quarantine,
)
from foregauge.operators import cleaning, responses
from foregauge.operators.cities import build_new_cities
from foregauge.operators.facts import (
    prepare_readings,
    extract_prepared_readings,
    split_facts,
    union_facts,
)
from foregauge.schemas import ACTUAL, DIM_CITIES, FACT_TABLES, FORECAST, LONG, Table
from foregauge.session import run_concurrently, staged
from foregauge.sources.archive import repartition_by_body_size
from foregauge.sources.layout import Footprint
from foregauge.sources.store import Store

NULL_KEY = "null_key"
POSITION = ["location_pos", "hour_pos"]

# Snapshot loads also record the source snapshot of each fact row, for lineage.
TRACED_FACTS = {
    fact: table.extended(snapshot_id=LONG) for fact, table in FACT_TABLES.items()
}

Outcome = TypeVar("Outcome")
KeyedWrite = Callable[[Store, Table, DataFrame, Sequence[str]], Outcome]


def add_cities(store: Store, entries: DataFrame) -> DataFrame:
    """Insert locations missing from the city dimension and return the inserted rows."""
    store.create(DIM_CITIES)
    appended = store.append(
        DIM_CITIES, build_new_cities(entries, store.read(DIM_CITIES))
    )
    return store.read_folders(DIM_CITIES, appended.folders)


def staged_snapshots(
    snapshots: DataFrame, optional: Collection[str] = ()
) -> AbstractContextManager[DataFrame]:
    """Decode snapshots once, in balanced partitions, and cache them for a ``with`` block."""
    return staged(
        responses.decode_snapshots(
            repartition_by_body_size(snapshots, ["snapshot_id"]), optional
        )
    )


def load_snapshots(
    store: Store,
    snapshots: DataFrame,
    strict: bool = False,
    optional: Collection[str] = (),
) -> None:
    """Load valid responses, keeping the earliest snapshot per key, and quarantine invalid ones."""
    with staged_snapshots(snapshots, optional) as decoded:
        load_decoded(
            store, decoded, ["snapshot_id"], REJECTED_SNAPSHOTS, strict, TRACED_FACTS
        )


def load_archive_files(
    store: Store, files: DataFrame, strict: bool = False, optional: Collection[str] = ()
) -> None:
    """Bulk load archived files, with the same result as loading them sequentially by fetch time."""
    repartitioned = repartition_by_body_size(files, ["file_path"])
    with staged(responses.decode_archive_files(repartitioned, optional)) as decoded:
        load_decoded(
            store, decoded, ["fetch_time", "file_path"], REJECTED_FILES, strict
        )


def load_hourly_entries(store: Store, decoded: DataFrame) -> None:
    """Load staged hourly archive entries, ordered by fetch time and collector."""
    load_decoded(store, decoded, ["fetch_time", "collector_id"], REJECTED_ENTRIES)


def load_readings(
    store: Store, readings: DataFrame, facts: Collection[str] = FACT_TABLES
) -> None:
    """Insert raw readings with new keys into the given fact tables (all by default)."""
    _write_readings(store, readings, insert_new, facts)


def merge_readings(store: Store, readings: DataFrame) -> DataFrame:
    """Upsert the last raw reading per key and return both fact tables with an ``action`` column."""
    return union_facts(_write_readings(store, readings, upsert, FACT_TABLES))


def read_facts(store: Store) -> DataFrame:
    """Return the union of both current fact tables, with a ``fact`` discriminator column."""
    return union_facts({fact: store.read(table) for fact, table in FACT_TABLES.items()})


def load_decoded(
    store: Store,
    decoded: DataFrame,
    arrival: Sequence[str],
    rejects: Table,
    strict: bool = False,
    tables: Mapping[str, Table] = FACT_TABLES,
) -> dict[str, Footprint]:
    """Load validated responses and return the footprint bounding their rows in each fact table.

    ``decoded`` is read several times, so callers should cache it with ``staged``. Responses are
    smaller than their readings and cheap to flatten.
    """
    if strict:
        fail_if_rejected(decoded)
    # An actual is within an hour of its fetch time, so fetch times determine both footprints.
    fetch_footprint = Footprint.of(
        responses.accepted(decoded), "fetch_time", responses.reading_count()
    )
    footprints = {ACTUAL: fetch_footprint.widened(1), FORECAST: fetch_footprint}
    order_cols = [*arrival, *POSITION]
    writes = [
        partial(
            insert_new,
            store,
            tables[fact],
            batch,
            order_cols,
            footprint=footprints[fact],
        )
        for fact, batch in split_facts(extract_prepared_readings(decoded)).items()
    ]
    run_concurrently(
        store.spark, [*writes, partial(quarantine, store, rejects, decoded)]
    )
    refresh_curves_if_present(store)
    return footprints


def _write_readings(
    store: Store,
    readings: DataFrame,
    write_fn: KeyedWrite[Outcome],
    facts: Collection[str],
) -> dict[str, Outcome]:
    null_key_rows = readings.filter(~cleaning.has_key()).withColumn(
        "reason", F.lit(NULL_KEY)
    )
    quarantine_write = partial(quarantine, store, REJECTED_READINGS, null_key_rows)
    with staged(prepare_readings(cleaning.clean_readings(readings))) as cleaned:
        batches = split_facts(cleaned)
        writes = [
            partial(write_fn, store, FACT_TABLES[fact], batches[fact], ["reading_id"])
            for fact in facts
        ]
        results = run_concurrently(store.spark, [*writes, quarantine_write])
    refresh_curves_if_present(store)
    return dict(zip(facts, results))
