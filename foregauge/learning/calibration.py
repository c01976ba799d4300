"""Grouped isotonic regression using the pool adjacent violators algorithm (PAVA).

Adjacent violators can be pooled in any order with the same result. The first pass therefore pools
each narrow band of values independently, and a second pass pools the remaining blocks per group.
The fitted rates are then propagated back to the bands. Apart from sorting, the cost is linear in
the number of values.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foregauge.schemas import DOUBLE, LONG, struct_of
from foregauge.session import checkpoint_dataframe, add_package_to_worker_path

BLOCK_SCHEMA = struct_of(
    group=LONG, band=DOUBLE, start=DOUBLE, trials=LONG, successes=LONG
)
STEP_SCHEMA = struct_of(group=LONG, band=DOUBLE, start=DOUBLE, rate=DOUBLE)


def with_isotonic_fit(
    counts: DataFrame,
    group: str,
    value: str,
    trials: str,
    successes: str,
    name: str,
    band_width: float = 2.0,
) -> DataFrame:
    """Add the least-squares success rate that is non-decreasing in ``value`` within each group.

    ``counts`` has one row per integer ``group`` and ``value``, with trial and success counts.
    """
    add_package_to_worker_path(counts.sparkSession)
    banded = checkpoint_dataframe(counts).withColumn(
        "band", F.rint(F.col(value) / band_width)
    )
    initial_blocks = banded.select(group, "band", value, trials, successes).toDF(
        *BLOCK_SCHEMA.fieldNames()
    )
    blocks = initial_blocks.groupBy("group", "band").applyInArrow(
        _pool_blocks, BLOCK_SCHEMA
    )
    steps = blocks.groupBy("group").applyInArrow(_fit_isotonic_rates, STEP_SCHEMA)

    # Every band starts with a step, so rates can be forward-filled within each band.
    combined = banded.unionByName(
        steps.toDF(group, "band", value, "rate"), allowMissingColumns=True
    )
    fitted_rate = F.max("rate").over(Window.partitionBy(group, "band").orderBy(value))
    return (
        combined.withColumn(name, fitted_rate)
        .filter(F.isnull("rate"))
        .select(*counts.columns, name)
    )


def _pool_blocks(blocks: pa.Table) -> pa.Table:
    blocks = blocks.sort_by("start")
    start_indices, trials, successes = _pool_adjacent_violators(blocks)
    starts = blocks.select(["group", "band", "start"]).take(start_indices)
    return starts.append_column("trials", [trials]).append_column(
        "successes", [successes]
    )


def _fit_isotonic_rates(blocks: pa.Table) -> pa.Table:
    blocks = blocks.sort_by("start")
    start_indices, trials, successes = _pool_adjacent_violators(blocks)
    rates = np.repeat(successes / trials, np.diff(start_indices, append=len(blocks)))
    return blocks.select(["group", "band", "start"]).append_column("rate", [rates])


def _pool_adjacent_violators(blocks: pa.Table) -> np.ndarray:
    """Pool sorted blocks until rates strictly increase. Return pool start indices and counts."""
    pools = []
    counts = zip(
        blocks["trials"].to_numpy().tolist(), blocks["successes"].to_numpy().tolist()
    )
    for start_index, (trials, successes) in enumerate(counts):
        while pools and pools[-1][2] * trials >= successes * pools[-1][1]:
            start_index, prev_trials, prev_successes = pools.pop()
            trials = trials + prev_trials
            successes = successes + prev_successes
        pools.append((start_index, trials, successes))
    return np.array(pools).T
