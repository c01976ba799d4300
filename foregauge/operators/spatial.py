"""Exact neighbour searches on the globe, using a grid index to avoid a cross join.

Points are bucketed into a 3D Cartesian grid, so the poles and the antimeridian need no special
handling. Each cell is summarised by its point count, bounding box and a representative point
(the anchor). The box gives a lower bound on the distance to the cell's nearest point and the
anchor an upper bound, which resolves most cells from the summary alone. Of the rest, small cells
are compared point by point, and dense cells are subdivided and re-evaluated. Pruning never drops
a valid candidate.
"""

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foregauge.functions.sphere import (
    AXES,
    chord_to_metres,
    distance_m,
    metres_to_chord,
    position,
)
from foregauge.operators.components import connected_components
from foregauge.operators.lookup import join_dimension
from foregauge.schemas import LOCATION_KEY
from foregauge.session import checkpoint_to_parquet

SMALL_CELL_THRESHOLD = 64
SUBDIVISION_FACTOR = 4

# Well above the floating-point error in a position. Subdivision stops at this cell size.
TOLERANCE_M = 1e-4


def find_nearest_city(
    locations: DataFrame,
    cities: DataFrame,
    radius_m: int,
    small_cell_threshold: int = SMALL_CELL_THRESHOLD,
) -> DataFrame:
    """Return ``city_id`` and ``distance_m`` of each location's nearest city within the radius.

    Distances are whole metres, and ties go to the lowest id. Unmatched locations are omitted.
    """
    chord_radius = metres_to_chord(radius_m + 1)
    cell_size = 2 * chord_radius
    city_points = _to_cartesian_points(cities, ["city_id", *LOCATION_KEY])
    origins = _to_cartesian_points(locations, LOCATION_KEY).withColumnRenamed(
        "point", "origin"
    )
    probes = _explode_nearby_cells(origins, F.col("spot"), chord_radius, cell_size)

    candidate_dfs = []
    while True:
        city_points = city_points.withColumn(
            "cell", _grid_cell(F.col("spot"), cell_size)
        )
        is_dense = (F.col("size") > small_cell_threshold) & F.lit(
            cell_size > TOLERANCE_M
        )
        dense_cells = _summarise_cells(city_points).filter(is_dense)
        is_done = dense_cells.isEmpty()
        leaf_points = (
            city_points
            if is_done
            else _flag_selected_cells(city_points, dense_cells).filter(~F.col("marked"))
        )
        candidate_dfs.append(
            probes.join(leaf_points, "cell").select(
                "origin", _candidate_struct(F.col("point"))
            )
        )
        if is_done:
            break

        evaluated = checkpoint_to_parquet(
            _evaluate_probes(probes, dense_cells, radius_m)
        )
        candidate_dfs.append(evaluated.select("origin", "best"))
        unresolved = evaluated.filter("may_be_better").select("origin", "spot", "cell")
        cell_size /= SUBDIVISION_FACTOR
        city_points = checkpoint_to_parquet(
            _flag_selected_cells(city_points, unresolved)
            .filter("marked")
            .drop("marked")
        )
        subcells = city_points.select(
            "cell", _grid_cell(F.col("spot"), cell_size).alias("part")
        ).distinct()
        probes = unresolved.join(subcells, "cell").select(
            "origin", "spot", F.col("part").alias("cell")
        )

    candidates = reduce(DataFrame.union, candidate_dfs).toDF("origin", "offer")
    in_radius = candidates.filter(F.col("offer.distance_m") <= radius_m).select(
        "origin.*", "offer"
    )
    return (
        in_radius.groupBy(LOCATION_KEY)
        .agg(F.min("offer").alias("best"))
        .select(*LOCATION_KEY, "best.*")
    )


def cluster_by_distance(
    locations: DataFrame, link_m: int, small_cell_threshold: int = SMALL_CELL_THRESHOLD
) -> DataFrame:
    """Add a ``group`` id using single-linkage clustering with a maximum distance of ``link_m``.

    The initial grid cells (``home``) are small enough that all points in a cell are linked. The
    graph therefore needs one node per cell rather than per location, and one edge per linked pair.
    """
    cell_size = metres_to_chord(link_m + 0.25) / math.sqrt(3)
    components = connected_components(
        _find_linked_cells(
            _to_cartesian_points(locations, LOCATION_KEY),
            link_m,
            cell_size,
            small_cell_threshold,
        )
    )
    with_node = locations.withColumn(
        "node", _grid_cell(position(*map(F.col, LOCATION_KEY)), cell_size)
    )
    with_root = with_node.join(components, "node", "left")
    return with_root.select(
        *locations.columns, F.coalesce("root", "node").alias("group")
    )


def _candidate_struct(city: Column) -> Column:
    """Build a (distance from origin, city id) struct, so the best candidate sorts first."""
    distance = distance_m(F.col("origin"), city)
    return F.struct(distance.alias("distance_m"), city["city_id"].alias("city_id"))


def _evaluate_probes(probes: DataFrame, cells: DataFrame, radius_m: int) -> DataFrame:
    """Find each origin's ``best`` anchor and flag cells that could beat it as ``may_be_better``."""
    best = F.min(_candidate_struct(F.col("anchor"))).over(Window.partitionBy("origin"))
    lower_bound = _min_box_distance_m(
        F.col("spot"), F.col("spot"), F.col("low"), F.col("high")
    )
    best_possible = F.struct(lower_bound.alias("distance_m"), F.col("anchor.city_id"))
    may_be_better = (lower_bound <= radius_m) & (best_possible < F.col("best"))
    with_best = join_dimension(probes, cells, ["cell"], ["origin"], "inner").withColumn(
        "best", best
    )
    return with_best.select(
        "origin", "spot", "cell", "best", may_be_better.alias("may_be_better")
    )


def _find_linked_cells(
    points: DataFrame, link_m: int, cell_size: float, small_cell_threshold: int
) -> DataFrame:
    """Return edges between grid cells that contain points within ``link_m`` of each other."""
    initial_cell = _grid_cell(F.col("spot"), cell_size)
    cell_points = points.withColumns({"cell": initial_cell, "home": initial_cell})
    pairs = _find_neighbour_pairs(
        _summarise_cells(cell_points, ["home"]), metres_to_chord(link_m + 1) + cell_size
    )

    edge_dfs = []
    while True:
        evaluated = checkpoint_to_parquet(_evaluate_cell_pairs(pairs, link_m))
        linked = evaluated.filter("linked").select("one_home", "other_home")
        unresolved = evaluated.filter(~F.col("linked")).join(
            linked, linked.columns, "left_anti"
        )
        is_dense = (F.col("comparisons") > small_cell_threshold**2) & F.lit(
            cell_size > TOLERANCE_M
        )
        point_pairs = _expand_cell_pairs(
            unresolved.filter(~is_dense), cell_points.select("cell", "point")
        )
        close_pairs = point_pairs.filter(
            distance_m(F.col("one"), F.col("other")) <= link_m
        )
        edge_dfs += [linked, close_pairs.select(linked.columns)]
        dense_pairs = unresolved.filter(is_dense)
        if dense_pairs.isEmpty():
            return reduce(DataFrame.union, edge_dfs)

        cell_size /= SUBDIVISION_FACTOR
        cells_to_split = dense_pairs.select(
            F.explode(F.array("one.cell", "other.cell")).alias("cell")
        )
        remaining = (
            _flag_selected_cells(cell_points, cells_to_split)
            .filter("marked")
            .drop("marked")
        )
        subcell_columns = {
            "whole": F.col("cell"),
            "cell": _grid_cell(F.col("spot"), cell_size),
        }
        cell_points = checkpoint_to_parquet(remaining.withColumns(subcell_columns))
        subcells = _summarise_cells(cell_points, ["whole", "home"])
        pairs = _expand_cell_pairs(dense_pairs, subcells.select("whole", F.struct("*")))


def _evaluate_cell_pairs(pairs: DataFrame, link_m: int) -> DataFrame:
    """Prune cell pairs by bounding-box distance and flag those whose anchors are ``linked``."""
    left, right = F.col("one"), F.col("other")
    lower_bound = _min_box_distance_m(
        left["low"], left["high"], right["low"], right["high"]
    )
    return pairs.filter(lower_bound <= link_m).select(
        left,
        right,
        left["home"].alias("one_home"),
        right["home"].alias("other_home"),
        (distance_m(left["anchor"], right["anchor"]) <= link_m).alias("linked"),
        (left["size"].cast("double") * right["size"]).alias("comparisons"),
    )


def _to_cartesian_points(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack ``columns`` into a ``point`` struct and the Cartesian position into ``spot``."""
    coords = position(*map(F.col, LOCATION_KEY))
    return df.select(F.struct(*columns).alias("point"), coords.alias("spot"))


def _grid_cell(coords: Column, cell_size: float) -> Column:
    return F.struct(*[F.floor(coords[axis] / cell_size).alias(axis) for axis in AXES])


def _summarise_cells(points: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute each cell's point count (``size``), bounding box (``low``, ``high``) and ``anchor``."""

    def box_corner(agg_func: Callable[[str], Column]) -> Column:
        return F.struct(*[agg_func(f"spot.{axis}").alias(axis) for axis in AXES])

    return points.groupBy("cell", *extra_keys).agg(
        F.count("*").alias("size"),
        box_corner(F.min).alias("low"),
        box_corner(F.max).alias("high"),
        F.min("point").alias("anchor"),
    )


def _flag_selected_cells(points: DataFrame, selected_cells: DataFrame) -> DataFrame:
    """Add a ``marked`` flag for points in the selected cells. The join key may be heavily skewed."""
    flags = selected_cells.select("cell", F.lit(True).alias("marked")).distinct()
    return join_dimension(points, flags, ["cell"], ["point"]).fillna({"marked": False})


def _explode_nearby_cells(
    df: DataFrame, coords: Column, chord_radius: float, cell_size: float
) -> DataFrame:
    """Explode each row into one per ``cell`` in range: eight if cells are twice the radius wide."""
    exploded = df
    for axis in AXES:
        first = F.floor((coords[axis] - chord_radius) / cell_size)
        last = F.floor((coords[axis] + chord_radius) / cell_size)
        exploded = exploded.withColumn(axis, F.explode_outer(F.sequence(first, last)))
    return exploded.select(*df.columns, F.struct(*AXES).alias("cell"))


def _find_neighbour_pairs(cells: DataFrame, chord_radius: float) -> DataFrame:
    """Return cell pairs (``one``, ``other``) whose low corners may be within ``chord_radius``.

    Each cell has a bounded number of neighbours, so the pair count is linear in the cell count.
    """
    bucket_size = 2 * chord_radius
    cell_structs = cells.select(F.struct("*").alias("one"))
    left = _explode_nearby_cells(
        cell_structs, F.col("one.low"), chord_radius, bucket_size
    )
    right = cells.select(
        F.struct("*").alias("other"),
        _grid_cell(F.col("low"), bucket_size).alias("cell"),
    )
    return left.join(right, "cell").filter(F.col("one.cell") < F.col("other.cell"))


def _expand_cell_pairs(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Replace cells ``one`` and ``other`` with their contents, given as (cell, content) rows."""
    for side in ("one", "other"):
        keyed = pairs.withColumn("opened", F.col(f"{side}.cell")).drop(side)
        pairs = keyed.join(contents.toDF("opened", side), "opened")
    return pairs


def _min_box_distance_m(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> Column:
    """Return a lower bound, in metres, on the distance between points in two bounding boxes."""
    gaps = [
        F.greatest(
            other_low[axis] - high[axis], low[axis] - other_high[axis], F.lit(0.0)
        )
        for axis in AXES
    ]
    chord_length = F.sqrt(reduce(operator.add, [gap * gap for gap in gaps]))
    return chord_to_metres(F.greatest(chord_length - TOLERANCE_M, F.lit(0.0)))
