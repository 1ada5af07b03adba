"""Find candidate road links for each point: the adjacent links, falling back to the nearest ones.

Points and links are co-partitioned by blocks of grid cells, so candidate pairs are generated only within each task.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    explode,
    hypot,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    pmod,
    radians,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from pingtrail import settings
from pingtrail.functions.geo import (
    EARTH_RADIUS_KM,
    cell_centre,
    cell_id_offset,
    great_circle_km,
    alias_point,
    point,
)
from pingtrail.operators.joins import join_lookup
from pingtrail.operators.keyed import top_per_key
from pingtrail.operators.proximity import find_k_nearest
from pingtrail.operators.sizes import SaltCounts, find_skewed_keys, estimate_partitions
from pingtrail.sources.scratch import materialize, materialize_with_metric

_BLOCK_CELLS = 32
# For a cell with no adjacent link, the search starts with its own square of blocks and the eight neighbouring squares.
_SQUARE_CELLS = 16 * _BLOCK_CELLS
_CELL_BATCH_SIZE = 512
# Significant bits in a cell id; the higher bits are only sign extension.
_CELL_BITS = 51
_N_NEAREST = 3
# Tolerance for floating-point error when pruning.
_SLACK_KM = 1e-3
_NEIGHBOUR_OFFSETS = [
    cell_id_offset(north, east) for north in (-1, 0, 1) for east in (-1, 0, 1)
]
_CORNER_OFFSETS = [cell_id_offset(north, east) for north in (-1, 1) for east in (-1, 1)]
_LINK_COLUMNS = [
    "road_id",
    "a_latitude",
    "a_longitude",
    "b_latitude",
    "b_longitude",
    "a_node",
    "b_node",
]


def link_midpoint() -> list[Column]:
    """Return the latitude and longitude of a link's midpoint."""
    return [(a + b) / 2 for a, b in zip(point("a_"), point("b_"))]


def with_nearby_links(
    points: DataFrame,
    links: DataFrame,
    roads: DataFrame,
    cells_per_degree: int,
    salt_cols: Sequence[str],
    rows_per_task: int,
) -> DataFrame:
    """Join each point to the links with an endpoint adjacent to its ``cell``, or else the three nearest the cell centre.

    Links are enriched from ``roads`` on ``road_id``; if there is no link, all link and road columns are null. The
    result is partitioned by ``bucket``: one per block, with skewed blocks salted by a hash of ``salt_cols``.
    """
    n_partitions = max(
        estimate_partitions(points, rows_per_task),
        estimate_partitions(links, rows_per_task),
    )
    points = points.withColumn("block", _block_of(col("cell")))
    skewed_blocks = find_skewed_keys(points, ["block"], rows_per_task)

    def repartition_by_bucket(df: DataFrame) -> DataFrame:
        return df.repartition(n_partitions, "bucket")

    adjacent_blocks = array(
        *(
            _block_of(col(node) + offset)
            for node in ("a_node", "b_node")
            for offset in _CORNER_OFFSETS
        )
    )
    replicated_links = _assign_salted_buckets(
        links.select(
            *_LINK_COLUMNS, explode(array_distinct(adjacent_blocks)).alias("block")
        ),
        skewed_blocks,
    )
    cells = (
        points.select("cell").distinct().withColumn("bucket", _block_of(col("cell")))
    )
    unmatched_cells = materialize(
        _join_bucket_links(
            repartition_by_bucket(cells),
            repartition_by_bucket(replicated_links),
            _is_adjacent(),
            "left_anti",
        ).select("cell")
    )
    unmatched_cells = unmatched_cells.select(
        "cell", *alias_point(cell_centre(col("cell"), cells_per_degree))
    )
    candidate_blocks = _blocks_to_search(
        unmatched_cells, _block_bounding_circles(links), cells_per_degree
    ).withColumnRenamed("block", "bucket")
    fallback_links = _nearest_links(
        _join_bucket_links(
            repartition_by_bucket(candidate_blocks),
            repartition_by_bucket(replicated_links),
            lit(True),
            "inner",
        ),
        cells_per_degree,
    )
    # Assign each fallback link to its unmatched cell's block, and replace its node ids with that cell's id.
    fallback_keys = {
        "a_node": lit(None).cast("long"),
        "b_node": col("cell"),
        "block": _block_of(col("cell")),
    }
    fallback_links = (
        fallback_links.withColumns(fallback_keys)
        .select(*_LINK_COLUMNS, "block")
        .join(roads, "road_id")
    )

    # Shuffle the roads to the buckets separately, to avoid shuffling the far more numerous links by road_id.
    road_cols = [name for name in roads.columns if name != "road_id"]
    bucket_roads = join_lookup(
        materialize(replicated_links.select("bucket", "road_id").distinct()),
        roads,
        ["road_id"],
        ["bucket"],
    )
    roads_by_id = map_from_entries(
        collect_list(struct("road_id", struct(*road_cols)))
    ).alias("roads")
    enriched_links = repartition_by_bucket(replicated_links).join(
        repartition_by_bucket(bucket_roads)
        .groupBy("bucket")
        .agg(roads_by_id)
        .hint("shuffle_hash"),
        "bucket",
        "left",
    )
    enriched_links = enriched_links.select(
        *replicated_links.columns,
        *(col("roads")[col("road_id")][name].alias(name) for name in road_cols),
    )

    join_condition = when(isnull("a_node"), col("b_node") == col("cell")).otherwise(
        _is_adjacent()
    )
    candidate_links = enriched_links.unionByName(
        repartition_by_bucket(_assign_salted_buckets(fallback_links, skewed_blocks))
    )
    return _join_bucket_links(
        repartition_by_bucket(_assign_salted_buckets(points, skewed_blocks, salt_cols)),
        candidate_links,
        join_condition,
        "left",
    ).drop("a_node", "b_node")


def _block_of(cell: Column, cells_per_side: int = _BLOCK_CELLS) -> Column:
    """Return the id of the first cell in the block containing ``cell``. ``cells_per_side`` must be a power of two."""
    return cell.bitwiseAND(~cell_id_offset(cells_per_side - 1, cells_per_side - 1))


def _is_adjacent() -> Column:
    return (col("cell") - col("a_node")).isin(_NEIGHBOUR_OFFSETS) | (
        col("cell") - col("b_node")
    ).isin(_NEIGHBOUR_OFFSETS)


def _assign_salted_buckets(
    df: DataFrame, skewed_blocks: SaltCounts | None, salt_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace ``block`` with a ``bucket`` salted by ``salt_cols``, or replicate rows to every salt if none are given.

    The bucket for salt 0 is the block id itself.
    """
    if not skewed_blocks:
        return df.withColumnRenamed("block", "bucket")
    n_salts = col("n_shares")
    salt = (
        pmod(xxhash64(*salt_cols), n_salts)
        if salt_cols
        else explode(sequence(lit(0), n_salts - 1))
    )
    salted = skewed_blocks.added_to(df, ["block"]).withColumn("share", salt)
    bucket = col("block").bitwiseXOR(shiftleft("share", _CELL_BITS))
    return salted.withColumn("bucket", bucket).drop("block", "share", "n_shares")


def _join_bucket_links(
    df: DataFrame, links: DataFrame, condition: Column, how: str
) -> DataFrame:
    """Join rows to the links in the same bucket that satisfy ``condition``."""
    links = links.withColumnRenamed("bucket", "link_bucket").hint("shuffle_hash")
    return df.join(links, (col("bucket") == col("link_bucket")) & condition, how).drop(
        "link_bucket"
    )


def _nearest_links(candidates: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return each cell's nearest candidate links by midpoint distance, deduplicated across buckets."""
    order_cols = ["distance_km", *_LINK_COLUMNS]
    with_distance = candidates.withColumn(
        "distance_km",
        great_circle_km(cell_centre(col("cell"), cells_per_degree), link_midpoint()),
    )
    with_distance = with_distance.filter(col("distance_km") <= col("within_km"))
    nearest_per_bucket = top_per_key(
        with_distance, ["cell", "bucket"], order_cols, _N_NEAREST, "rank_no"
    ).select("cell", *order_cols)
    return top_per_key(
        nearest_per_bucket.repartition("cell").distinct(),
        ["cell"],
        order_cols,
        _N_NEAREST,
        "rank_no",
    )


def _block_bounding_circles(links: DataFrame) -> DataFrame:
    """Count the links that start in each block and compute a bounding circle around their midpoints."""
    lat_span, lon_span = (
        F.max(degrees) - F.min(degrees) for degrees in link_midpoint()
    )
    return links.groupBy(_block_of(col("a_node")).alias("block")).agg(
        count("*").alias("n_links"),
        *alias_point(
            (F.min(degrees) + F.max(degrees)) / 2 for degrees in link_midpoint()
        ),
        (radians(hypot(lat_span, lon_span) / 2) * EARTH_RADIUS_KM + _SLACK_KM).alias(
            "radius_km"
        ),
    )


def _blocks_to_search(
    cells: DataFrame, circles: DataFrame, cells_per_degree: int
) -> DataFrame:
    """Pair each ``cell`` with every ``block`` that may contain its nearest links; ``within_km`` bounds their distance."""
    circles, max_radius_km = materialize_with_metric(circles, F.max("radius_km"))
    square = _block_of(col("block"), _SQUARE_CELLS)
    circles_by_square = circles.withColumn(
        "square",
        explode(
            array(*(square + offset * _SQUARE_CELLS for offset in _NEIGHBOUR_OFFSETS))
        ),
    )
    cells_by_square = cells.withColumn("square", _block_of(col("cell"), _SQUARE_CELLS))
    n_partitions = settings.get_shuffle_partitions(cells.sparkSession)
    cells_by_square, circles_by_square = (
        df.repartition(n_partitions, "square").groupBy("square")
        for df in (cells_by_square, circles_by_square)
    )

    def search_cogroup(square_cells: pa.Table, square_circles: pa.Table) -> pa.Table:
        return _search_square(
            square_cells, square_circles, _SQUARE_CELLS / cells_per_degree
        )

    candidates = cells_by_square.cogroup(circles_by_square).applyInArrow(
        search_cogroup, "cell long, block long, within_km double"
    )
    candidates, n_unresolved = materialize_with_metric(
        candidates, count_if(isnull("block"))
    )
    local_matches = candidates.filter(isnotnull("block"))
    if not n_unresolved or max_radius_km is None:
        return local_matches
    fallback = candidates.filter(isnull("block")).select(
        "cell", *alias_point(cell_centre(col("cell"), cells_per_degree))
    )
    fallback = find_k_nearest(
        fallback, "cell", circles, "block", _N_NEAREST, margin_km=2 * max_radius_km
    )
    return local_matches.union(
        materialize(fallback.select("cell", "block", lit(math.inf).alias("within_km")))
    )


def _search_square(cells: pa.Table, circles: pa.Table, side_degrees: float) -> pa.Table:
    """Compute :func:`_blocks_to_search` for one square. A null block means the search must go beyond adjacent squares."""
    cell_ids, latitude, longitude = (
        cells[name].to_numpy() for name in ("cell", "latitude", "longitude")
    )
    block_ids, n_links, radius_km = (
        circles[name].to_numpy() for name in ("block", "n_links", "radius_km")
    )
    # A link's midpoint can lie slightly outside its block, and squares do not wrap around the antimeridian.
    side_radians = math.radians(side_degrees * (1 - _BLOCK_CELLS / _SQUARE_CELLS))
    coverage_km = EARTH_RADIUS_KM * np.arcsin(
        np.cos(np.radians(latitude)) * math.sin(side_radians)
    )
    coverage_km[np.abs(longitude) + side_degrees >= 180] = 0

    cell_vectors = _to_unit_vectors(cells)
    circle_vectors = _to_unit_vectors(circles)
    within_km = np.full(len(cell_ids), np.inf)
    pairs = [np.empty((0, 2), np.int64)]
    for start in range(0, len(cell_ids) if len(block_ids) else 0, _CELL_BATCH_SIZE):
        batch = slice(start, start + _CELL_BATCH_SIZE)
        distance_km = EARTH_RADIUS_KM * np.arccos(
            np.clip(cell_vectors[batch] @ circle_vectors.T, -1, 1)
        )
        within_km[batch] = np.min(
            distance_km + radius_km, axis=1, where=n_links >= _N_NEAREST, initial=np.inf
        )
        search_radius_km = np.where(
            within_km[batch] <= coverage_km[batch], within_km[batch], -np.inf
        )
        pairs.append(
            np.argwhere(distance_km - radius_km <= search_radius_km[:, None])
            + (start, 0)
        )
    cell_idx, block_idx = np.vstack(pairs).T
    is_unresolved = ~(within_km <= coverage_km)
    resolved = pa.table(
        {
            "cell": cell_ids[cell_idx],
            "block": block_ids[block_idx],
            "within_km": within_km[cell_idx],
        }
    )
    unresolved = pa.table(
        {
            "cell": cell_ids[is_unresolved],
            "block": pa.nulls(is_unresolved.sum(), pa.int64()),
            "within_km": within_km[is_unresolved],
        }
    )
    return pa.concat_tables([resolved, unresolved]).combine_chunks()


def _to_unit_vectors(points: pa.Table) -> np.ndarray:
    """Convert latitudes and longitudes to Earth-centred unit vectors."""
    lat, lon = (
        np.radians(points[name].to_numpy()) for name in ("latitude", "longitude")
    )
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
