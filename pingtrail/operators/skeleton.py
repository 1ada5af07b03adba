"""Skeletonization: thinning a raster of map cells to lines that are one cell wide."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, explode, isnull, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pingtrail import settings
from pingtrail.functions.instants import floor_div
from pingtrail.schemas import DOUBLE, LONG, columns
from pingtrail.sources.scratch import materialize_with_metric, release_materialized

TILE_CELLS = 512
TILE_KEY = ("tile_row", "tile_col")
# Each pass erodes one layer of cells from both sides. This initial count is enough for any real road.
_INITIAL_PASSES = 8
# Side of the block around a cell, and so the number of its cells covered by a line crossing it.
BLOCK_SIDE = 3
# A line passing through the square window of this radius around a cell covers at least 2 * radius + 1 cells.
_ENDPOINT_RADIUS = 3
# The eight neighbours as (row, col) offsets, clockwise from north.
_NEIGHBOUR_OFFSETS = (
    (1, 0),
    (1, 1),
    (0, 1),
    (-1, 1),
    (-1, 0),
    (-1, -1),
    (0, -1),
    (1, -1),
)
_LINK_COLUMNS = ("cell_row", "cell_col", "to_row", "to_col")

# Takes a margin and returns the distinct cells within that margin of each tile, partitioned by tile.
Rasterizer = Callable[[int], DataFrame]


class TileReducer(NamedTuple):
    """Reduces a tile's links to the rows to store.

    ``of`` receives the links that start in or adjacent to the tile, and a mask of those that start in it.
    The first column of ``schema`` must never be null.
    """

    schema: StructType
    of: Callable[[pa.Table, np.ndarray], pa.Table]


def build_skeleton_links(
    cells: DataFrame | Rasterizer,
    min_weight: float = 1,
    sum_cols: Sequence[str] = (),
    reducer: TileReducer | None = None,
) -> DataFrame:
    """Return links, in both directions, between adjacent cells on the skeleton of a set of distinct cells.

    A cell is foreground if its ``weight`` is at least ``min_weight``, or if its 3x3 block totals at least what
    a line of that weight would contribute, since a line along a cell border splits its weight across both sides.
    Each link has the totals of ``weight`` and ``sum_cols`` over the block around its start cell.

    Cells up to two apart are merged, and line endpoints bridge gaps of up to four cells. Thinning runs until
    convergence. The map is partitioned into tiles that overlap enough to give exactly the same result as
    thinning the whole map at once. The overlap is increased if a wide area needs more passes.

    With a :data:`Rasterizer` and a :class:`TileReducer`, cells and links stay local to the task that thins their tile.
    """
    passes = _INITIAL_PASSES
    measures = ["weight", *sum_cols]
    rasterizer = (
        partial(_partition_cells, cells, measures)
        if isinstance(cells, DataFrame)
        else cells
    )
    default_reducer = TileReducer(
        columns(
            **dict.fromkeys(_LINK_COLUMNS, LONG), **dict.fromkeys(measures, DOUBLE)
        ),
        _filter_own_links,
    )
    while True:
        links = _thin_tiles(
            rasterizer, min_weight, measures, passes, reducer or default_reducer
        )
        links, n_unconverged = materialize_with_metric(
            links, count_if(isnull(links.columns[0]))
        )
        if not n_unconverged:
            return links
        release_materialized(links)
        passes *= 4


def partition_by_tile(
    df: DataFrame, low: Sequence[Column], high: Sequence[Column], n_partitions: int
) -> DataFrame:
    """Replicate each row to every tile overlapping its ``low`` to ``high`` (row, col) range and repartition by tile."""
    for name, *bounds in zip(TILE_KEY, low, high):
        df = df.withColumn(
            name, explode(sequence(*(floor_div(bound, TILE_CELLS) for bound in bounds)))
        )
    # Tiles are compute-heavy for their size, so fix the partition count to prevent AQE from coalescing them.
    return df.repartition(n_partitions, *TILE_KEY)


def _partition_cells(
    cells: DataFrame, measures: Sequence[str], margin: int
) -> DataFrame:
    cells = cells.select("cell_row", "cell_col", *measures)
    low, high = (
        [F.col("cell_row") + offset, F.col("cell_col") + offset]
        for offset in (-margin, margin)
    )
    return partition_by_tile(
        cells, low, high, settings.get_shuffle_partitions(cells.sparkSession)
    )


def _filter_own_links(links: pa.Table, starts_in_tile: np.ndarray) -> pa.Table:
    return links.filter(starts_in_tile)


def _thin_tiles(
    rasterizer: Rasterizer,
    min_weight: float,
    measures: Sequence[str],
    passes: int,
    reducer: TileReducer,
) -> DataFrame:
    """Thin and reduce each tile, emitting an all-null row for any tile that does not converge within ``passes``."""
    # A cell's result depends on cells this far away: its block, endpoint detection, two dilations, two cells
    # per pass, its links, and its neighbours' links.
    margin = 1 + _ENDPOINT_RADIUS + 2 + 2 * passes + 1 + 1
    arrow_schema = to_arrow_schema(reducer.schema)

    def thin_tile(key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
        tile = [scalar.as_py() for scalar in key]
        links = _tile_links(tile, cells, min_weight, measures, passes)
        if links is None:
            return pa.Table.from_pylist([{}], arrow_schema)
        starts = np.column_stack(
            [links["cell_row"].to_numpy(), links["cell_col"].to_numpy()]
        )
        return reducer.of(links, (starts // TILE_CELLS == tile).all(axis=1))

    return rasterizer(margin).groupBy(*TILE_KEY).applyInArrow(thin_tile, reducer.schema)


def _tile_links(
    tile: Sequence[int],
    cells: pa.Table,
    min_weight: float,
    measures: Sequence[str],
    passes: int,
) -> pa.Table | None:
    """Return the links that start in or adjacent to a tile, or None if the tile needs more passes."""
    coords = np.column_stack(
        [cells["cell_row"].to_numpy(), cells["cell_col"].to_numpy()]
    )
    origin = coords.min(axis=0) - 4
    # Maps each pixel to its row index in ``cells``, or -1 if the pixel is empty.
    cell_index = np.full(coords.max(axis=0) + 5 - origin, -1)
    cell_index[*(coords - origin).T] = np.arange(len(coords))

    def sum_blocks(centres: np.ndarray, name: str) -> np.ndarray:
        block = np.array(
            [
                cell_index[*(centres - origin + offset).T]
                for offset in ((0, 0), *_NEIGHBOUR_OFFSETS)
            ]
        )
        return np.where(block >= 0, cells[name].to_numpy()[block], 0.0).sum(axis=0)

    is_foreground = (cells["weight"].to_numpy() >= min_weight) | (
        sum_blocks(coords, "weight") >= BLOCK_SIDE * min_weight
    )
    image = np.zeros(cell_index.shape, dtype=bool)
    image[*(coords[is_foreground] - origin).T] = True
    skeleton, last_removed = _thin(
        _dilate(image | _dilate(_find_endpoints(image))), passes
    )
    if ((np.argwhere(last_removed) + origin) // TILE_CELLS == tile).all(axis=1).any():
        return None
    links = _links(skeleton) + np.tile(origin, 2)
    offsets = links[:, :2] - np.multiply(tile, TILE_CELLS)
    links = links[((offsets >= -1) & (offsets <= TILE_CELLS)).all(axis=1)]
    return pa.table(
        {
            **dict(zip(_LINK_COLUMNS, links.T)),
            **{name: sum_blocks(links[:, :2], name) for name in measures},
        }
    )


def _links(skeleton: np.ndarray) -> np.ndarray:
    """Return the start and end (row, col) of each link between adjacent pixels."""
    links = []
    neighbours = _neighbour_images(skeleton)
    for direction, offset in enumerate(_NEIGHBOUR_OFFSETS):
        linked = skeleton & neighbours[direction]
        if direction % 2:
            # Skip diagonal links between pixels that two orthogonal links already connect.
            linked &= ~neighbours[direction - 1] & ~neighbours[(direction + 1) % 8]
        starts = np.argwhere(linked)
        links.append(np.hstack([starts, starts + offset]))
    return np.vstack(links)


def _neighbour_images(image: np.ndarray) -> list[np.ndarray]:
    padded, (height, width) = np.pad(image, 1), image.shape
    return [
        padded[1 + row : 1 + row + height, 1 + col : 1 + col + width]
        for row, col in _NEIGHBOUR_OFFSETS
    ]


def _dilate(image: np.ndarray) -> np.ndarray:
    return np.logical_or.reduce([image, *_neighbour_images(image)])


def _find_endpoints(image: np.ndarray) -> np.ndarray:
    """Return a mask of the pixels whose neighbourhood is too sparse for a line to pass all the way through."""
    side = 2 * _ENDPOINT_RADIUS + 1
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(image, _ENDPOINT_RADIUS), (side, side)
    )
    endpoints = image.copy()
    endpoints[image] = windows[image].sum(axis=(1, 2)) < side
    return endpoints


def _thin(image: np.ndarray, passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Remove boundary pixels while preserving endpoints and connectivity (Guo and Hall, 1989).

    Returns the thinned image and a mask of the pixels removed in the last pass, which is empty on convergence.
    """

    def count_true(*masks: np.ndarray) -> np.ndarray:
        return np.sum(masks, axis=0, dtype=np.uint8)

    for _ in range(passes):
        previous = image
        for is_second_subiteration in (False, True):
            n, ne, e, se, s, sw, w, nw = _neighbour_images(image)
            n_components = count_true(
                ~n & (ne | e), ~e & (se | s), ~s & (sw | w), ~w & (nw | n)
            )
            n_neighbour_pairs = np.minimum(
                count_true(nw | n, ne | e, se | s, sw | w),
                count_true(n | ne, e | se, s | sw, w | nw),
            )
            is_protected = (
                (n | ne | ~se) & e if is_second_subiteration else (s | sw | ~nw) & w
            )
            image = image & ~(
                (n_components == 1)
                & (n_neighbour_pairs >= 2)
                & (n_neighbour_pairs <= 3)
                & ~is_protected
            )
        if np.array_equal(image, previous):
            break
    return image, previous & ~image
