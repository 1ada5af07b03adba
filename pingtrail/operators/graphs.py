"""Connected components and shortest paths on large spatial graphs.

Propagating one hop per Spark job would take one job per cell of the longest road. Instead, both operators
solve each map tile within a task using numpy, and iterate only on updates that cross tile boundaries.
Each iteration is materialized to scratch storage to truncate lineage, so losing an executor costs one step.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, lit

from pingtrail import settings
from pingtrail.operators.joins import join_lookup
from pingtrail.operators.keyed import min_row_per_key
from pingtrail.sources.scratch import (
    materialize,
    materialize_with_metric,
    release_materialized,
)

_UNREACHED = np.iinfo(np.int64).max
# Up to this many tiles are selected with a pushed-down filter; larger sets use a join.
_MAX_LISTED_TILES = 2000
# Maximum number of per-iteration deltas to union on read before compacting them.
_MAX_LAYERS = 16


def connected_components(edges: DataFrame, tile: Column) -> DataFrame:
    """Return each ``node`` with its ``component``, the minimum node ID in its connected component.

    ``edges`` are undirected, with endpoints in the long columns ``a`` and ``b``. ``tile`` is a partition
    key that co-locates nearby edges; it affects only performance.
    """
    contract = partial(
        _contract_chunks, chunk_rows=settings.get_rows_per_task(edges.sparkSession)
    )
    tiled = (
        edges.select("a", "b", tile.alias("tile"))
        .repartition("tile")
        .sortWithinPartitions("tile")
        .drop("tile")
    )
    local_roots = materialize(tiled.mapInArrow(contract, "node long, root long"))
    roots, n_shared = materialize_with_metric(
        local_roots.groupBy("node").agg(
            F.min("root").alias("least_root"),
            (F.max("root") > F.min("root")).alias("shared"),
        ),
        count_if("shared"),
    )
    if not n_shared:
        return roots.select("node", col("least_root").alias("component"))
    boundary_edges = (
        local_roots.join(roots.filter("shared"), "node")
        .select("root", "least_root")
        .toDF("a", "b")
    )
    star_centres = _contract_to_stars(boundary_edges.filter(col("a") > col("b"))).toDF(
        "least_root", "centre"
    )
    merged = join_lookup(roots, star_centres, ["least_root"], ["node"])
    return merged.select("node", coalesce("centre", "least_root").alias("component"))


def shortest_paths(
    edges: DataFrame, sources: DataFrame, tilings: Sequence[Column]
) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``cost`` from any source; ties go to the smallest ``source``.

    ``edges`` has the long columns node, target and cost (non-negative); ``sources`` has node and source.
    Iterations cycle through ``tilings``, each mapping a node to a long tile ID. A tile's edges must fit in one task.
    Edges are stored by tile. Each iteration shuffles only tiles with pending updates and writes only improved nodes.
    """
    tiles = {f"tile_{index}": tiling for index, tiling in enumerate(tilings)}
    edges = edges.select("node", "target", "cost").withColumns(tiles)
    edges = materialize(edges.repartition("tile_0").sortWithinPartitions(*tiles))
    initial = sources.select(
        "node", lit(0).cast("long").alias("cost"), "source", lit(True).alias("pending")
    )
    latest, deltas = materialize(initial.withColumns(tiles)), []
    for tile in cycle(tiles):
        pending = latest.filter("pending").select(tile).distinct()
        active_tiles = [tile_id for (tile_id,) in pending.take(_MAX_LISTED_TILES + 1)]
        if not active_tiles:
            break
        is_active = col(tile).isin(
            active_tiles if len(active_tiles) <= _MAX_LISTED_TILES else pending
        )
        known = reduce(
            DataFrame.union,
            (delta.withColumn("pending", lit(False)) for delta in deltas),
            latest,
        )
        cogrouped = (
            known.filter(is_active)
            .groupBy(tile)
            .cogroup(edges.filter(is_active).groupBy(tile))
        )
        updates = cogrouped.applyInArrow(
            _relax_tile, "node long, cost long, source long, tile long"
        )
        deltas.append(latest)
        # An update to a node in another tile still has to be propagated along that node's edges.
        latest = materialize(
            updates.withColumn("pending", tiles[tile] != col("tile"))
            .drop("tile")
            .withColumns(tiles)
        )
        if len(deltas) > _MAX_LAYERS:
            compacted = materialize(_min_cost_per_node(deltas))
            release_materialized(*deltas)
            deltas = [compacted]
    release_materialized(edges)
    return _min_cost_per_node([*deltas, latest]).select("node", "cost", "source")


def _min_cost_per_node(deltas: Sequence[DataFrame]) -> DataFrame:
    return min_row_per_key(
        reduce(DataFrame.union, deltas), ["node"], ["cost", "source"]
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract edges with ``a`` > ``b`` until each points to the minimum node of its component.

    Uses the alternating large-star/small-star algorithm of Kiveris et al. (2014), whose iteration count
    grows with the logarithm of the component size rather than with its diameter.
    """
    a = col("a")
    b = col("b")
    min_node = col("least")
    to_release: list[DataFrame] = []
    while True:
        edges = materialize(edges.distinct())
        release_materialized(*to_release)
        bidirectional = edges.unionByName(edges.toDF("b", "a"))
        # In a star, each node has either only larger neighbours or exactly one neighbour.
        degrees = bidirectional.groupBy("a").agg(
            least(F.min("b"), a).alias("least"), count("*").alias("degree")
        )
        min_nodes, n_unconverged = materialize_with_metric(
            degrees, count_if((min_node < a) & (col("degree") > 1))
        )
        if not n_unconverged:
            return edges
        large_star = join_lookup(
            bidirectional.filter(b > a), min_nodes, ["a"], ["b"]
        ).select(b, min_node)
        large_star = materialize(large_star.toDF("a", "b").distinct())
        to_release = [edges, min_nodes, large_star]
        min_nodes = large_star.groupBy("a").agg(F.min("b").alias("least"))
        small_star = (
            join_lookup(large_star, min_nodes, ["a"], ["b"])
            .filter(b != min_node)
            .select(b, min_node)
        )
        edges = small_star.union(min_nodes).toDF("a", "b")


def _contract_chunks(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Find component roots in bounded chunks of edges. A node gets one root per chunk it appears in."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_rows):
            buffer.append(batch.slice(start, chunk_rows))
            if sum(map(len, buffer)) >= chunk_rows:
                yield find_component_roots(pa.Table.from_batches(buffer))
                buffer = []
    if buffer:
        yield find_component_roots(pa.Table.from_batches(buffer))


def find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    """Return each ``node`` of an in-memory edge list (a, b) with its ``root``, the minimum node in its component."""
    nodes, (a, b) = _renumber(edges["a"], edges["b"])
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "root": nodes[root]})


def _relax_tile(key: tuple[pa.Scalar], known: pa.Table, edges: pa.Table) -> pa.Table:
    """Relax one tile's edges from its pending nodes until convergence, and return the improved nodes."""
    nodes, (labelled, tail, head) = _renumber(
        known["node"], edges["node"], edges["target"]
    )
    cost, source = np.full((2, len(nodes)), _UNREACHED)
    frontier, improved = np.zeros((2, len(nodes)), dtype=bool)
    # A node has a row from every iteration that updated it. Keep the best, preferring the older row on ties.
    labels = [known[name].to_numpy() for name in ("cost", "source", "pending")]
    sort_order = np.lexsort(labels[::-1])
    labelled, first_indices = np.unique(labelled[sort_order], return_index=True)
    cost[labelled], source[labelled], frontier[labelled] = (
        values[sort_order[first_indices]] for values in labels
    )
    edge_cost = edges["cost"].to_numpy()
    while frontier.any():
        active = frontier[tail]
        target = head[active]
        new_cost = cost[tail[active]] + edge_cost[active]
        new_source = source[tail[active]]
        old_cost, old_source = cost.copy(), source.copy()
        np.minimum.at(cost, target, new_cost)
        source[cost < old_cost] = _UNREACHED
        is_min_cost = new_cost == cost[target]
        np.minimum.at(source, target[is_min_cost], new_source[is_min_cost])
        frontier = (cost != old_cost) | (source != old_source)
        improved |= frontier
    tile = np.full(improved.sum(), key[0].as_py())
    return pa.table(
        {
            "node": nodes[improved],
            "cost": cost[improved],
            "source": source[improved],
            "tile": tile,
        }
    )


def _renumber(*columns: pa.ChunkedArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct node IDs and each column encoded as indices into them."""
    nodes, indices = np.unique(
        np.concatenate([column.to_numpy() for column in columns]), return_inverse=True
    )
    return nodes, np.split(indices, np.cumsum([len(column) for column in columns[:-1]]))
