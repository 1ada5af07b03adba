"""Naive reference implementations used to verify the distributed algorithms."""

import heapq
import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from fractions import Fraction

Point = tuple[float, float]


def km(a: Point, b: Point) -> float:
    """Return the great-circle distance in kilometres between two (latitude, longitude) points."""
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, haversine)))


def components[T: Hashable](edges: Iterable[tuple[T, T]]) -> dict[T, T]:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return component_ids


def dijkstra[T](
    edges: Iterable[tuple[T, T, int]], sources: Iterable[tuple[T, int]]
) -> dict[T, tuple[int, int]]:
    """Return the minimum (cost, source) pair for each reachable node."""
    adjacency = defaultdict(list)
    for node, target, cost in edges:
        adjacency[node].append((target, cost))
    best = {}
    queue = sorted((0, source, node) for node, source in sources)
    while queue:
        cost, source, node = heapq.heappop(queue)
        if node not in best:
            best[node] = cost, source
            for target, weight in adjacency[node]:
                heapq.heappush(queue, (cost + weight, source, target))
    return best


def dbscan[T](
    points: Mapping[T, Point], radius_km: float, min_points: int
) -> dict[T, tuple[bool, T | None]]:
    """Return (is_core, cluster ID) for each named point. The cluster ID is None for noise points."""
    neighbours = {
        name: [other for other in points if km(point, points[other]) <= radius_km]
        for name, point in points.items()
    }
    cores = {name for name in points if len(neighbours[name]) >= min_points}
    cluster_ids = components(
        (core, other) for core in cores for other in neighbours[core] if other in cores
    )
    return {
        name: (
            name in cores,
            min(
                (cluster_ids[other] for other in neighbours[name] if other in cores),
                default=None,
            ),
        )
        for name in points
    }


def in_polygon(point: Point, polygon: Sequence[Point]) -> bool:
    """Return whether a point is inside a polygon or on its boundary, using the even-odd rule with exact arithmetic."""
    y, x = map(Fraction, point)
    vertices = [tuple(map(Fraction, vertex)) for vertex in polygon]
    inside = False
    for (y1, x1), (y2, x2) in zip(vertices, vertices[1:] + vertices[:1]):
        if min(y1, y2) <= y <= max(y1, y2):
            if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(
                x1, x2
            ):
                return True
            inside ^= (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
    return inside


def distance_to_segment(point: Point, a: Point, b: Point) -> float:
    """Return the Euclidean distance from ``point`` to the segment from ``a`` to ``b``."""
    if a == b:
        return math.dist(point, a)
    projection = (
        sum((p - s) * (e - s) for p, s, e in zip(point, a, b)) / math.dist(a, b) ** 2
    )
    return math.dist(
        point, [s + min(1, max(0, projection)) * (e - s) for s, e in zip(a, b)]
    )


def douglas_peucker_size(line: Sequence[Point], tolerance: float) -> int:
    """Return the number of points retained by standard Douglas-Peucker simplification."""
    if len(line) < 3:
        return len(line)
    distances = [distance_to_segment(point, line[0], line[-1]) for point in line]
    farthest = distances.index(max(distances))
    if distances[farthest] <= tolerance:
        return 2
    return (
        douglas_peucker_size(line[: farthest + 1], tolerance)
        + douglas_peucker_size(line[farthest:], tolerance)
        - 1
    )
