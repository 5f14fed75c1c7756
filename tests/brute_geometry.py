"""Brute-force geometry in exact rational arithmetic, used as a reference for the distributed jobs."""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import pytest

Point = tuple[Fraction, Fraction]
PADDING = Fraction(1, 5)


def point(lat, lon) -> Point:
    return Fraction(lat), Fraction(lon)


@dataclass(frozen=True)
class Cell:
    corners: list[Point]
    neighbours: set[Point]

    def _sides(self):
        return zip(self.corners, self.corners[1:] + self.corners[:1])

    @property
    def area(self) -> float:
        return float(abs(sum(a[0] * b[1] - a[1] * b[0] for a, b in self._sides())) / 2)

    @property
    def perimeter(self) -> float:
        return sum(math.sqrt(_squared_distance(a, b)) for a, b in self._sides())

    def assert_outline(self, vertices) -> None:
        """Assert that ``vertices`` matches the cell boundary, ignoring the starting vertex and winding order."""
        expected = [a for a, b in self._sides() if _squared_distance(a, b) > 1e-24]
        actual = [(vertex["lat"], vertex["lon"]) for vertex in vertices]
        assert len(actual) == len(expected)
        rotations = [
            ring[start:] + ring[:start]
            for ring in (expected, expected[::-1])
            for start in range(len(ring))
        ]
        assert min(
            max(map(math.dist, actual, rotation)) for rotation in rotations
        ) == pytest.approx(0, abs=1e-9)


def _squared_distance(a: Point, b: Point) -> Fraction:
    return (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2


def _to_float_point(coords: Point) -> tuple[float, float]:
    """Convert a point to floats, used only to prune sites that are clearly too distant to affect a cell."""
    return float(coords[0]), float(coords[1])


def _compute_cell(
    site: Point, other_sites: Iterable[tuple[tuple[float, float], Point]]
) -> Cell:
    """Compute a Voronoi cell by clipping a large square against the half-plane of each other site.

    Each vertex is paired with the neighbouring site that produced its outgoing edge.
    """
    polygon = [
        ((site[0] + a * 10**6, site[1] + b * 10**6), None)
        for a, b in ((-1, -1), (1, -1), (1, 1), (-1, 1))
    ]
    float_site, float_vertices = _to_float_point(site), [
        _to_float_point(vertex) for vertex, _ in polygon
    ]
    for float_other, other in sorted(
        other_sites, key=lambda pair: math.dist(float_site, pair[0])
    ):
        if all(
            math.dist(vertex, float_other) > math.dist(vertex, float_site) + 1e-6
            for vertex in float_vertices
        ):
            continue
        deltas = [
            _squared_distance(vertex, site) - _squared_distance(vertex, other)
            for vertex, _ in polygon
        ]
        clipped = []
        for index, (start, neighbour) in enumerate(polygon):
            next_index = (index + 1) % len(polygon)
            end, start_delta, end_delta = (
                polygon[next_index][0],
                deltas[index],
                deltas[next_index],
            )
            if start_delta <= 0:
                clipped.append((start, neighbour))
            if (start_delta <= 0) != (end_delta <= 0):
                intersection = tuple(
                    a + (b - a) * start_delta / (start_delta - end_delta)
                    for a, b in zip(start, end)
                )
                clipped.append((intersection, other if start_delta <= 0 else neighbour))
        polygon, float_vertices = clipped, [
            _to_float_point(vertex) for vertex, _ in clipped
        ]
    edges = zip(polygon, polygon[1:] + polygon[:1])
    return Cell(
        [vertex for vertex, _ in polygon],
        {
            neighbour
            for (a, neighbour), (b, _) in edges
            if _squared_distance(a, b) > 1e-18
        },
    )


@cache
def _cells(spots: frozenset[Point]) -> dict[Point, Cell]:
    lats, lons = ([min(axis) - PADDING, max(axis) + PADDING] for axis in zip(*spots))
    sites = spots | {(lat, lon) for lat in lats for lon in lons}
    sites_with_floats = [(_to_float_point(site), site) for site in sites]
    return {
        site: _compute_cell(
            site, [pair for pair in sites_with_floats if pair[1] != site]
        )
        for site in spots
    }


def cells(spots: Iterable[Point]) -> dict[Point, Cell]:
    """Return the Voronoi cell of each point in ``spots``."""
    return _cells(frozenset(spots))


def groups(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict[Hashable, set]:
    """Map each node to its connected component in the graph defined by ``edges``."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
