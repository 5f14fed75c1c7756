"""Executor-side step of the Voronoi job: trace cell boundaries against a bounded set of candidate sites.

A cell is stored as a ring with one entry per edge, in counter-clockwise order. Each entry holds the neighbouring
site (``x``, ``y``), the edge's end vertex relative to the cell's own site (``dx``, ``dy``) and
the edge's ``length``. Clipping a ring against additional sites can only shrink the cell.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from cityvane.spatial.blocks import (
    get_coordinates,
    slice_batches,
    get_parent_indices,
    iter_row_blocks,
    iter_list_slices,
)

RING_FIELDS = ("x", "y", "dx", "dy", "length")

# Nearby candidates per pass. Most cells resolve in the first or second pass; any left at the end use all sites.
_CANDIDATE_COUNTS = (24, 24, 48, 96)
# Multiplier that ranks irrelevant sites last. A constant value would create ties and slow down argpartition.
_FAR_SENTINEL = 1e100


def _trace(
    cells: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    candidate_x: np.ndarray,
    candidate_y: np.ndarray,
) -> np.ndarray:
    """Compute the Voronoi edges of the sites ``x[cells], y[cells]``, each against its own row of candidates.

    Traversal starts on the bisector of the nearest candidate and follows each bisector to its first intersection
    with another. Each step is vectorized across cells. Returns rows of cell index, neighbour x, y and vertex dx, dy.
    """
    dx = candidate_x - x[cells, None]
    dy = candidate_y - y[cells, None]
    sq_dist = dx * dx + dy * dy
    current_idx = first_idx = np.where(sq_dist > 0, sq_dist, np.inf).argmin(axis=1)
    active, edges = np.arange(len(cells)), []
    while active.size:
        rows = np.arange(active.size)
        ax = dx[rows, current_idx]
        ay = dy[rows, current_idx]
        cross = ax[:, None] * dy - ay[:, None] * dx
        with np.errstate(divide="ignore", invalid="ignore"):
            intersections = np.where(
                cross > 0,
                (sq_dist - ax[:, None] * dx - ay[:, None] * dy) / cross,
                np.inf,
            )
        next_idx = intersections.argmin(axis=1)
        offset = intersections[rows, next_idx]
        neighbour = candidate_x[active, current_idx], candidate_y[active, current_idx]
        edges.append(
            np.column_stack(
                [
                    cells[active],
                    *neighbour,
                    (ax - offset * ay) / 2,
                    (ay + offset * ax) / 2,
                ]
            )
        )
        precedes_first = (
            dx[rows, next_idx] * dy[rows, first_idx]
            > dy[rows, next_idx] * dx[rows, first_idx]
        )
        has_next = np.isfinite(offset) & (
            (cross[rows, first_idx] <= 0) | precedes_first
        )
        active = active[has_next]
        first_idx = first_idx[has_next]
        current_idx = next_idx[has_next]
        if not has_next.all():
            dx = dx[has_next]
            dy = dy[has_next]
            sq_dist = sq_dist[has_next]
    return np.concatenate(edges)


class _CellBatch:
    """A batch of Voronoi cells with their current rings and newly traced edges."""

    def __init__(self, cells: pa.RecordBatch) -> None:
        self._cells = cells
        self._x, self._y = get_coordinates(cells)
        self._ring_x, self._ring_y = get_coordinates(cells["ring"].flatten())
        self._sizes = cells["ring"].value_lengths().to_numpy()
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._edges = [np.empty((0, 5))]

    def _edges_against(
        self, cells: np.ndarray, site_x: np.ndarray, site_y: np.ndarray
    ) -> np.ndarray:
        """Trace ``cells`` against their rings and the given sites, which are either shared or one row per cell."""
        site_x, site_y = (
            np.broadcast_to(coords, (len(cells), coords.shape[-1]))
            for coords in (site_x, site_y)
        )
        edges = [np.empty((0, 5))]
        for block in iter_row_blocks(
            slice(0, len(cells)), site_x.shape[1] + self._sizes[cells].max(initial=0)
        ):
            sizes = self._sizes[cells[block], None]
            ring = self._starts[cells[block], None] + np.minimum(
                np.arange(sizes.max()), sizes - 1
            )
            candidates = np.hstack([self._ring_x[ring], site_x[block]]), np.hstack(
                [self._ring_y[ring], site_y[block]]
            )
            edges.append(_trace(cells[block], self._x, self._y, *candidates))
        return np.concatenate(edges)

    def _in_circles(
        self, edges: np.ndarray, site_x: np.ndarray, site_y: np.ndarray
    ) -> np.ndarray:
        """For each cell in the sorted ``edges``, flag the sites in any of its circumcircles, allowing for rounding."""
        cell, _, _, dx, dy = edges.T
        x = self._x[cell.astype(int)] - site_x[0]
        y = self._y[cell.astype(int)] - site_y[0]
        site_x = site_x - site_x[0]
        site_y = site_y - site_y[0]
        sq_norms = site_x**2 + site_y**2
        proximity = np.column_stack([x + dx, y + dy, np.ones(len(x))]) @ [
            2 * site_x,
            2 * site_y,
            -sq_norms,
        ]
        threshold = (
            x * (x + 2 * dx)
            + y * (y + 2 * dy)
            - 1e-13 * (x**2 + y**2 + dx**2 + dy**2 + sq_norms.max())
        )
        inside = np.packbits(proximity >= threshold[:, None], axis=1)
        cell_masks = np.bitwise_or.reduceat(
            inside, np.unique(cell, return_index=True)[1]
        )
        return np.unpackbits(cell_masks, axis=1, count=len(site_x)).view(bool)

    def _shortlists(
        self,
        cells: np.ndarray,
        edges: np.ndarray | None,
        site_x: np.ndarray,
        site_y: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's ``k`` nearest sites that can affect its ``edges``, and the distance to the next one."""
        candidates = np.empty((len(cells), k), int)
        next_sq_dist = np.empty(len(cells))
        for block in iter_row_blocks(slice(0, len(cells)), len(site_x)):
            block_cells = cells[block]
            sq_dist = (self._x[block_cells, None] - site_x) ** 2 + (
                self._y[block_cells, None] - site_y
            ) ** 2
            if edges is not None:
                block_edges = edges[
                    slice(
                        *np.searchsorted(
                            edges[:, 0], [block_cells[0], block_cells[-1] + 1]
                        )
                    )
                ]
                sq_dist = np.where(
                    self._in_circles(block_edges, site_x, site_y),
                    sq_dist,
                    _FAR_SENTINEL * (sq_dist + 1),
                )
            order = sq_dist.argpartition(k)
            candidates[block], next_sq_dist[block] = (
                order[:, :k],
                sq_dist[np.arange(len(block_cells)), order[:, k]],
            )
        return candidates, np.sqrt(next_sq_dist)

    def clip(self, rows: slice, site_x: np.ndarray, site_y: np.ndarray) -> None:
        """Trace the cells in ``rows`` against their rings and the sites of one tile."""
        cells = np.arange(rows.start, rows.stop)
        edges = None
        for count in _CANDIDATE_COUNTS:
            if cells.size and len(site_x) > 8 * count:
                candidates, next_dist = self._shortlists(
                    cells, edges, site_x, site_y, count
                )
                edges = self._edges_against(
                    cells, site_x[candidates], site_y[candidates]
                )
                edges = edges[np.argsort(edges[:, 0], kind="stable")]
                # A site can only clip a cell if it is closer than twice the distance to the cell's farthest vertex.
                cell_idx = np.searchsorted(cells, edges[:, 0])
                unresolved = np.zeros(len(cells), bool)
                unresolved[
                    cell_idx[
                        2 * np.hypot(edges[:, 3], edges[:, 4]) > next_dist[cell_idx]
                    ]
                ] = True
                self._edges.append(edges[~unresolved[cell_idx]])
                cells = cells[unresolved]
                edges = np.asfortranarray(edges[unresolved[cell_idx]])
        self._edges.append(self._edges_against(cells, site_x, site_y))

    def with_new_rings(self) -> pa.RecordBatch:
        """Return the batch with each ring replaced by the traced edges."""
        edges = np.concatenate(self._edges)
        cell, x, y, dx, dy = edges[np.argsort(edges[:, 0], kind="stable")].T
        offsets = np.searchsorted(cell, np.arange(self._cells.num_rows + 1))
        prev_idx = np.arange(len(cell)) - 1
        prev_idx[offsets[:-1]] = offsets[1:] - 1
        entries = pa.StructArray.from_arrays(
            [x, y, dx, dy, np.hypot(dx - dx[prev_idx], dy - dy[prev_idx])], RING_FIELDS
        )
        return self._cells.drop_columns("ring").append_column(
            "ring", pa.ListArray.from_arrays(offsets, entries)
        )


def pad_radius(radius):
    """Pad a radius (column or array) so that rounding errors cannot exclude a site on the circle's boundary."""
    return radius * (1 + 1e-9) + 1e-3


def _init_cells(tiles: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return a cell and its tile index per distinct location in ``members``, with the map's ``corners`` as its ring."""
    members = tiles["members"].flatten()
    tile_idx = get_parent_indices(tiles["members"])
    x, y = get_coordinates(members)
    order = np.lexsort((y, x, tile_idx))
    x, y = x[order], y[order]
    starts = np.flatnonzero(
        np.append(
            True, (np.diff(tile_idx) != 0) | (np.diff(x) != 0) | (np.diff(y) != 0)
        )
    )
    sites = pa.ListArray.from_arrays(
        np.append(starts, len(order)), members.field("site").take(order)
    )
    cells = {
        "x": x[starts],
        "y": y[starts],
        "sites": sites,
        "ring": tiles["corners"].take(tile_idx[starts]),
    }
    return pa.record_batch(cells), tile_idx[starts]


def _circles_within_tile(
    cells: pa.RecordBatch, tile_idx: np.ndarray, tile_starts: np.ndarray
) -> np.ndarray:
    """Return whether all of each cell's circumcircles lie inside the bounding box of its tile's sites."""
    edges = cells["ring"].flatten()
    cell_idx = get_parent_indices(cells["ring"])
    vertex_offsets = edges.field("dx").to_numpy(), edges.field("dy").to_numpy()
    radius = pad_radius(np.hypot(*vertex_offsets))
    inside = np.ones(cells.num_rows, bool)
    for coords, offset in zip(get_coordinates(cells), vertex_offsets):
        low, high = (
            ufunc.reduceat(coords, tile_starts)[tile_idx[cell_idx]]
            for ufunc in (np.minimum, np.maximum)
        )
        centre = coords[cell_idx] + offset
        inside[cell_idx[~((low < centre - radius) & (centre + radius < high))]] = False
    return inside


def trace_tiles(
    keys: Sequence[str], loose: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Clip each tile's ``members`` against one another and yield one row per cell. Used with ``mapInArrow``.

    Members are cells, or plain sites if the tile has ``corners``. A cell is ``final`` if its tile is a ``whole`` map
    or no site outside the tile can affect it. With ``loose``, rings list only neighbours; `retrace` rebuilds them.
    """
    for tiles in slice_batches(batches, "members"):
        if "corners" in tiles.column_names:
            members, tile_idx = _init_cells(tiles)
        else:
            members, tile_idx = pa.RecordBatch.from_struct_array(
                tiles["members"].flatten()
            ), get_parent_indices(tiles["members"])
        cell_batch, (x, y) = _CellBatch(members), get_coordinates(members)
        offsets = np.searchsorted(tile_idx, np.arange(tiles.num_rows + 1))
        for rows in map(slice, offsets[:-1], offsets[1:]):
            cell_batch.clip(rows, x[rows], y[rows])
        cells = cell_batch.with_new_rings()
        is_final = tiles["whole"].to_numpy(zero_copy_only=False)[
            tile_idx
        ] | _circles_within_tile(cells, tile_idx, offsets[:-1])
        ring = cells["ring"]
        if loose:
            ring = pa.ListArray.from_arrays(
                ring.offsets,
                pa.StructArray.from_arrays(get_coordinates(ring.values), "xy"),
            )
        cell_columns = {
            "x": x,
            "y": y,
            "sites": cells["sites"],
            "ring": ring,
            "final": is_final,
        }
        yield pa.record_batch(
            {key: tiles[key].take(tile_idx) for key in keys} | cell_columns
        )


def clip_by_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Clip the cells in ``visitors`` against ``sites`` and yield one row per cell. Used with ``mapInArrow``."""
    for batch in slice_batches(batches, "visitors"):
        cell_batch = _CellBatch(
            pa.RecordBatch.from_struct_array(batch["visitors"].flatten())
        )
        site_x, site_y = get_coordinates(batch["sites"].flatten())
        for cell_slice, site_slice in zip(
            iter_list_slices(batch["visitors"]), iter_list_slices(batch["sites"])
        ):
            cell_batch.clip(cell_slice, site_x[site_slice], site_y[site_slice])
        yield cell_batch.with_new_rings()


def retrace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebuild full rings for cells whose ``ring`` only lists neighbouring sites. Used with ``mapInArrow``."""
    for batch in slice_batches(batches, "ring"):
        cell_batch = _CellBatch(batch)
        cell_batch.clip(slice(0, batch.num_rows), np.empty(0), np.empty(0))
        yield cell_batch.with_new_rings()
