"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

A k-d tree partitions the points into cells of roughly equal size. A point's neighbours within its
own cell bound its search radius, so only the cells that intersect that radius are searched. Each
task searches its cell the same way, using a finer k-d tree (Friedman, Bentley and Finkel, 1977).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.operators.latest import get_first_n_per_key
from hoopline.scratch import checkpointed
from hoopline.session import register_module_by_value

register_module_by_value(__name__)

POINTS_PER_CELL = 50_000
MAX_CELLS = 2**15
_SAMPLES_PER_CELL = 32
_POINTS_PER_LEAF = 128
_QUERY_BATCH_SIZE = 20_000
# Pad the search radius so floating-point error cannot exclude a point exactly on the boundary.
_TOLERANCE_FACTOR = 1 + 1e-9


class _KDTree:
    """A complete k-d tree with median splits. The children of node n are 2n and 2n + 1."""

    def __init__(self, points: np.ndarray, min_leaves: int) -> None:
        self.depth = (max(min_leaves, 1) - 1).bit_length()
        self.axis = np.zeros(2**self.depth, dtype=int)
        self.threshold = np.full(2**self.depth, np.inf)
        stack = [(1, points)]
        while stack:
            node, node_points = stack.pop()
            if node >= 2 ** self.depth or len(node_points) < 2:
                continue
            self.axis[node] = node_points.var(axis=0).argmax()
            values = node_points[:, self.axis[node]]
            median = np.median(values)
            self.threshold[node] = median if median < values.max() else values.mean()
            is_right = values > self.threshold[node]
            stack += [
                (2 * node, node_points[~is_right]),
                (2 * node + 1, node_points[is_right]),
            ]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        row = np.arange(len(points))
        node = np.ones(len(points), dtype=int)
        for _ in range(self.depth):
            node = 2 * node + (points[row, self.axis[node]] > self.threshold[node])
        return node

    def reach(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point indices and leaf IDs for all leaves intersecting a point's radius."""
        row = np.arange(len(points))
        node = np.ones(len(points), dtype=int)
        box_offsets = np.zeros_like(points)
        for _ in range(self.depth):
            split_offset = points[row, self.axis[node]] - self.threshold[node]
            far_offsets = box_offsets.copy()
            far_offsets[np.arange(len(row)), self.axis[node]] = split_offset
            intersects_far = (
                np.linalg.norm(far_offsets, axis=1) <= radii[row] * _TOLERANCE_FACTOR
            )
            near_child = 2 * node + (split_offset > 0)
            row = np.concatenate([row, row[intersects_far]])
            node = np.concatenate([near_child, near_child[intersects_far] ^ 1])
            box_offsets = np.concatenate([box_offsets, far_offsets[intersects_far]])
        return row, node


def _group_indices_by_leaf(leaf_ids: np.ndarray) -> dict[int, np.ndarray]:
    return pd.Series(leaf_ids).groupby(leaf_ids).indices


class _CellIndex:
    """A spatial index over one cell's points for k-nearest-neighbour queries."""

    def __init__(self, cell_pdf: pd.DataFrame, k: int) -> None:
        self.count = k
        self.ids = cell_pdf["id"].to_numpy()
        self.points = np.stack(cell_pdf["point"])
        self.tree = _KDTree(self.points, len(cell_pdf) // _POINTS_PER_LEAF)
        self.leaves = _group_indices_by_leaf(self.tree.leaf_of(self.points))

    def _distances(
        self, queries: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances to the points at ``indices`` and each query's k-th smallest."""
        squared_distances = np.zeros((len(queries), len(indices)))
        for query_coords, point_coords in zip(queries.T, self.points[indices].T):
            squared_distances += (query_coords[:, None] - point_coords) ** 2
        distances = np.sqrt(squared_distances)
        if len(indices) < self.count:
            return distances, np.full(len(queries), np.inf)
        return distances, np.partition(distances, self.count - 1)[:, self.count - 1]

    def radii(self) -> np.ndarray:
        """Return an upper bound on the k-th nearest distance for each point in the cell."""
        radii = np.empty(len(self.points))
        for point_idx in self.leaves.values():
            search_idx = (
                point_idx
                if len(point_idx) >= self.count
                else np.arange(len(self.points))
            )
            radii[point_idx] = self._distances(self.points[point_idx], search_idx)[1]
        return radii

    def nearest(self, queries_pdf: pd.DataFrame) -> pd.DataFrame:
        """Return each query's k nearest points within its ``radius``, breaking ties by lower ID."""
        points = np.stack(queries_pdf["point"])
        radii = queries_pdf["radius"].to_numpy()
        query_rows, leaf_ids = self.tree.reach(points, radii)
        matches = [(query_rows[:0], query_rows[:0], radii[:0])]
        for leaf_id, pair_idx in _group_indices_by_leaf(leaf_ids).items():
            if leaf_id in self.leaves:
                query_idx = query_rows[pair_idx]
                point_idx = self.leaves[leaf_id]
                distances, kth_dist = self._distances(points[query_idx], point_idx)
                row, col = np.nonzero(
                    distances <= np.minimum(kth_dist, radii[query_idx])[:, None]
                )
                matches.append((query_idx[row], point_idx[col], distances[row, col]))
        row, col, distance = map(np.concatenate, zip(*matches))
        query_ids = queries_pdf["id"].to_numpy()[row]
        pairs_pdf = pd.DataFrame(
            {"id": query_ids, "distance": distance, "other": self.ids[col]}
        )
        return (
            pairs_pdf.sort_values(["distance", "other"]).groupby("id").head(self.count)
        )


def _build_partition_tree(df: DataFrame, points_per_cell: int) -> _KDTree:
    """Build the partitioning k-d tree from a sample whose size depends only on the cell count."""
    total = df.count()
    min_cells = min(
        df.sparkSession.sparkContext.defaultParallelism, total // _POINTS_PER_LEAF
    )
    num_cells = max(math.ceil(total / points_per_cell), min_cells)
    if num_cells > MAX_CELLS:
        raise ValueError(
            f"{total} points need cells of {math.ceil(total / MAX_CELLS)} or more"
        )
    sample_size = _SAMPLES_PER_CELL * num_cells
    sample_df = df.select("point").sample(
        fraction=min(1.0, sample_size / max(total, 1)), seed=0
    )
    return _KDTree(np.array([row.point for row in sample_df.collect()]), num_cells)


def _find_nearest_candidates(
    candidates_df: DataFrame, k: int, points_per_cell: int
) -> DataFrame:
    """Return a sorted array of the ``k`` nearest candidates for the first row at each point."""
    tree = _build_partition_tree(candidates_df, points_per_cell)

    @F.pandas_udf("bigint")
    def assign_cell(points: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf_of(np.stack(points)))

    def route_queries(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        index = _CellIndex(cell_pdf, k)
        is_query = cell_pdf["copy_no"].to_numpy() == 1
        queries_pdf = cell_pdf.assign(radius=index.radii())[is_query]
        query_idx, cell_ids = tree.reach(
            index.points[is_query], queries_pdf["radius"].to_numpy()
        )
        return queries_pdf.iloc[query_idx][["id", "point", "radius"]].assign(
            cell=cell_ids
        )

    def search_cell(queries_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        if queries_pdf.empty or cell_pdf.empty:
            return pd.DataFrame()
        index = _CellIndex(cell_pdf, k)
        offsets = range(0, len(queries_pdf), _QUERY_BATCH_SIZE)
        return pd.concat(
            [index.nearest(queries_pdf[i : i + _QUERY_BATCH_SIZE]) for i in offsets]
        )

    by_cell = candidates_df.withColumn("cell", assign_cell("point")).groupBy("cell")
    queries_df = by_cell.applyInPandas(
        route_queries, "id bigint, point array<double>, radius double, cell bigint"
    )
    matches_df = (
        queries_df.groupBy("cell")
        .cogroup(by_cell)
        .applyInPandas(search_cell, "id bigint, distance double, other bigint")
    )
    return (
        get_first_n_per_key(matches_df, ["id"], ["distance", "other"], k, "place")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "other"))).alias("nearest")
        )
    )


def find_nearest_neighbours(
    df: DataFrame,
    id_column: str,
    point_column: str,
    k: int,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Find each row's ``k`` nearest other rows by Euclidean distance, breaking ties by lower ID.

    Returns ``id_column``, ``neighbour_rank``, ``neighbour_id`` and ``distance``. Rows with the same
    coordinates share one query, and only their ``k + 1`` lowest IDs can be neighbours, so heavily
    duplicated points add no extra search cost.
    """
    points = df.select(F.col(id_column).alias("id"), F.col(point_column).alias("point"))
    candidates_df = checkpointed(
        get_first_n_per_key(points, ["point"], ["id"], k + 1, "copy_no")
    )
    knn_df = candidates_df.join(
        _find_nearest_candidates(candidates_df, k + 1, points_per_cell), "id"
    )
    neighbours = F.slice(F.filter("nearest", lambda x: x["other"] != F.col("id")), 1, k)
    return (
        points.join(knn_df.select("point", "nearest"), "point")
        .select("id", F.posexplode(neighbours).alias("place", "near"))
        .select(
            F.col("id").alias(id_column),
            (F.col("place") + 1).alias("neighbour_rank"),
            F.col("near.other").alias("neighbour_id"),
            "near.distance",
        )
    )
