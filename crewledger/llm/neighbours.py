"""Approximate maximum inner product search (MIPS) using stable projections (based on Sun et al., 2014).

An extra coordinate maps the candidate vectors onto a sphere, where a larger inner product means a smaller distance.
A low-dimensional Gaussian projection scales each squared distance by a chi-square variable, and a kd-tree indexes
the projections. Each query scans its projected neighbours in shells of increasing radius and verifies them against
the original vectors. It stops once any candidate better than its worst result would very probably have been found.

The top-level tree partitions the candidates into cells, and each cell builds a local subtree. The first pass searches
the cells within a query's initial radius. The second pass uses the resulting score threshold and searches only the
cells within the stopping radius.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    dense_rank,
    desc,
    explode,
    hypot,
    lit,
    row_number,
    size,
)

from crewledger.llm.arrays import to_list_array
from crewledger.llm.columns import cast_to_long
from crewledger.llm.directions import iter_row_blocks
from crewledger.llm.sampling import bounded_sample
from crewledger.llm.vectors import (
    as_matrix,
    is_valid_embedding,
    squared_distances,
    normalize_rows,
)
from crewledger.operators.tiles import compare_in_tiles
from crewledger.sources.scratch import materialize

PROJECTED_DIMENSIONS = 8
LEAF_SIZE = 128
MIN_SAMPLES_PER_CELL = 16
# Target number of candidates in a query's innermost shell, as a multiple of k.
INITIAL_SHELL_SIZE = 3
QUERY_BATCH_SIZE = 512
# Growth factor of the squared search radius between consecutive shells.
SHELL_GROWTH = 2.5
# Floating-point tolerance, relative to unit vectors.
TOLERANCE = 1e-9
# Limits on the vector components and pending results held in memory during verification.
MAX_COMPONENTS = 2**21
MAX_PENDING = 2**17
NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    confidence: float = 0.98,
    shard_rows: int = 8192,
    sample_size: int = 2**18,
    seed: int = 0,
    verified_pairs: Accumulator | None = None,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both DataFrames need ``vec_id`` and ``embedding``. Scores are exact, in double precision, and ties go to the
    smaller id. A query is compared with candidates of the same dimension, excluding its own id; if there are at most
    ``k``, all are returned. Rows with a null id, and vectors that are null, empty, zero or contain a null or
    non-finite component, are ignored. Duplicate ids appear once, with their highest score. If either input is empty,
    the result is empty.

    Args:
        confidence: minimum probability of finding each true neighbour.
        shard_rows: approximate maximum number of candidates per cell, and of queries searching a cell in one task.
        sample_size: maximum number of projections used to fit the top-level tree. All candidates are indexed.
        verified_pairs: accumulator incremented by the number of verified pairs.
    """
    queries, candidates = (
        df.filter(is_valid_embedding()).select(
            cast_to_long("vec_id"), "embedding", size("embedding").alias("dimension")
        )
        for df in (queries, candidates)
    )
    stop_ratio = chi_square_quantile(confidence, PROJECTED_DIMENSIONS)
    if (index := _Index.build(candidates, shard_rows, sample_size, seed)) is None:
        return _select_top_k(
            queries.sparkSession.createDataFrame([], NEIGHBOUR_SCHEMA), k
        )
    sphere = index.sphere

    def search_cell(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        matches, num_verified = _search_shard(
            query_table, candidate_table, sphere, k, stop_ratio
        )
        if verified_pairs is not None:
            verified_pairs.add(num_verified)
        return matches

    def search(routed_queries: DataFrame) -> DataFrame:
        cell_queries = routed_queries.withColumn("cell", explode("cells")).drop("cells")
        join_keys = ["dimension", "cell"]
        block_size = 2 * shard_rows
        return compare_in_tiles(
            cell_queries,
            index.rows,
            join_keys,
            search_cell,
            NEIGHBOUR_SCHEMA,
            row_id="vec_id",
            block_size=block_size,
        )

    queries = queries.filter(col("dimension") <= sphere.width)
    initial_bounds = {
        "done": lit(-1.0),
        "limit": lit(math.inf),
        "floor": lit(-math.inf),
    }
    first_pass = index.route(
        queries.withColumns(initial_bounds), most_rows=INITIAL_SHELL_SIZE * k
    )
    initial_matches = materialize(
        _select_top_k(search(first_pass), k), "nearby_vectors"
    )

    score_thresholds = (
        initial_matches.filter(col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "floor")
    )
    second_pass = (
        first_pass.drop("floor", "cells")
        .join(score_thresholds, "vec_id", "left")
        .fillna({"floor": -math.inf})
    )
    stopping_radius = (
        stop_ratio * (2 - 2 * col("floor") / _embedding_norm() / sphere.radius)
        + TOLERANCE
    )
    second_pass = second_pass.withColumns(
        {"done": col("limit"), "limit": stopping_radius}
    ).filter("done < limit")
    return _select_top_k(
        initial_matches.drop("rank").union(search(index.route(second_pass))), k
    )


def _embedding_norm() -> Column:
    return aggregate("embedding", lit(0.0), lambda norm, value: hypot(norm, value))


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    def filter_by_rank(rows: DataFrame, rank_expr: Column) -> DataFrame:
        rank = rank_expr.over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return rows.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )

    deduplicated = (
        filter_by_rank(matches, dense_rank())
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return filter_by_rank(deduplicated, row_number())


class _SphereProjection(NamedTuple):
    """Shared projection from vectors with norm at most ``radius`` to the points indexed by the kd-tree."""

    radius: float
    projection: np.ndarray

    @property
    def width(self) -> int:
        return len(self.projection) - 1

    def points(self, candidates: np.ndarray) -> np.ndarray:
        scaled = candidates / self.radius
        extra_coordinate = np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))
        return scaled @ self.projection[: scaled.shape[1]] + np.outer(
            extra_coordinate, self.projection[-1]
        )

    def centres(self, queries: np.ndarray) -> np.ndarray:
        return normalize_rows(queries) @ self.projection[: queries.shape[1]]


@dataclass(frozen=True)
class _Index:
    """Candidates indexed by ``cell``, a leaf of the tree fitted on ``sample``. ``share`` is the sampling fraction."""

    rows: DataFrame
    sphere: _SphereProjection
    sample: Broadcast
    share: float
    leaf_size: float
    corners: Broadcast

    @classmethod
    def build(
        cls, candidates: DataFrame, shard_rows: int, sample_size: int, seed: int
    ) -> "_Index | None":
        count, max_dimension, max_norm = candidates.agg(
            F.count("*"), F.max("dimension"), F.max(_embedding_norm())
        ).first()
        if not count:
            return None
        projection = np.random.default_rng(seed).standard_normal(
            (max_dimension + 1, PROJECTED_DIMENSIONS)
        )
        sphere = _SphereProjection(max_norm * (1 + TOLERANCE), projection)
        sc = candidates.sparkSession.sparkContext

        @arrow_udf("array<double>")
        def project(embeddings: pa.Array) -> pa.Array:
            return to_list_array(
                sphere.points(as_matrix(embeddings)).ravel(),
                [PROJECTED_DIMENSIONS] * len(embeddings),
            )

        sample_df = bounded_sample(
            candidates.select("vec_id", project("embedding").alias("point")),
            "vec_id",
            sample_size,
        )
        sample = sc.broadcast(
            as_matrix(sample_df.toArrow()["point"], PROJECTED_DIMENSIONS)
        )
        sample_fraction = len(sample.value) / count
        leaf_size = max(shard_rows * sample_fraction, MIN_SAMPLES_PER_CELL)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree = _build_top_level_tree(sample.value, leaf_size)
            for batch in batches:
                points = sphere.points(as_matrix(batch["embedding"]))
                cells = np.zeros(len(batch), np.int32)
                for point_indices, rows in tree.home_leaves(
                    points, np.arange(len(batch))
                ):
                    cells[point_indices] = rows[0]
                point_array = to_list_array(
                    points.ravel(), [PROJECTED_DIMENSIONS] * len(batch)
                )
                yield batch.append_column("cell", cells).append_column(
                    "point", point_array
                )

        indexed = candidates.mapInArrow(
            assign_cells, f"{candidates.schema.toDDL()}, cell int, point array<double>"
        )
        indexed = materialize(indexed, "placed_vectors")
        coordinates = [col("point")[n] for n in range(PROJECTED_DIMENSIONS)]
        bounding_boxes = (
            indexed.groupBy("cell")
            .agg(array(*map(F.min, coordinates)), array(*map(F.max, coordinates)))
            .collect()
        )
        corners = sc.broadcast({cell: np.array(box) for cell, *box in bounding_boxes})
        return cls(
            indexed.drop("point"), sphere, sample, sample_fraction, leaf_size, corners
        )

    def route(self, queries: DataFrame, most_rows: int | None = None) -> DataFrame:
        """Add the ``cells`` within each query's squared radius ``limit``.

        If ``most_rows`` is given, first set ``limit`` to cover approximately that many candidates.
        """
        sphere = self.sphere
        sample = self.sample
        sample_fraction = self.share
        leaf_size = self.leaf_size
        corners = self.corners

        def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sample_tree, routing_tree = (
                _build_top_level_tree(sample.value, leaf_size) for _ in range(2)
            )
            routing_tree.enclose(corners.value)
            for batch in (
                batch[rows] for batch in batches for rows in iter_row_blocks(len(batch))
            ):
                centres, all_indices = sphere.centres(
                    as_matrix(batch["embedding"])
                ), np.arange(len(batch))
                limits = batch["limit"].to_numpy().copy()
                for query_indices, rows in (
                    sample_tree.home_leaves(centres, all_indices)
                    if most_rows and sample_fraction
                    else ()
                ):
                    limits[query_indices] = _knn_squared_radius(
                        centres[query_indices],
                        sample.value[rows],
                        math.ceil(most_rows * sample_fraction),
                    )
                cells: list[list[int]] = [[] for _ in all_indices]
                for query_indices, rows in routing_tree.leaves_within(
                    centres, limits + TOLERANCE, all_indices
                ):
                    for query_idx in query_indices:
                        cells[query_idx].append(rows[0])
                routed = batch.drop_columns("limit").append_column("limit", limits)
                yield routed.append_column(
                    "cells", pa.array(cells, pa.list_(pa.int32()))
                )

        schema = (
            f"{queries.drop('limit').schema.toDDL()}, limit double, cells array<int>"
        )
        return materialize(queries.mapInArrow(add_cells, schema), "routes")


def _build_top_level_tree(sample: np.ndarray, leaf_size: float) -> "KdTree":
    points = sample if len(sample) else np.zeros((1, PROJECTED_DIMENSIONS))
    return KdTree(points, np.arange(len(points)), leaf_size)


def _knn_squared_radius(
    centres: np.ndarray, points: np.ndarray, num_neighbours: int
) -> np.ndarray:
    """Return each centre's squared radius covering ``num_neighbours`` points besides itself, or all if fewer exist."""
    kth = min(num_neighbours, len(points) - 1)
    return np.partition(squared_distances(centres, points), kth)[:, kth] + TOLERANCE


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile by bisection. The closed-form CDF requires even degrees of freedom."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        tail = math.exp(-middle / 2) * sum(
            (middle / 2) ** n / math.factorial(n) for n in range(dof // 2)
        )
        low, high = (middle, high) if 1 - tail < probability else (low, middle)
    return high


class KdTree:
    """A kd-tree over selected rows of a point matrix, split recursively at the median of the widest dimension."""

    def __init__(
        self, points: np.ndarray, rows: np.ndarray, leaf_size: float = LEAF_SIZE
    ):
        self.rows = rows
        self.low = points[rows].min(axis=0)
        self.high = points[rows].max(axis=0)
        self.children: list[KdTree] = []
        if len(rows) > leaf_size:
            sorted_rows = rows[
                points[rows, (self.high - self.low).argmax()].argsort(kind="stable")
            ]
            self.children = [
                KdTree(points, half, leaf_size)
                for half in np.array_split(sorted_rows, 2)
            ]

    def enclose(self, corners: Mapping[int, np.ndarray]) -> None:
        """Expand the bounding boxes to include ``corners``, which is keyed by each leaf's first row index."""
        for child in self.children:
            child.enclose(corners)
        child_corners = [
            corner for child in self.children for corner in (child.low, child.high)
        ]
        points = np.vstack(
            [self.low, self.high, *(child_corners or corners.get(self.rows[0], ()))]
        )
        self.low, self.high = points.min(axis=0), points.max(axis=0)

    def nearest_corner(self, centres: np.ndarray) -> np.ndarray:
        """Return the minimum squared distance from each centre to the bounding box."""
        return ((centres - centres.clip(self.low, self.high)) ** 2).sum(axis=1)

    def farthest_corner(self, centres: np.ndarray) -> np.ndarray:
        return (np.maximum(centres - self.low, self.high - centres) ** 2).sum(axis=1)

    def leaves_within(
        self, centres: np.ndarray, sq_radii: np.ndarray, indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (centre indices, leaf rows) for each leaf within the squared radius of centres in ``indices``."""
        indices = indices[self.nearest_corner(centres[indices]) <= sq_radii[indices]]
        if len(indices) and not self.children:
            yield indices, self.rows
        for child in self.children if len(indices) else ():
            yield from child.leaves_within(centres, sq_radii, indices)

    def home_leaves(
        self, centres: np.ndarray, indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Assign centres to leaves by descending to the nearer child. Yield (centre indices, leaf rows) per leaf."""
        if not self.children:
            yield indices, self.rows
            return
        nearest_child = np.argmin(
            [child.nearest_corner(centres[indices]) for child in self.children], axis=0
        )
        for child_idx in np.unique(nearest_child):
            yield from self.children[child_idx].home_leaves(
                centres, indices[nearest_child == child_idx]
            )


class _ShardIndex:
    """A shard's candidates, sorted by id, with a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, sphere: _SphereProjection):
        self.ids = ids
        self.vectors = vectors
        self.sphere = sphere
        self.points = sphere.points(vectors)
        self.tree = KdTree(self.points, np.arange(len(ids)))
        self.verified = 0

    def search(self, queries: pa.RecordBatch, k: int, stop_ratio: float) -> pa.Table:
        """Return each query's top matches scoring at least ``floor``, between squared radii ``done`` and ``limit``."""
        ids, searched_sq_radii, limits, score_thresholds = (
            queries[name].to_numpy() for name in ("vec_id", "done", "limit", "floor")
        )
        top_k = _TopKBuffer(
            self, ids, as_matrix(queries["embedding"]), k, score_thresholds
        )
        centres = self.sphere.centres(top_k.queries)
        active = np.arange(len(ids))
        sq_radii = np.zeros(len(ids))
        max_sq_radii = np.minimum(
            self.tree.farthest_corner(centres) + TOLERANCE, limits
        )
        for query_indices, rows in self.tree.home_leaves(centres, active):
            sq_radii[query_indices] = _knn_squared_radius(
                centres[query_indices], self.points[rows], k
            )
        sq_radii = np.minimum(
            np.maximum(sq_radii, searched_sq_radii * SHELL_GROWTH), max_sq_radii
        )

        while len(active):
            for query_indices, rows in self.tree.leaves_within(
                centres, sq_radii, active
            ):
                sq_distances = squared_distances(
                    centres[query_indices], self.points[rows]
                )
                in_shell = (
                    sq_distances > searched_sq_radii[query_indices, None] - TOLERANCE
                ) & (sq_distances <= sq_radii[query_indices, None])
                top_k.verify(query_indices, rows, in_shell)
                self.verified += int(np.count_nonzero(in_shell))
            top_k.settle()
            # Chi-square stopping test: a point closer than the worst result rarely projects beyond this radius.
            stop_sq_radii = np.minimum(
                stop_ratio * (2 - 2 * top_k.worst / top_k.scale), max_sq_radii
            )
            active = active[sq_radii[active] < stop_sq_radii[active]]
            searched_sq_radii = sq_radii
            sq_radii = np.minimum(sq_radii * SHELL_GROWTH, stop_sq_radii)
        query_idx, row_idx, scores = top_k.results
        return pa.table(
            {"query_id": ids[query_idx], "vec_id": self.ids[row_idx], "score": scores}
        )


class _TopKBuffer:
    """Tracks the top ``k`` verified candidates in a shard for each query in a batch."""

    def __init__(
        self,
        shard: _ShardIndex,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        score_thresholds: np.ndarray,
    ):
        self.shard = shard
        self.ids = ids
        self.queries = queries
        self.k = k
        self.scale = np.linalg.norm(queries, axis=1) * shard.sphere.radius
        self.worst = score_thresholds.copy()
        self.results = (np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))
        self._pending: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def verify(
        self, query_indices: np.ndarray, rows: np.ndarray, in_shell: np.ndarray
    ) -> None:
        """Score the pairs selected by the ``in_shell`` mask.

        Rounding in a matrix product depends on position, so pairs that pass the threshold are rescored individually.
        """
        query_indices = query_indices[in_shell.any(axis=1)]
        in_shell = in_shell[in_shell.any(axis=1)]
        thresholds = (self.worst - TOLERANCE * self.scale)[query_indices, None]
        is_not_self = self.ids[query_indices, None] != self.shard.ids[rows]
        left, right = np.nonzero(
            in_shell
            & is_not_self
            & (self.queries[query_indices] @ self.shard.vectors[rows].T >= thresholds)
        )
        chunk_size = max(1, MAX_COMPONENTS // self.queries.shape[1])
        for start in range(0, len(left), chunk_size):
            query_idx, row_idx = (
                query_indices[left[start : start + chunk_size]],
                rows[right[start : start + chunk_size]],
            )
            self._pending.append(
                (
                    query_idx,
                    row_idx,
                    (self.queries[query_idx] * self.shard.vectors[row_idx]).sum(axis=1),
                )
            )
        if sum(len(query_idx) for query_idx, _, _ in self._pending) > MAX_PENDING:
            self.settle()

    def settle(self) -> None:
        query_idx, row_idx, scores = map(
            np.concatenate, zip(self.results, *self._pending, strict=True)
        )
        order = np.lexsort((row_idx, -scores, query_idx))
        order = order[
            np.diff(query_idx[order] * len(self.shard.ids) + row_idx[order], prepend=-1)
            != 0
        ]
        ranks = np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order])
        kth_idx = order[ranks == self.k - 1]
        top_k_idx = order[ranks < self.k]
        self.worst[query_idx[kth_idx]] = scores[kth_idx]
        self.results, self._pending = (
            query_idx[top_k_idx],
            row_idx[top_k_idx],
            scores[top_k_idx],
        ), []


def _search_shard(
    queries: pa.Table,
    candidates: pa.Table,
    sphere: _SphereProjection,
    k: int,
    stop_ratio: float,
) -> tuple[pa.Table, int]:
    """Search one shard of candidates and return the deduplicated matches and the number of verified pairs."""
    shard = _ShardIndex(*_deduplicate_vectors(candidates), sphere)
    batches = queries.combine_chunks().to_batches(QUERY_BATCH_SIZE)
    matches = pa.concat_tables(shard.search(batch, k, stop_ratio) for batch in batches)
    deduplicated = matches.group_by(
        ["query_id", "vec_id"], use_threads=False
    ).aggregate([("score", "max")])
    return deduplicated.rename_columns({"score_max": "score"}), shard.verified


def _deduplicate_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors sorted by id, dropping consecutive duplicate rows.

    Blocks are partitioned by id, so all duplicates of a row are in the same block.
    """
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    vectors = as_matrix(rows["embedding"])
    is_new = np.concatenate(
        [[True], (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1)]
    )
    return ids[is_new], vectors[is_new]
