"""Mine hard negatives using exact maximum inner-product search over shared candidate lists (Abuzaid et al., 2019).

Anchors are clustered by direction. The maximum angle between a cluster's centroid and its anchors gives an upper bound
on their scores for each candidate. Candidates are sorted by that bound once per cluster, and each anchor scans the
list until the bound rules out all remaining candidates.

Candidates are partitioned into cells by direction, so each cell holds a segment of every list. An anchor scans its own
cell first to establish score thresholds, then probes only the cells whose upper bound meets them. Bounds cannot
distinguish duplicate vectors, so the lists keep only as many duplicates as can appear in a result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator, Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from crewledger.functions.numbers import floor_divide, holds
from crewledger.llm.arrays import to_list_array
from crewledger.llm.columns import cast_to_long
from crewledger.llm.directions import (
    compute_angles,
    fit_spherical_kmeans,
    normalize_with_norms,
    find_nearest_centroid,
    iter_row_blocks,
)
from crewledger.llm.sampling import bounded_sample
from crewledger.llm.vectors import as_matrix
from crewledger.operators.dedupe import top_n_per_key
from crewledger.operators.tiles import compare_in_tiles
from crewledger.sources.scratch import materialize

LOWEST, HIGHEST = -(2**63), 2**63 - 1
# Integers below this limit are exactly representable in double precision.
EXACT_DOUBLE_LIMIT = 2**52
# Added to every cosine in an upper bound; well above any floating-point rounding error.
TOLERANCE = 1e-6
# Number of vector components on each side of a tile.
TILE_VALUES = 2**21
# Maximum anchors per scan batch, followed by the initial and maximum number of candidates scored per step.
PARTY, FIRST_STEP, LONGEST_STEP = 256, 64, 2048
SAMPLES_PER_CENTROID = 8
REQUEST_KEYS = ["anchor_id", "wish"]
HIT_SCHEMA = "anchor_id long, wish long, vec_id long, score long"


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning settings for the search. They affect performance but never the result.

    Attributes:
        cell_rows: target average number of rows per cell.
        cluster_anchors: target average number of anchors sharing a candidate list.
        sample_size: maximum number of rows, and of anchors, sampled to fit the centroids.
    """

    cell_rows: int = 16_384
    cluster_anchors: int = 32
    sample_size: int = 16_384


DEFAULT_LAYOUT = SearchLayout()


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[Fraction, Fraction] = (Fraction(3, 10), Fraction(9, 10)),
    scale: int = 256,
    layout: SearchLayout = DEFAULT_LAYOUT,
    scored_pairs: Accumulator | None = None,
) -> DataFrame:
    """Return the top ``negatives`` within a score band for each of an anchor's top ``positives``.

    Each component ``x`` is quantised to ``floor(scale * x)``, and a row's score is its exact inner product with the
    anchor. Positives are other rows with the anchor's ``label``. Negatives have a different label and a score within
    ``band`` times the positive's score, inclusive: higher scores are likely mislabelled and lower ones are too easy to
    be useful for training. Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Ties are broken by the smaller id. Rows with a null id, label, vector or component, or a non-finite component, are
    excluded. Zero and empty vectors are included, and short vectors are zero-padded. Rows are deduplicated by id,
    keeping the first in label and vector order. Positives with no negatives are omitted, and empty input returns an
    empty DataFrame. A ``scale`` that could overflow 64-bit scores raises an error. ``scored_pairs`` is incremented by
    the number of inner products computed.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    rows = embeddings.filter(
        col("vec_id").isNotNull() & col("label").isNotNull() & is_finite
    )
    rows = rows.select(
        cast_to_long("vec_id"),
        "label",
        "embedding",
        holds(is_anchor).alias("is_anchor"),
    )
    index = _Index.build(
        rows, scale, max(positives + 1, negatives), layout, scored_pairs
    )

    positive_requests = index.anchors.select(
        col("vec_id").alias("anchor_id"), col("vec_id").alias("wish")
    )
    positive_requests = positive_requests.withColumns(
        {"low": lit(LOWEST), "high": lit(HIGHEST)}
    )
    positive_pairs = index.search(positive_requests, positives, same_label=True)
    positive_pairs = positive_pairs.select(
        "anchor_id", col("vec_id").alias("wish"), col("score").alias("positive_score")
    )
    positive_pairs = materialize(positive_pairs, "positives")

    positive_score, (min_ratio, max_ratio) = (
        col("positive_score").cast("decimal(19,0)"),
        band,
    )
    score_bounds = {
        "low": -floor_divide(
            -positive_score * min_ratio.numerator, min_ratio.denominator
        ),
        "high": floor_divide(
            positive_score * max_ratio.numerator, max_ratio.denominator
        ),
    }
    negative_hits = index.search(
        positive_pairs.withColumns(score_bounds).filter("low <= high"),
        negatives,
        same_label=False,
    )
    return negative_hits.join(positive_pairs, REQUEST_KEYS).select(
        "anchor_id",
        col("wish").alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


class _VectorCodec(NamedTuple):
    """Quantises vectors and serialises them using the smallest dtype that fits every component in the table."""

    scale: int
    width: int
    dtype: np.dtype

    def quantise(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix = np.floor(as_matrix(embeddings, self.width) * self.scale)
        if not (np.linalg.norm(matrix, axis=1) < math.isqrt(HIGHEST)).all():
            raise ValueError(
                f"At the scale {self.scale}, scores do not fit into 64 bits"
            )
        return matrix

    def pack(self, matrix: np.ndarray) -> pa.Array:
        arrow_type = pa.binary(self.width * self.dtype.itemsize)
        data = pa.py_buffer(matrix.astype(self.dtype))
        return pa.Array.from_buffers(arrow_type, len(matrix), [None, data]).cast(
            pa.binary()
        )

    def unpack(self, packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return (
            np.frombuffer(b"".join(packed.to_pylist()), self.dtype)
            .reshape(-1, self.width)
            .astype(np.float64)
        )


class _CellBounds(NamedTuple):
    """Per-cell pruning statistics: the centroid, the maximum angle from it to a row, and the maximum row norm."""

    centres: np.ndarray
    radii: np.ndarray
    longest: np.ndarray

    def reach(self, anchors: np.ndarray) -> np.ndarray:
        """Return an upper bound on each anchor's score in each cell."""
        unit_vectors, norms = normalize_with_norms(anchors)
        min_angles = (compute_angles(unit_vectors, self.centres.T) - self.radii).clip(
            0, np.pi / 2
        )
        return norms[:, None] * self.longest * (np.cos(min_angles) + TOLERANCE)


@dataclass(frozen=True)
class _Index:
    """Search index that assigns each candidate row to a ``cell``, and each anchor to a ``cell`` and a ``cluster``."""

    rows: DataFrame
    anchors: DataFrame
    codes: _VectorCodec
    cells: Broadcast
    cluster_centres: Broadcast
    scored_pairs: Accumulator | None

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        scale: int,
        max_duplicates: int,
        layout: SearchLayout,
        scored_pairs: Accumulator | None,
    ) -> "_Index":
        max_abs = greatest(array_max("embedding"), -array_min("embedding"))
        stats = rows.agg(
            F.count("*"),
            count_if("is_anchor"),
            F.max(size("embedding")),
            F.max(max_abs),
        )
        row_count, anchor_count, dimension, max_abs = stats.first()
        max_quantised = math.ceil(min((max_abs or 0) * scale, EXACT_DOUBLE_LIMIT))
        codec = _VectorCodec(
            scale, dimension or 1, np.min_scalar_type(-max_quantised - 1)
        )

        def fit_centroids(df: DataFrame, target_count: float) -> np.ndarray:
            sample = (
                bounded_sample(df, "vec_id", layout.sample_size)
                .select("embedding")
                .toArrow()
            )
            count = min(
                math.ceil(target_count),
                math.ceil(layout.sample_size / SAMPLES_PER_CENTROID),
            )
            return fit_spherical_kmeans(
                normalize_with_norms(codec.quantise(sample["embedding"]))[0], count
            )

        broadcast = rows.sparkSession.sparkContext.broadcast
        cell_centroids = broadcast(fit_centroids(rows, row_count / layout.cell_rows))
        cluster_centroids = broadcast(
            fit_centroids(
                rows.filter("is_anchor"), anchor_count / layout.cluster_anchors
            )
        )
        assigned = _place(
            top_n_per_key(rows, ["vec_id"], ["label", "embedding"]),
            codec,
            cell_centroids,
            cluster_centroids,
        )
        assigned = materialize(assigned, "placed_vectors")

        radii, max_norms = np.zeros((2, len(cell_centroids.value)))
        for cell, radius, max_norm in (
            assigned.groupBy("cell").agg(F.max("angle"), F.max("length")).collect()
        ):
            radii[cell], max_norms[cell] = radius, max_norm
        cell_bounds = broadcast((cell_centroids.value, radii, max_norms))

        # Key anchors by cluster to co-locate them in the same tiles, salting the key for large clusters.
        anchors = assigned.filter(col("cluster").isNotNull())
        salted_key = xxhash64(
            "cluster", pmod(xxhash64("vec_id"), ceil(col("count") / PARTY))
        )
        anchors = anchors.join(
            F.broadcast(anchors.groupBy("cluster").count()), "cluster"
        ).withColumn("lot", salted_key)
        common_columns = ["vec_id", "label", "codes", "cell"]
        rows = _limit_duplicates(
            assigned.select(*common_columns), max_duplicates
        ).withColumn("lot", col("vec_id"))
        anchors = materialize(
            anchors.select(*common_columns, "lot", "cluster"), "anchors"
        )
        return cls(rows, anchors, codec, cell_bounds, cluster_centroids, scored_pairs)

    def search(self, requests: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return the top ``count`` rows scoring between ``low`` and ``high``, inclusive, for each request.

        Requests are keyed by ``REQUEST_KEYS``. The result has the ``HIT_SCHEMA`` columns plus ``rank``.
        """
        hits = _select_top_k(
            self._walk(self._seekers(requests), count, same_label), count
        )
        if len(_CellBounds(*self.cells.value).centres) == 1:
            return hits
        hits = materialize(hits, "hits_at_home")
        with_kth_score = requests.join(
            hits.filter(col("rank") == count), REQUEST_KEYS, "left"
        )
        queries = self._seekers(
            with_kth_score.withColumn("low", greatest("low", "score"))
        )
        routed = materialize(
            queries.withColumn("cell", array_remove(self._promising(), col("cell"))),
            "routes",
        )
        other_cell_hits = self._walk(
            routed.withColumn("cell", explode("cell")), count, same_label
        )
        return _select_top_k(hits.drop("rank").unionByName(other_cell_hits), count)

    def _seekers(self, requests: DataFrame) -> DataFrame:
        """Join each anchor to an array of its requests, whose size is bounded by the number of positives."""
        request_list = collect_list(struct("wish", "low", "high")).alias("wishes")
        return self.anchors.join(
            requests.groupBy(col("anchor_id").alias("vec_id")).agg(request_list),
            "vec_id",
        )

    def _promising(self) -> Column:
        """Return the cells that may contain a match for any of an anchor's requests."""
        codec, cell_bounds = self.codes, self.cells

        @arrow_udf("array<int>")
        def find_candidate_cells(packed: pa.Array, min_scores: pa.Array) -> pa.Array:
            cell_lists = []
            for rows in iter_row_blocks(len(packed)):
                probe_mask = (
                    _CellBounds(*cell_bounds.value).reach(codec.unpack(packed[rows]))
                    >= min_scores[rows].to_numpy()[:, None]
                )
                cell_lists.append(
                    to_list_array(
                        np.nonzero(probe_mask)[1].astype(np.int32),
                        probe_mask.sum(axis=1),
                    )
                )
            return pa.concat_arrays(cell_lists)

        return find_candidate_cells("codes", array_min("wishes.low"))

    def _walk(self, queries: DataFrame, count: int, same_label: bool) -> DataFrame:
        codec = self.codes
        centroids = self.cluster_centres
        scored_pairs = self.scored_pairs

        def scan_tile(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
            hits, num_scored = _search_tile(
                tile_queries, candidates, codec, centroids.value, count, same_label
            )
            if scored_pairs is not None:
                scored_pairs.add(num_scored)
            return hits

        block_size = max(TILE_VALUES // codec.width, PARTY)
        return compare_in_tiles(
            queries,
            self.rows,
            ["cell"],
            scan_tile,
            HIT_SCHEMA,
            row_id="lot",
            block_size=block_size,
            few_keys=True,
        )


def _place(
    rows: DataFrame,
    codes: _VectorCodec,
    cell_centroids: Broadcast,
    cluster_centroids: Broadcast,
) -> DataFrame:
    """Compute each row's ``codes``, norm (``length``), ``cell``, ``angle`` to the centroid and anchor ``cluster``."""

    def encode_and_assign(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = codes.quantise(batch["embedding"])
            is_anchor = batch["is_anchor"].to_numpy(zero_copy_only=False)
            (unit_vectors, norms), clusters = normalize_with_norms(matrix), np.zeros(
                len(batch), np.int32
            )
            cells, angles = find_nearest_centroid(unit_vectors, cell_centroids.value)
            clusters[is_anchor] = find_nearest_centroid(
                unit_vectors[is_anchor], cluster_centroids.value
            )[0]
            columns = [
                codes.pack(matrix),
                norms,
                cells,
                angles,
                pa.array(clusters, mask=~is_anchor),
            ]
            names = ["vec_id", "label", "codes", "length", "cell", "angle", "cluster"]
            yield pa.record_batch([batch["vec_id"], batch["label"], *columns], names)

    schema = "vec_id long, label string, codes binary, length double, cell int, angle double, cluster int"
    return rows.withColumn("label", col("label").cast("string")).mapInArrow(
        encode_and_assign, schema
    )


def _limit_duplicates(rows: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` smallest ids per label and quantised vector. Duplicates always tie, and smaller ids win."""
    if (
        rows.groupBy(xxhash64("label", "codes"))
        .count()
        .filter(col("count") > count)
        .isEmpty()
    ):
        return rows
    row_number = F.row_number().over(
        Window.partitionBy("label", "codes").orderBy("vec_id")
    )
    return materialize(
        rows.withColumn("copy", row_number).filter(col("copy") <= count).drop("copy"),
        "first_copies",
    )


def _select_top_k(hits: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*REQUEST_KEYS).orderBy(desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= count)


class _Vectors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray) -> "_Vectors":
        return _Vectors(*(column[rows] for column in self))

    def products(self, others: "_Vectors") -> np.ndarray:
        if self.lengths.max() * others.lengths.max() < EXACT_DOUBLE_LIMIT:
            return (self.matrix @ others.matrix.T).astype(np.int64)
        return self.matrix.astype(np.int64) @ others.matrix.astype(np.int64).T


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    codes: _VectorCodec,
    centroids: np.ndarray,
    count: int,
    same_label: bool,
) -> tuple[pa.Table, int]:
    """Return the top hits per request in one tile, in ``HIT_SCHEMA``, and the number of pairs scored."""
    labels = queries["label"].unique()

    def decode_vectors(table: pa.Table) -> tuple[_Vectors, np.ndarray]:
        matrix = codes.unpack(table["codes"])
        label_ids = pc.index_in(table["label"], labels).fill_null(-1).to_numpy()
        unit_vectors, norms = normalize_with_norms(matrix)
        return (
            _Vectors(table["vec_id"].to_numpy(), label_ids, matrix, norms),
            unit_vectors,
        )

    (anchors, unit_anchors), (rows, unit_rows) = decode_vectors(
        queries
    ), decode_vectors(candidates)
    request_ids, min_scores, max_scores = _build_request_matrices(
        queries["wishes"].combine_chunks()
    )
    clusters = queries["cluster"].to_numpy()
    hits = []
    num_scored = 0
    for cluster in np.unique(clusters):
        members = np.flatnonzero(clusters == cluster)
        centroid = centroids[cluster]
        max_angle = compute_angles(unit_anchors[members], centroid).max(
            where=anchors.lengths[members] > 0, initial=0
        )
        bounds = rows.lengths * (
            np.cos((compute_angles(unit_rows, centroid) - max_angle).clip(0))
            + TOLERANCE
        )
        order = np.argsort(-bounds)
        for batch in np.array_split(members, math.ceil(len(members) / PARTY)):
            scan = _ListScan(
                anchors.take(batch),
                min_scores[batch],
                max_scores[batch],
                count,
                same_label,
            )
            num_scored += scan.along(rows, order, bounds)
            flat_idx, ids, scores = scan.best
            hits.append(
                [
                    anchors.ids[batch][flat_idx // request_ids.shape[1]],
                    request_ids[batch].flat[flat_idx],
                    ids,
                    scores,
                ]
            )
    return (
        pa.table(list(np.hstack(hits)), ["anchor_id", "wish", "vec_id", "score"]),
        num_scored,
    )


def _build_request_matrices(requests: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield request id, minimum score and maximum score matrices, one row per anchor, padded with empty ranges."""
    counts = requests.value_lengths().to_numpy()
    valid_mask = np.arange(counts.max()) < counts[:, None]
    for field, fill_value in (("wish", 0), ("low", HIGHEST), ("high", LOWEST)):
        matrix = np.full(valid_mask.shape, fill_value, np.int64)
        matrix[valid_mask] = requests.flatten().field(field).to_numpy()
        yield matrix


class _ListScan:
    """Top-k scan of one sorted candidate list for a batch of anchors.

    ``best`` holds flat indices into the request matrix, candidate ids and scores.
    """

    def __init__(
        self,
        anchors: _Vectors,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        count: int,
        same_label: bool,
    ):
        self._anchors = anchors
        self._highs = max_scores
        self._count = count
        self._same_label = same_label
        # Threshold for entering the top k: a minimum score, and an id to break ties at that score.
        self._floors = min_scores.copy()
        self._last_ids = np.full(min_scores.shape, HIGHEST)
        self.best = np.empty((3, 0), np.int64)

    def along(self, rows: _Vectors, order: np.ndarray, bounds: np.ndarray) -> int:
        """Scan candidates until no anchor's results can improve, and return the number of pairs scored."""
        start, step, num_scored = 0, FIRST_STEP, 0
        while start < len(order):
            active_idx = np.flatnonzero(
                self._anchors.lengths * bounds[order[start]] >= self._floors.min(axis=1)
            )
            if not len(active_idx):
                break
            block = rows.take(order[start : start + step])
            self._keep_best(self._contenders(active_idx, block))
            start = start + step
            step = min(2 * step, LONGEST_STEP)
            num_scored = num_scored + len(active_idx) * len(block.ids)
        return num_scored

    def _contenders(self, active_idx: np.ndarray, rows: _Vectors) -> np.ndarray:
        anchors = self._anchors.take(active_idx)
        scores = anchors.products(rows)
        is_eligible = (anchors.labels[:, None] == rows.labels) == self._same_label
        anchor_idx, row_idx = np.nonzero(
            is_eligible
            & (scores >= self._floors[active_idx].min(axis=1, keepdims=True))
        )
        scores = scores[anchor_idx, row_idx, None]
        ids = rows.ids[row_idx, None]
        anchor_idx = active_idx[anchor_idx]
        meets_threshold = (scores > self._floors[anchor_idx]) | (
            (scores == self._floors[anchor_idx]) & (ids <= self._last_ids[anchor_idx])
        )
        hit_idx, request_idx = np.nonzero(
            meets_threshold
            & (scores <= self._highs[anchor_idx])
            & (ids != self._anchors.ids[anchor_idx, None])
        )
        return np.stack(
            [
                anchor_idx[hit_idx] * self._floors.shape[1] + request_idx,
                ids[hit_idx, 0],
                scores[hit_idx, 0],
            ]
        )

    def _keep_best(self, new_hits: np.ndarray) -> None:
        flat_idx, ids, scores = merged = np.hstack([self.best, new_hits])
        merged = merged[:, np.lexsort((ids, -scores, flat_idx))]
        ranks = np.arange(merged.shape[1]) - merged[0].searchsorted(merged[0]) + 1
        self.best = merged[:, ranks <= self._count]
        flat_idx, ids, scores = merged[:, ranks == self._count]
        self._floors.flat[flat_idx], self._last_ids.flat[flat_idx] = scores, ids
