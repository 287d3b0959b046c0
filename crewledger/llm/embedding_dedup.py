"""Find near-duplicate embeddings using product quantisation (PQ; Jégou, Douze and Schmid, 2011).

Each distinct vector is L2-normalised, which turns the cosine threshold into a Euclidean radius. It is assigned to the
inverted list of its nearest centroid, with its residual encoded as one code per subspace, and probes the lists whose
boundaries are nearby. Distances to list members come from lookup tables, so members are shuffled as PQ codes and query
vectors (probers) as one byte per component. Only vectors that may have a neighbour within the radius are fetched in
full and reranked by exact cosine similarity. Tasks emit only shortlisted ids, link counts and a spanning forest, never
the pairs themselves.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, lit, size, when

from crewledger.llm.arrays import to_list_array
from crewledger.llm.columns import cast_to_long
from crewledger.llm.sampling import bounded_sample
from crewledger.llm.vectors import (
    as_matrix,
    is_valid_embedding,
    squared_distances,
    normalize_rows,
)
from crewledger.operators.graph import connected_components
from crewledger.operators.joins import broadcast_if_few, skew_join
from crewledger.operators.stars import local_components
from crewledger.operators.tiles import compare_in_tiles
from crewledger.sources.scratch import materialize

SUBSPACE_WIDTH = 4
CODEBOOK_SIZE = 256
KMEANS_ITERATIONS = 6
SAMPLES_PER_CENTROID = 16
BLOCK_ROWS = 1024
# Maximum number of vector-to-centroid distances held in memory at once.
MAX_DISTANCES_PER_BLOCK = 2**21
# Floating-point tolerance for distance comparisons.
TOLERANCE = 1e-6

CELL_KEYS = ["label", "dimension", "list"]
INDEX_ENTRY_SCHEMA = "list int, probes array<int>, is_core boolean, codes binary, error double, rounded binary, slack double"
SHORTLIST_SCHEMA = "node long, list int, is_prober boolean"
LINK_SCHEMA = "node long, root long, links long"


def find_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    sample_size: int = 2**18,
    probe_sigmas: float = 5.0,
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per input row, with ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component)
    and ``kept`` (whether that is the row's own id).

    Two vectors are linked if they have the same ``label`` and dimension, and a double-precision cosine similarity of
    at least ``min_cosine``. Rows with a null id or label, and vectors that are null, empty, zero or contain a null or
    non-finite value, have no links and are kept. Duplicate rows link to each other and get the same result.
    Empty input returns an empty DataFrame.

    Args:
        sample_size: maximum number of vectors used to fit the quantisers. Sixteen are sampled per list, and the
            number of lists grows with the square root of the largest label's size. All vectors are indexed.
        probe_sigmas: probe margin in standard deviations. A pair is missed only if its difference vector is this
            much more aligned with the normal of the list boundary than a random direction is. Use ``math.inf`` to
            guarantee that no link is missed.
    """
    is_comparable = is_valid_embedding() & col("label").isNotNull()
    rows = embeddings.select(
        cast_to_long("vec_id"),
        "label",
        when(is_comparable, col("embedding")).alias("embedding"),
    )
    distinct_df = (
        rows.dropna().groupBy("label", "embedding").agg(F.min("vec_id"), F.count("*"))
    )
    distinct_df = materialize(
        distinct_df.toDF("label", "embedding", "node", "copies"), "distinct_vectors"
    )

    links = materialize(
        _find_links(distinct_df, min_cosine, sample_size, probe_sigmas), "vector_links"
    )
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("node", "root"))
    linked = (
        distinct_df.join(counts, "node", "left")
        .join(components, "node", "left")
        .filter("copies > 1 OR links > 0")
    )

    component = coalesce("component", "node", "vec_id")
    return skew_join(rows, linked, ["label", "embedding"]).select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True, eq=False)
class Quantiser:
    """IVF-PQ quantiser with coarse centroids and one residual codebook per subspace."""

    centroids: np.ndarray
    codebooks: np.ndarray
    radius: float
    probe_margin: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, radius: float, probe_sigmas: float
    ) -> "Quantiser":
        centroids = _update_centroids(
            sample, _deduplicate_centroids(_fit_kmeans(sample, lists), radius)
        )
        training = sample[: CODEBOOK_SIZE * SAMPLES_PER_CENTROID]
        residuals = training - centroids[_assign_to_centroids(training, centroids)]
        codebooks = np.stack(
            [
                _fit_kmeans(subvectors, CODEBOOK_SIZE)
                for subvectors in _split_subspaces(residuals)
            ]
        )
        # If two neighbours are in different lists, one is within half their projected distance of the boundary.
        moments = sample.T @ sample
        effective_dimension = np.trace(moments) ** 2 / (moments**2).sum()
        return cls(
            centroids,
            codebooks,
            radius,
            radius / 2 * min(1, probe_sigmas / math.sqrt(effective_dimension)),
        )

    def unit_vectors(self, lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return normalize_rows(as_matrix(lists, self.centroids.shape[1]))

    def encode(self, vectors: np.ndarray) -> pa.StructArray:
        """Encode vectors as index entries.

        Core vectors, those within half the radius of their centroid, are all linked and skip probing their own list.
        """
        distances = squared_distances(vectors, self.centroids)
        row_idx = np.arange(len(vectors))
        nearest = distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            squared_distances(self.centroids[nearest], self.centroids)
        )
        probe_mask = (
            distances - distances[row_idx, nearest, None]
            <= 2 * centroid_distances * self.probe_margin + TOLERANCE
        )
        is_core = np.sqrt(distances[row_idx, nearest]) < self.radius / 2 - TOLERANCE
        probe_mask[row_idx, nearest] = ~is_core

        residuals = vectors - self.centroids[nearest]
        codes = [
            _assign_to_centroids(subvectors, codebook)
            for subvectors, codebook in zip(
                _split_subspaces(residuals), self.codebooks, strict=True
            )
        ]
        decoded = np.hstack(
            [
                codebook[code]
                for codebook, code in zip(self.codebooks, codes, strict=True)
            ]
        )
        rounded = np.rint(
            vectors / np.abs(vectors).max(axis=1, keepdims=True) * np.iinfo(np.int8).max
        )
        fields = {
            "list": nearest.astype(np.int32),
            "probes": to_list_array(
                np.nonzero(probe_mask)[1].astype(np.int32), probe_mask.sum(axis=1)
            ),
            "is_core": is_core,
            "codes": [
                row.tobytes() for row in np.stack(codes, axis=1).astype(np.uint8)
            ],
            "error": np.linalg.norm(residuals - decoded, axis=1),
            "rounded": [row.tobytes() for row in rounded.astype(np.int8)],
            "slack": np.linalg.norm(vectors - normalize_rows(rounded), axis=1),
        }
        return pa.record_batch(fields).to_struct_array()

    def asymmetric_distances(
        self, codes: np.ndarray, queries: np.ndarray, list_id: int
    ) -> np.ndarray:
        """Return the distance from each PQ-encoded list member to each query vector."""
        residuals = _split_subspaces(queries - self.centroids[list_id])
        lookup_tables = (
            squared_distances(codebook, subvectors)
            for codebook, subvectors in zip(self.codebooks, residuals, strict=True)
        )
        return np.sqrt(
            sum(table[code] for table, code in zip(lookup_tables, codes.T, strict=True))
        )


def _find_links(
    distinct_df: DataFrame, min_cosine: float, sample_size: int, probe_sigmas: float
) -> DataFrame:
    """Return rows with a ``node``, a ``root`` it is connected to, and a partial count of its ``links``."""
    spark = distinct_df.sparkSession
    distinct_df = distinct_df.withColumn("dimension", size("embedding"))
    group_sizes = distinct_df.groupBy("label", "dimension").count()
    max_group_size, max_dimension = group_sizes.agg(
        F.max("count"), F.max("dimension")
    ).first()
    if not max_group_size:
        return spark.createDataFrame([], LINK_SCHEMA)

    target_sample_size = SAMPLES_PER_CENTROID * max(
        math.isqrt(max_group_size), CODEBOOK_SIZE
    )
    sample = bounded_sample(
        distinct_df.select("node", "embedding"),
        "node",
        min(sample_size, target_sample_size),
    )
    padded_dimension = math.ceil(max_dimension / SUBSPACE_WIDTH) * SUBSPACE_WIDTH
    vectors = normalize_rows(as_matrix(sample.toArrow()["embedding"], padded_dimension))
    num_lists = max(
        1, min(math.isqrt(max_group_size), len(vectors) // SAMPLES_PER_CENTROID)
    )
    fitted_quantiser = Quantiser.fit(
        vectors, num_lists, math.sqrt(2 - 2 * min_cosine), probe_sigmas
    )
    broadcast_params = spark.sparkContext.broadcast(vars(fitted_quantiser))

    @arrow_udf(INDEX_ENTRY_SCHEMA)
    def encode(batch: pa.Array) -> pa.Array:
        quantiser = Quantiser(**broadcast_params.value)
        blocks = (batch[rows] for rows in _blocks(len(batch), len(quantiser.centroids)))
        return pa.concat_arrays(
            [quantiser.encode(quantiser.unit_vectors(block)) for block in blocks]
        )

    def shortlist_tile(probers: pa.Table, members: pa.Table) -> pa.Table:
        return _shortlist_candidates(
            probers, members, Quantiser(**broadcast_params.value)
        )

    entries = distinct_df.withColumn("entry", encode("embedding")).select(
        *distinct_df.columns, "entry.*"
    )
    index = materialize(entries, "inverted_lists")
    probers = index.select(
        "label",
        "dimension",
        explode("probes").alias("list"),
        "node",
        "rounded",
        "slack",
    )
    members = index.select(*CELL_KEYS, "node", "codes", "error")
    shortlist = compare_in_tiles(
        probers,
        members,
        CELL_KEYS,
        shortlist_tile,
        SHORTLIST_SCHEMA,
        row_id="node",
        block_size=BLOCK_ROWS,
    )
    shortlist = broadcast_if_few(materialize(shortlist.distinct(), "shortlist"))

    candidates = index.select(
        *distinct_df.columns, "probes", col("list").alias("home")
    ).join(shortlist, "node")
    probers, members = candidates.filter("is_prober").drop("probes"), candidates.filter(
        "NOT is_prober"
    )
    rerank = partial(_compute_exact_links, min_cosine=min_cosine)
    exact_links = compare_in_tiles(
        probers,
        members,
        CELL_KEYS,
        rerank,
        LINK_SCHEMA,
        row_id="node",
        block_size=BLOCK_ROWS,
    )

    core_vectors = index.filter("is_core")
    core_stats = core_vectors.groupBy(*CELL_KEYS).agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    return exact_links.union(
        skew_join(core_vectors, core_stats, CELL_KEYS, "inner").select(
            "node", "root", col("size") - col("copies")
        )
    )


def _shortlist_candidates(
    probers: pa.Table, members: pa.Table, quantiser: Quantiser
) -> pa.Table:
    """Return the queries and list members that may form a pair within the radius."""
    queries = normalize_rows(
        _unpack_matrix(probers["rounded"], np.int8).astype(np.float64)
    )
    list_id = members["list"][0]
    distances = quantiser.asymmetric_distances(
        _unpack_matrix(members["codes"], np.uint8), queries, list_id.as_py()
    )
    # By the triangle inequality, adding both sides' quantisation errors to the radius prevents false negatives.
    errors = members["error"].to_numpy()[:, None] + probers["slack"].to_numpy()
    member_ids = members["node"].to_numpy()
    query_ids = probers["node"].to_numpy()
    is_candidate = (distances <= quantiser.radius + TOLERANCE + errors) & (
        member_ids[:, None] != query_ids
    )
    candidate_ids = (
        member_ids[is_candidate.any(axis=1)],
        query_ids[is_candidate.any(axis=0)],
    )
    is_prober = np.repeat([False, True], list(map(len, candidate_ids)))
    return pa.table(
        {
            "node": np.concatenate(candidate_ids),
            "list": pa.repeat(list_id, len(is_prober)),
            "is_prober": is_prober,
        }
    )


def _unpack_matrix(rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), -1)


def _compute_exact_links(
    probers: pa.Table, members: pa.Table, min_cosine: float
) -> pa.Table:
    vectors, queries = (
        normalize_rows(as_matrix(table["embedding"])) for table in (members, probers)
    )
    member_idx, query_idx = np.nonzero(
        (vectors @ queries.T >= min_cosine) & _is_canonical_pair(probers, members)
    )
    endpoints = (
        members["node"].to_numpy()[member_idx],
        probers["node"].to_numpy()[query_idx],
    )
    weights = (
        probers["copies"].to_numpy()[query_idx],
        members["copies"].to_numpy()[member_idx],
    )
    nodes, roots = local_components(*endpoints)
    link_counts = np.bincount(
        nodes.searchsorted(np.concatenate(endpoints)),
        np.concatenate(weights),
        len(nodes),
    )
    return pa.table(
        {"node": nodes, "root": roots, "links": link_counts.astype(np.int64)}
    )


def _is_canonical_pair(probers: pa.Table, members: pa.Table) -> np.ndarray:
    """Return a mask that deduplicates symmetric pairs.

    Vectors that probe each other's lists are compared twice. Only the pair whose query has the smaller id is kept.
    """
    query_lists, query_list_idx = np.unique(
        probers["home"].to_numpy(), return_inverse=True
    )
    member_idx = pc.list_parent_indices(members["probes"]).to_numpy()
    probed_lists = pc.list_flatten(members["probes"]).to_numpy()
    is_query_list = np.isin(probed_lists, query_lists)
    is_mutual = np.zeros((members.num_rows, len(query_lists)), bool)
    is_mutual[
        member_idx[is_query_list], query_lists.searchsorted(probed_lists[is_query_list])
    ] = True
    return ~is_mutual[:, query_list_idx] | (
        probers["node"].to_numpy() < members["node"].to_numpy()[:, None]
    )


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(vectors, vectors.shape[1] // SUBSPACE_WIDTH)


def _blocks(rows: int, num_centroids: int) -> list[slice]:
    block_size = max(MAX_DISTANCES_PER_BLOCK // num_centroids, 1)
    return [slice(start, start + block_size) for start in range(0, rows, block_size)]


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    blocks = (points[rows] for rows in _blocks(len(points), len(centroids)))
    return np.concatenate(
        [(block @ centroids.T - half_squared_norms).argmax(axis=1) for block in blocks]
    )


def _fit_kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Fit k-means, seeding with the first ``count`` points because the input is already in random order."""
    centroids = points[:count]
    for _ in range(KMEANS_ITERATIONS):
        centroids = _update_centroids(points, centroids)
    return centroids


def _update_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    nearest = _assign_to_centroids(points, centroids)
    sums = np.zeros(centroids.shape)
    np.add.at(sums, nearest, points)
    sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
    return np.where(sizes > 0, sums / sizes.clip(1), centroids)


def _deduplicate_centroids(centroids: np.ndarray, radius: float) -> np.ndarray:
    """Keep one centroid per cluster of near-duplicates, so the cluster falls in the core of a single list.

    Only centroids near the unit sphere can have core vectors. Centroids of dispersed vectors lie well inside it and
    are always kept.
    """
    keep_mask = np.ones(len(centroids), bool)
    dense_idx = np.flatnonzero(np.linalg.norm(centroids, axis=1) > 1 - radius / 2)
    for rows in _blocks(len(dense_idx), len(centroids)):
        is_close = (
            squared_distances(centroids[dense_idx[rows]], centroids[dense_idx])
            < radius**2
        )
        keep_mask[dense_idx[rows]] = ~(
            is_close & (dense_idx < dense_idx[rows, None])
        ).any(axis=1)
    return centroids[keep_mask]
