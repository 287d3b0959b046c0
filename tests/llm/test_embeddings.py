import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from crewledger.llm import embedding_dedup
from crewledger.llm.embedding_dedup import Quantiser, find_duplicate_vectors
from crewledger.llm.neighbours import chi_square_quantile, find_nearest_neighbours
from crewledger.llm.queries import (
    duplicate_embeddings,
    embedding_neighbours,
    read_table,
)
from crewledger.llm.vectors import normalize_rows
from crewledger.sources.scratch import materialize
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EMBEDDINGS_SCHEMA,
    reference_component_ids,
)
from tests.support import rows_of

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


def make_embeddings_df(rows: list[tuple]) -> DataFrame:
    embeddings = (
        SparkSession.active().createDataFrame(rows, EMBEDDINGS_SCHEMA).coalesce(3)
    )
    return embeddings.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def vectors_to_df(vectors: np.ndarray, labels: int = 1) -> DataFrame:
    return make_embeddings_df(
        [
            (vec_id, vector.tolist(), vec_id % labels)
            for vec_id, vector in enumerate(vectors)
        ]
    )


@pytest.fixture(scope="module")
def clustered() -> np.ndarray:
    """Generate vectors of varying norms: a dense cluster, clusters near cosine 0.93, a chain, singletons and duplicates."""
    rng = np.random.default_rng(1)

    def sample_clusters(
        centres: np.ndarray, cluster_size: int, spread: float
    ) -> np.ndarray:
        centres = np.repeat(normalize_rows(centres), cluster_size, axis=0)
        return centres + spread * normalize_rows(rng.normal(size=centres.shape))

    chain = np.pad(
        [[math.cos(step / 8), math.sin(step / 8)] for step in range(40)],
        ((0, 0), (0, 60)),
    )
    cluster_specs = ((1, 600, 0.1), (40, 20, 0.27), (400, 1, 0))
    vectors = np.vstack(
        [
            chain,
            *(
                sample_clusters(rng.normal(size=(count, 62)), *params)
                for count, *params in cluster_specs
            ),
        ]
    )
    vectors *= rng.uniform(0.01, 100, (len(vectors), 1))
    return np.vstack([vectors, vectors[::7]]).astype(np.float32)


@pytest.mark.parametrize(
    "options", [{}, {"sample_size": 100, "probe_sigmas": math.inf}]
)
def test_link_counts_and_components_match_brute_force(clustered, monkeypatch, options):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 100)
    unit_vectors = normalize_rows(clustered.astype(np.float64))
    ids = np.arange(len(clustered))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (ids[:, None] % 2 == ids % 2)
        & (ids[:, None] != ids)
    )
    components = reference_component_ids(ids, zip(*np.nonzero(adjacency), strict=True))
    expected = Counter(
        (n, adjacency[n].sum(), components[n], components[n] == n) for n in ids
    )
    assert (
        rows_of(find_duplicate_vectors(vectors_to_df(clustered, labels=2), **options))
        == expected
    )


def test_index_probes_few_lists_and_distance_bounds_prune_most_candidates():
    vectors = normalize_rows(np.random.default_rng(2).normal(size=(4000, 64)))
    quantiser = Quantiser.fit(vectors, lists=60, radius=0.37, probe_sigmas=5)
    entries = quantiser.encode(vectors).to_pylist()
    assert np.mean([len(entry["probes"]) for entry in entries]) < 15

    members = [n for n, entry in enumerate(entries) if entry["list"] == 0]
    codes = np.array([list(entries[n]["codes"]) for n in members])
    errors = [[entries[n]["error"]] for n in members]
    estimated = quantiser.asymmetric_distances(codes, vectors[:200], 0)
    assert (
        abs(estimated - np.linalg.norm(vectors[members, None] - vectors[:200], axis=2))
        - errors
        < 1e-6
    ).all()
    assert np.mean(estimated - errors <= 0.37) < 0.01


def test_dedup_query_matches_brute_force_and_fetches_few_vectors(
    spark, sample_dir, tmp_path, monkeypatch
):
    rows = read_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    labels = [row.label for row in rows]
    noise = np.random.default_rng(4).normal(
        0, 0.3 * vectors.std(), (20, vectors.shape[1])
    )
    vectors = np.vstack([vectors, vectors[:20] + noise]).astype(np.float32)
    labels = np.array(labels + labels[:20])
    ids = np.arange(len(vectors))
    unit_vectors = normalize_rows(vectors.astype(np.float64))
    embeddings = make_embeddings_df(
        list(zip(ids.tolist(), vectors.tolist(), labels.tolist(), strict=True))
    )
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))

    candidate_dfs = []
    monkeypatch.setattr(
        embedding_dedup, "broadcast_if_few", lambda df: candidate_dfs.append(df) or df
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = reference_component_ids(ids, zip(*np.nonzero(adjacency), strict=True))
    expected = Counter(
        (n, adjacency[n].sum(), components[n], components[n] == n) for n in ids
    )
    assert rows_of(duplicate_embeddings(spark, str(tmp_path))) == expected
    assert 30 <= len(rows_of(candidate_dfs[0], "node")) <= 50


def test_quantiser_keeps_all_centroids_for_unclustered_vectors():
    vectors = normalize_rows(np.random.default_rng(5).normal(size=(2000, 64)))
    assert (
        len(Quantiser.fit(vectors, lists=14, radius=0.37, probe_sigmas=5).centroids)
        == 14
    )


def test_invalid_or_incomparable_vectors_have_no_duplicates(spark, sample_dir):
    singletons = [(100 + n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2)]
    singletons += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], 2),
        (8, [1.0, 0.0, 0.0], 1),
    ]
    singletons += [(None, [1.0, 0.0], 1)]
    duplicates = [
        (3, [1.0, 0.0], 1),
        (3, [1.0, -0.0], 1),
        (2, [3e38, 1e37], 1),
        (4, [1e-44, 0.0], 1),
    ]
    expected = [
        *((n, 0, n, True) for n, _, _ in singletons),
        *((n, 3, 2, n == 2) for n, _, _ in duplicates),
    ]
    assert rows_of(
        find_duplicate_vectors(make_embeddings_df(singletons + duplicates))
    ) == Counter(expected)
    assert find_duplicate_vectors(make_embeddings_df([])).isEmpty()
    assert (
        duplicate_embeddings(spark, sample_dir).count()
        == read_table(spark, sample_dir, "embeddings").count()
    )


def compute_recall(neighbours: DataFrame, vectors: np.ndarray) -> float:
    rows_by_query = defaultdict(list)
    for row in neighbours.orderBy("rank").collect():
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, rows in rows_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, 21))
        assert [(-row.score, row.vec_id) for row in rows] == sorted(
            {(-scores[row.vec_id], row.vec_id) for row in rows}
        )
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:20])
        )
    return hits / (20 * len(rows_by_query))


def test_recall_on_sample_data(spark, sample_dir):
    rows = read_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    assert (
        compute_recall(
            embedding_neighbours(spark, sample_dir),
            np.array([row.embedding for row in rows]),
        )
        >= 0.95
    )


@pytest.mark.parametrize("shard_rows", [60, 5000])
def test_recall_with_clusters_duplicates_and_varying_norms(clustered, shard_rows):
    embeddings = vectors_to_df(clustered)
    neighbours = find_nearest_neighbours(
        embeddings.filter("vec_id % 20 = 0"), embeddings, shard_rows=shard_rows
    )
    assert compute_recall(neighbours, clustered.astype(np.float64)) >= 0.95


@pytest.mark.parametrize("shard_rows", [8192, 512])
def test_early_stopping_skips_most_pairs_on_clustered_data(spark, shard_rows):
    rng = np.random.default_rng(3)
    verified_pairs = spark.sparkContext.accumulator(0)
    vectors = normalize_rows(
        np.repeat(rng.normal(size=(200, 32)), 40, axis=0)
        + 0.1 * rng.normal(size=(8000, 32))
    )
    embeddings = materialize(
        vectors_to_df(vectors).select("vec_id", "embedding"), "embeddings"
    )
    queries = embeddings.filter("vec_id % 20 = 0")
    neighbours = find_nearest_neighbours(
        queries, embeddings, shard_rows=shard_rows, verified_pairs=verified_pairs
    )
    neighbours = materialize(neighbours, "found")
    assert (
        compute_recall(neighbours, vectors.astype(np.float32).astype(np.float64))
        >= 0.95
    )
    assert rows_of(neighbours, expr("query_id DIV 40 = vec_id DIV 40")) == {
        (True,): 8000
    }
    assert verified_pairs.value < 0.05 * 8000 * 400
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)


def test_neighbour_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id():
    valid_rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [0.0, 2.0]),
        (1, [-1.0, 0.0]),
    ]
    ignored_rows = [
        *enumerate(INVALID_VECTORS, 20),
        (None, [9.0, 9.0]),
        (40, [1.0, 1.0, 1.0]),
    ]
    embeddings = make_embeddings_df([(*row, None) for row in valid_rows + ignored_rows])
    queries = embeddings.filter("vec_id % 20 = 0")
    expected = [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
    assert rows_of(find_nearest_neighbours(queries, embeddings)) == Counter(expected)
    assert rows_of(find_nearest_neighbours(queries, embeddings, k=1)) == Counter(
        expected[:1]
    )
    assert find_nearest_neighbours(queries, make_embeddings_df([])).isEmpty()
    assert find_nearest_neighbours(make_embeddings_df([]), embeddings).isEmpty()

    duplicates = vectors_to_df(np.ones((1000, 3)))
    assert rows_of(
        find_nearest_neighbours(duplicates.filter("vec_id = 1"), duplicates, k=3),
        "vec_id",
    ) == {(0,): 1, (2,): 1, (3,): 1}
