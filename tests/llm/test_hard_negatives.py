import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from crewledger.llm import hard_negatives
from crewledger.llm.hard_negatives import SearchLayout, mine_hard_negatives
from crewledger.llm.queries import read_table
from tests.llm.corpora import CLASHING_COLUMNS, EMBEDDINGS_SCHEMA

SMALL_CELLS = SearchLayout(cell_rows=60, cluster_anchors=4)


def brute_force_hard_negatives(
    rows: list[tuple], anchor_stride: int, positives: int = 5, negatives: int = 10
) -> list[tuple]:
    valid = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            valid[vec_id] = min(valid.get(vec_id, (label, vector)), (label, vector))
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, (_, vector) in valid.items()
    }
    triplets = []
    for anchor in (vec_id for vec_id in valid if vec_id % anchor_stride == 0):
        scores = {
            other: sum(map(int.__mul__, quantized[anchor], quantized[other]))
            for other in valid
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        positive_ids = [
            other for other in ranked if valid[other][0] == valid[anchor][0]
        ]
        negative_ids = [
            other for other in ranked if valid[other][0] != valid[anchor][0]
        ]
        for positive in positive_ids[:positives]:
            in_band = [
                other
                for other in negative_ids
                if 30 * scores[positive] <= 100 * scores[other] <= 90 * scores[positive]
            ]
            for rank, other in enumerate(in_band[:negatives], 1):
                triplets.append(
                    (anchor, positive, rank, other, scores[positive], scores[other])
                )
    return sorted(triplets)


def assert_matches_brute_force(
    embeddings, anchor_stride: int, **options
) -> list[tuple]:
    expected = brute_force_hard_negatives(
        embeddings.select("vec_id", "embedding", "label").collect(), anchor_stride
    )
    triplets_df = mine_hard_negatives(
        embeddings, col("vec_id") % anchor_stride == 0, **options
    )
    assert sorted(map(tuple, triplets_df.collect())) == expected
    return expected


def make_embeddings_df(spark, vectors, labels):
    rows = [
        (vec_id, list(map(float, vector)), int(labels[vec_id]))
        for vec_id, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).coalesce(3)


def test_score_band_is_inclusive_and_ties_break_by_lowest_id(spark):
    scores_and_labels = [
        (1, 0),
        (100, 0),
        (91, 1),
        (90, 1),
        (90, 2),
        (30, 1),
        (29, 1),
        (-5, 0),
        (-3, 1),
    ]
    embeddings = make_embeddings_df(
        spark,
        [[score] for score, _ in scores_and_labels],
        [label for _, label in scores_and_labels],
    )
    triplets_df = mine_hard_negatives(embeddings, col("vec_id") == 0, scale=1)
    assert triplets_df.dtypes[2] == ("rank", "int")
    assert sorted(triplets_df.collect()) == [
        (0, 1, 1, 3, 100, 90),
        (0, 1, 2, 4, 100, 90),
        (0, 1, 3, 5, 100, 30),
    ]
    narrow_band_df = mine_hard_negatives(
        embeddings, col("vec_id") == 0, 1, 1, (Fraction(0), Fraction(1, 2)), scale=1
    )
    assert narrow_band_df.collect() == [(0, 1, 1, 5, 100, 30)]


@pytest.mark.parametrize("layout", [SearchLayout(), SMALL_CELLS])
def test_sample_table_matches_brute_force(spark, sample_dir, layout):
    assert assert_matches_brute_force(
        read_table(spark, sample_dir, "embeddings"), 20, layout=layout
    )


def test_handles_skew_ties_and_varying_norms_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_VALUES", 1)
    monkeypatch.setattr(hard_negatives, "PARTY", 40)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (600, 4)) / 256 * rng.choice([1, 1, 2, 50], (600, 1))
    vectors[::3] = vectors[0]
    assert assert_matches_brute_force(
        make_embeddings_df(spark, vectors, rng.integers(0, 4, 600)),
        2,
        layout=SMALL_CELLS,
    )


def test_prunes_most_pairs_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    topics = np.repeat(np.eye(20), 2, axis=0)
    centroids = np.hstack([topics, 0.6 * topics * np.tile([[1], [-1]], (20, 1))])
    labels = rng.integers(0, 40, 6000)
    embeddings = make_embeddings_df(
        spark, centroids[labels] + rng.normal(0, 0.02, (6000, 40)), labels
    )
    scored_pairs = spark.sparkContext.accumulator(0)
    assert (
        len(
            assert_matches_brute_force(
                embeddings, 50, layout=SearchLayout(200, 3), scored_pairs=scored_pairs
            )
        )
        == 120 * 50
    )
    assert scored_pairs.value < 0.1 * 2 * 120 * 6000


def test_scored_pairs_do_not_grow_with_duplicate_group_size(spark):
    base_vectors = [[1.0, 0.0], [0.8, 0.3], [0.5, 0.5], [0.5, 0.5]]
    embeddings = make_embeddings_df(spark, base_vectors * 1000, [0, 1, 2, 0] * 1000)
    scored_pairs = spark.sparkContext.accumulator(0)
    assert assert_matches_brute_force(embeddings, 33, scored_pairs=scored_pairs)
    num_searches = 2
    num_anchors = len(range(0, 4000, 33))
    max_duplicates = 10
    assert scored_pairs.value <= num_searches * num_anchors * max_duplicates * len(
        base_vectors
    )


def test_anchor_does_not_count_towards_duplicate_limit(spark):
    embeddings = make_embeddings_df(spark, [[1.0]] * 9 + [[0.5]] * 9, [0] * 9 + [1] * 9)
    triplets_df = mine_hard_negatives(
        embeddings, col("vec_id") == 0, positives=2, negatives=1
    )
    assert sorted(triplets_df.select("positive_id", "negative_id").collect()) == [
        (1, 9),
        (2, 9),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [0.5, 0.5], 0),
        (0, [0.5, 0.5], 0),
        (1, [0.5, 0.4, 0.3], 0),
        (1, [9.0], 1),
        (2, [0.0, 0.0], 1),
        (3, [], 1),
        (4, None, 0),
        (5, [0.3, None], 1),
        (6, [math.nan], 1),
        (7, [math.inf], 1),
        (8, [0.3, 0.3], None),
        (None, [0.3, 0.3], 1),
        (9, [0.3, 0.3], 1),
        (-(2**63), [0.4], 2),
        (2**63 - 1, [0.4], 2),
        (10, [-0.5, -0.5], 0),
        (12, [8e6, 1.0], 3),
        (13, [7e6, 1 / 256], 3),
        (14, [5e6, 3 / 256], 4),
    ]
    embeddings = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).coalesce(2)
    embeddings = embeddings.withColumns(
        dict.fromkeys((*CLASHING_COLUMNS, "cell", "is_anchor"), lit("extra"))
    )
    assert {
        row[0]
        for row in assert_matches_brute_force(embeddings, 2, layout=SearchLayout(3, 2))
    } >= {0, 2, 12}


def test_returns_no_rows_for_empty_input_or_no_anchors(spark):
    assert not assert_matches_brute_force(
        spark.createDataFrame([], EMBEDDINGS_SCHEMA), 1
    )
    assert not assert_matches_brute_force(
        spark.createDataFrame([(1, [1.0], 0), (3, [-1.0], 0)], EMBEDDINGS_SCHEMA),
        2,
        layout=SearchLayout(1),
    )


def test_raises_when_scores_overflow_int64(spark):
    with pytest.raises(Exception, match="64 bits"):
        mine_hard_negatives(make_embeddings_df(spark, [[1e30]], [0]), lit(True))
