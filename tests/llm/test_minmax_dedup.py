import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest

from crewledger.llm import minmax_dedup
from crewledger.llm.minmax_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    min_max_signatures,
)
from crewledger.llm.queries import near_duplicate_documents, read_table
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    reference_component_ids,
    words_of,
)
from tests.support import rows_of


def extract_shingles(text: str | None) -> set[str]:
    words = words_of(text)
    return {
        " ".join(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_dedup(texts: dict[int, str | None]) -> Counter:
    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    edges = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 7 * len(shingles[a] & shingles[b])
        >= 3 * (len(shingles[a]) + len(shingles[b]))
    )
    components = reference_component_ids(shingles, edges)
    return Counter(
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


def test_duplicate_clusters_match_brute_force(monkeypatch):
    monkeypatch.setattr(minmax_dedup, "BLOCK_SHINGLES", 20_000)
    rng = random.Random(1)
    words = generate_text(0, 600).split()
    texts = [
        *(apply_random_edits(generate_text(1, 300), 1, rng) for _ in range(150)),
        *(
            apply_random_edits(generate_text(2, 100), rng.randint(1, 4), rng)
            for _ in range(250)
        ),
        *(
            f"{generate_text(3, 80)} {generate_text(100 + n, rng.randint(8, 60))}"
            for n in range(200)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 500, 12)),
        *(
            generate_text(400 + n, length)
            for n in range(20)
            for length in (44, 34 - n % 2)
        ),
        *["a b", "A  b", "a b c", "a", "a a a a a", "a a a a a a a"],
    ]
    texts += rng.choices(texts, k=200)
    rng.shuffle(texts)
    assert rows_of(find_near_duplicates(make_documents_df(texts))) == brute_force_dedup(
        dict(enumerate(texts))
    )


def test_sample_table_matches_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    texts = dict(read_table(spark, input_dir).select("doc_id", "text").collect())
    assert rows_of(near_duplicate_documents(spark, input_dir)) == brute_force_dedup(
        texts
    )


def test_large_duplicate_clusters_and_shared_passages_skip_tiled_comparison(
    monkeypatch,
):
    tiled_row_counts = []
    original_compare = minmax_dedup.compare_in_tiles
    rng = random.Random(2)
    monkeypatch.setattr(
        minmax_dedup,
        "compare_in_tiles",
        lambda left, *a, **k: tiled_row_counts.append(left.count())
        or original_compare(left, *a, **k),
    )
    duplicates = [generate_text(1, 50)] * 1000
    near_duplicates = [
        apply_random_edits(generate_text(2, 200), 1, rng) for _ in range(1000)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 100)} {generate_text(100 + n, 60)}" for n in range(1000)
    ]
    assert (
        find_near_duplicates(
            make_documents_df(duplicates + near_duplicates + shared_prefix_texts)
        )
        .filter("kept")
        .count()
        == 1002
    )
    assert tiled_row_counts == [0]


def test_long_duplicate_chain_is_compared_per_bucket(monkeypatch):
    tiled_inputs = []
    original_compare = minmax_dedup.compare_in_tiles
    monkeypatch.setattr(minmax_dedup, "PAIRS_PER_TRANSFER", 0.0)
    monkeypatch.setattr(
        minmax_dedup,
        "compare_in_tiles",
        lambda *a, **k: tiled_inputs.append(a[1]) or original_compare(*a, **k),
    )
    rng = random.Random(3)
    words = generate_text(0, 6000).split()
    starts = accumulate(rng.choices([3, 8, 13, 14], weights=[8, 8, 3, 1], k=600))
    texts = [" ".join(words[start : start + 100]) for start in starts]
    rng.shuffle(texts)
    assert rows_of(find_near_duplicates(make_documents_df(texts))) == brute_force_dedup(
        dict(enumerate(texts))
    )
    assert 1 < max(rows_of(tiled_inputs[0], "pool").values()) < 30


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    shingle_sets = [np.arange(start, start + 350, dtype=np.uint64) for start in (0, 50)]
    matches = np.equal(*min_max_signatures(shingle_sets, 4000, seed=0).T)
    assert (matches[:2000].mean(), matches[2000:].mean()) == pytest.approx(
        (0.75, 0.75), abs=0.03
    )
    assert (matches[:2000] & matches[2000:]).mean() == pytest.approx(0.75**2, abs=0.03)


def test_handles_edge_case_rows_with_broadcast_disabled(
    odd_documents, no_documents, monkeypatch, configure
):
    monkeypatch.setattr("crewledger.operators.joins.MAX_BROADCAST_KEYS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    duplicate_of = {6: 5, 12: 11}
    assert rows_of(find_near_duplicates(odd_documents)) == Counter(
        (
            row.doc_id,
            len(extract_shingles(row.text)),
            duplicate_of.get(row.doc_id, row.doc_id),
            row.doc_id not in duplicate_of,
        )
        for row in EDGE_CASE_DOCUMENTS
    )
    deduped_df = drop_near_duplicates(
        odd_documents.select("lang", odd_documents.colRegex("`(?!lang$).*`"))
    )
    assert deduped_df.columns[:2] == ["lang", "doc_id"] and len(
        deduped_df.columns
    ) == len(odd_documents.columns)
    assert rows_of(deduped_df, "doc_id", "text") == Counter(
        {row[:2] for row in EDGE_CASE_DOCUMENTS if row.doc_id not in duplicate_of}
    )
    assert drop_near_duplicates(no_documents).isEmpty()


def test_repeated_doc_id_merges_components_of_both_texts(spark):
    first_text = generate_text(1, 100)
    second_text = generate_text(2, 100)
    rows = [
        (1, first_text),
        (2, first_text),
        (2, second_text),
        (3, f"{second_text} more"),
        (4, generate_text(3, 100)),
    ]
    components_df = find_near_duplicates(
        spark.createDataFrame(rows, "doc_id int, text string")
    )
    assert rows_of(components_df, "doc_id", "component_id") == Counter(
        [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4)]
    )
