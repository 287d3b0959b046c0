"""Test the similarity joins against brute-force comparison and check their cost on skewed data. Texts are synthetic."""

import random
import string
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewledger.marts.fraud.lookalikes import (
    lookalike_rings,
    similar_postal_addresses,
    similar_quiz_histories,
    similar_tickets,
)
from crewledger.operators import edits, matching, similarity
from crewledger.operators.edits import (
    candidate_pairs,
    count_similar_strings,
    edit_distances,
    link_similar_strings,
    similar_strings,
)
from crewledger.operators.similarity import (
    link_scores,
    link_sets,
    match_scores,
    match_sets,
)
from crewledger.sources.scratch import materialize
from crewledger.specs import build_spec_sql
from tests.support import (
    assert_matches_sql,
    rows_of,
    measure_rows_written,
    write_sources,
)

TEMPLATE = (
    "hello my invoice {} for the last month has still not been paid although it was approved long ago and shows {} "
    "dollars so please look into this soon and tell me when the money will arrive in my account thank you very much"
)


@pytest.fixture(params=["usual tiles", "tiny tiles"])
def any_tiles(request, monkeypatch) -> None:
    """Run with default and tiny tiles. Tiny tiles force many multi-tile pools, skew handling and split owners."""
    if request.param == "tiny tiles":
        monkeypatch.setattr(matching, "TILE_LOAD", 48)
        monkeypatch.setattr(matching, "POOL_LOAD", 16)
        monkeypatch.setattr(similarity, "POOL_LOAD", 3)
        monkeypatch.setattr(similarity, "CROWD", 60)


@given(
    *[
        st.lists(
            st.sets(st.integers(-3, 3) | st.integers(-99, 99)), min_size=1, max_size=5
        )
    ]
    * 2,
    st.integers(1, 20),
)
def test_intersection_sizes_with_rare_and_frequent_values(left, right, copies):
    right = [*right, *right[:2] * copies]
    arrays = (pa.array(map(list, side), pa.list_(pa.int64())) for side in (left, right))
    assert matching.intersection_sizes(*arrays).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


@pytest.mark.parametrize("least", [Fraction(7, 10), Fraction(1, 3)])
def test_match_sets_agrees_with_brute_force(spark, any_tiles, least):
    rng = random.Random(1)
    sets = [
        {*rng.sample(range(14), rng.randrange(13)), *[100 + n // 4][: n % 2]}
        for n in range(240)
    ]
    owner_sets = [(rng.choice([0, n // 2, n]), items) for n, items in enumerate(sets)]
    owner_sets += [
        (owner, {*sets[n], 1000 + owner}) for owner in range(-4, 0) for n in range(7)
    ]
    owner_sets += [(owner, set(range(500, 510))) for owner in (300, 301, 302, 302)] + [
        (400, {600, 601})
    ] * 2

    matches_by_owner = defaultdict(list)
    for (record, (owner, items)), (_, (other, others)) in permutations(
        enumerate(owner_sets), 2
    ):
        if (
            owner != other
            and items
            and (jaccard := Fraction(len(items & others), len(items | others))) >= least
        ):
            matches_by_owner[owner].append((-jaccard, other, record))
    expected = Counter()
    for owner, matches in matches_by_owner.items():
        (_, others, records), (neg_jaccard, closest, _) = zip(
            *matches, strict=True
        ), min(matches)
        expected[
            owner, len(set(records)), len(set(others)), float(-neg_jaccard), closest
        ] += 1

    rows = [
        (record, owner, list(items)) for record, (owner, items) in enumerate(owner_sets)
    ]
    rows += [*rows[:9], (-1, None, list(sets[1])), (-2, 5, None)]
    records = spark.createDataFrame(rows, "record int, owner int, items array<int>")
    assert rows_of(match_sets(records, least)) == expected


@pytest.mark.parametrize(
    ("tolerance", "fewest", "share"), [(3, 2, Fraction(1, 2)), (0, 1, Fraction(1, 4))]
)
def test_match_scores_agrees_with_brute_force(
    spark, any_tiles, tolerance, fewest, share
):
    rng = random.Random(2)
    scores = [*range(-5, 12), -(2**31), 2**31 - 1]
    histories = [
        [(rng.randrange(6), rng.choice(scores)) for _ in range(rng.randrange(8))]
        for _ in range(120)
    ]
    histories += histories[:10] * 3

    matches_by_owner = defaultdict(list)
    for (owner, left), (other, right) in permutations(enumerate(histories), 2):
        shared = {
            item
            for item, a in left
            for other_item, b in right
            if item == other_item and abs(a - b) <= tolerance
        }
        if len(shared) >= max(fewest, share * len(dict(left + right))):
            matches_by_owner[owner].append((-len(shared), other, shared))
    expected = Counter(
        (
            owner,
            len(matches),
            len(set().union(*(match[2] for match in matches))),
            min(matches)[1],
            -min(matches)[0],
        )
        for owner, matches in matches_by_owner.items()
    )
    rows = [
        (owner, *result)
        for owner, history in enumerate(histories)
        for result in [*history, (None, 1), (1, None)]
    ]
    scores_df = spark.createDataFrame(rows, "owner int, item int, score int")
    assert rows_of(match_scores(scores_df, tolerance, fewest, share)) == expected


def write_ticket_sources(directory, bodies: list[str]) -> str:
    tickets = [
        {"ticket_id": user, "user_id": user, "body": body}
        for user, body in enumerate(bodies)
    ]
    return write_sources(directory, support_tickets=tickets)


def test_twenty_thousand_template_copies_form_one_equivalence_class(spark, tmp_path):
    users, ngrams = 20_000, len(TEMPLATE.split()) - 2
    source_dir = write_ticket_sources(
        tmp_path, [TEMPLATE.format(user, 100) for user in range(users)]
    )
    actual, rows_written = measure_rows_written(
        lambda: rows_of(similar_tickets(spark, source_dir))
    )
    jaccard = (ngrams - 3) / (ngrams + 3)
    assert actual == Counter(
        (user, 1, users - 1, jaccard, int(user == 0)) for user in range(users)
    )
    assert rows_written < 5 * users


def test_distinct_near_duplicates_are_counted_in_tiles(spark, tmp_path):
    grid_size, ngrams = 70, len(TEMPLATE.split()) - 2
    users = grid_size * grid_size
    source_dir = write_ticket_sources(
        tmp_path, [TEMPLATE.format(*divmod(user, grid_size)) for user in range(users)]
    )
    actual, rows_written = measure_rows_written(
        lambda: rows_of(similar_tickets(spark, source_dir))
    )
    closest = [
        1,
        *[0] * (grid_size - 1),
        *(user % grid_size for user in range(grid_size, users)),
    ]
    assert actual == Counter(
        (user, 1, users - 1, (ngrams - 3) / (ngrams + 3), closest[user])
        for user in range(users)
    )
    assert rows_written < 20 * users


def test_near_duplicates_sharing_rare_values_match_without_hot_keys(
    spark, tmp_path, monkeypatch
):
    def spy_count_matches(profiles, *args):
        block_sizes.append(
            profiles.selectExpr("explode(keys)")
            .groupBy("col")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
        return matching.count_matches(profiles, *args)

    block_sizes = []
    grid_size = 142
    ngrams = len(TEMPLATE.split()) - 2
    monkeypatch.setattr(similarity, "count_matches", spy_count_matches)
    users = grid_size * grid_size
    source_dir = write_ticket_sources(
        tmp_path, [TEMPLATE.format(*divmod(user, grid_size)) for user in range(users)]
    )
    closest = [
        1,
        *[0] * (grid_size - 1),
        *(user % grid_size for user in range(grid_size, users)),
    ]
    expected = Counter(
        (user, 1, users - 1, (ngrams - 3) / (ngrams + 3), closest[user])
        for user in range(users)
    )
    assert rows_of(similar_tickets(spark, source_dir)) == expected
    assert max(block_sizes) == grid_size


def test_near_duplicates_that_match_only_through_a_shared_value(
    spark, tmp_path, monkeypatch
):
    """The common core guarantees a match for long tickets, but not short ones. Most users have several tickets."""
    monkeypatch.setattr(similarity, "CROWD", 60)
    rng = random.Random(7)
    bodies = [
        TEMPLATE.format(*rng.choices(range(30), k=2)).split()[:length]
        for length in [26, 26, 38, 41] * 150
    ]
    rng.shuffle(bodies)
    tickets = [
        {"ticket_id": n, "user_id": n % 250, "body": " ".join(words)}
        for n, words in enumerate(bodies)
    ]
    source_dir = write_sources(tmp_path, support_tickets=tickets)
    assert_matches_sql(
        similar_tickets(spark, source_dir),
        build_spec_sql("similar_tickets"),
        source_dir,
    )


def test_similar_tickets_with_data_skewed_to_one_user(spark, tmp_path):
    rng = random.Random(3)
    tickets = [
        {
            "ticket_id": n,
            "user_id": n // 2 if n % 3 else 0,
            "body": TEMPLATE.format(*rng.choices(range(40), k=2)),
        }
        for n in range(1050)
    ]
    source_dir = write_sources(tmp_path, support_tickets=tickets)
    assert_matches_sql(
        similar_tickets(spark, source_dir),
        build_spec_sql("similar_tickets"),
        source_dir,
    )


def test_quiz_matching_scales_when_all_users_take_the_same_quizzes(spark, tmp_path):
    scores = np.random.default_rng(4).integers(40, size=(20_000, 2))
    contributors = [
        {
            "user_id": user,
            "quiz_attempts": [
                {"quiz_id": quiz, "score": score} for quiz, score in enumerate(row)
            ],
        }
        for user, row in enumerate(scores.tolist())
    ]
    source_dir = write_sources(tmp_path, contributors=contributors)
    actual, rows_written = measure_rows_written(
        lambda: similar_quiz_histories(spark, source_dir)
    )
    count_near = cache(lambda *row: int((abs(scores - row) <= 3).all(axis=1).sum()) - 1)
    assert rows_of(actual, "user_id", "other_users") == Counter(
        enumerate(count_near(*row) for row in scores.tolist())
    )
    assert rows_written < 4 * len(contributors)


@cache
def edits_between(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    if a[0] == b[0]:
        return edits_between(a[1:], b[1:])
    return 1 + min(
        edits_between(a[1:], b), edits_between(a, b[1:]), edits_between(a[1:], b[1:])
    )


@pytest.mark.parametrize(
    ("max_edits", "around"), [(1, "{}"), (2, "{}"), (2, "a😀aaéé{}aa")]
)
def test_similar_strings_agrees_with_brute_force(spark, max_edits, around):
    rng = random.Random(1)
    rows = [
        (n, n % 2, around.format("".join(rng.choices("aé😀", k=rng.randint(1, 9)))))
        for n in range(400)
    ]
    df = materialize(
        spark.createDataFrame(rows, "id int, side int, text string").coalesce(1),
        "strings",
    )
    pairs = (
        (a[0], b[0], edits_between(a[2], b[2]))
        for a, b in permutations(rows, 2)
        if a[1] == b[1]
    )
    assert rows_of(similar_strings(df, ["side"], max_edits)) == Counter(
        p for p in pairs if p[2] <= max_edits
    )


@pytest.mark.parametrize("start", ["longacrelane", "averylongnameofastreet" * 10])
def test_streets_sharing_only_a_prefix_are_not_candidate_pairs(spark, start):
    rng = random.Random(5)
    streets = [
        start + "".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(1500)
    ]
    streets.append(streets[7][:-5] + streets[7][-4:] + "x")
    df = materialize(
        spark.createDataFrame(enumerate(streets), "id int, text string").coalesce(1),
        "streets",
    )
    candidates = rows_of(candidate_pairs(df, [], 2))
    assert (7, 1500) in candidates
    assert candidates.total() < len(streets)


@settings(deadline=None, database=None, max_examples=300)
@given(
    *[st.lists(st.text("a\0😀", max_size=7), min_size=1, max_size=6)] * 2,
    st.integers(0, 4),
)
def test_bounded_edit_distances_agree_with_reference(texts, other_texts, max_edits):
    actual = edit_distances(
        texts, other_texts, np.ones((len(texts), len(other_texts)), bool), max_edits
    )
    assert actual.tolist() == [
        [min(edits_between(a, b), max_edits + 1) for b in other_texts] for a in texts
    ]


@pytest.mark.parametrize(("max_edits", "keys_per_pair"), [(1, 8), (2, 8), (2, 0)])
def test_count_similar_strings_agrees_with_brute_force(
    spark, monkeypatch, max_edits, keys_per_pair
):
    """Only two `side` values are hot keys. With a pair cost of zero, no deletion keys are generated."""
    monkeypatch.setattr(matching, "TILE_LOAD", 96)
    monkeypatch.setattr(edits, "KEYS_PER_PAIR", keys_per_pair)
    rng = random.Random(6)
    texts = ["".join(rng.choices("aé😀", k=rng.randrange(10))) for _ in range(500)]
    rows = [
        (n, rng.choice([0, 0, 1, n % 20]), text, rng.randint(1, 3))
        for n, text in enumerate(texts)
    ]

    neighbors = defaultdict(list)
    for (n, side, text, _), (other, other_side, other_text, weight) in permutations(
        rows, 2
    ):
        if (
            side == other_side
            and (distance := edits_between(text, other_text)) <= max_edits
        ):
            neighbors[n].append((distance, other, weight))
    expected = Counter(
        (n, sum(match[2] for match in matches), *min(matches)[:2])
        for n, matches in neighbors.items()
    )

    rows += [(-n, 0, None, 1) for n in range(1, 40)]
    df = materialize(
        spark.createDataFrame(
            rows, "id int, side int, text string, weight int"
        ).coalesce(1),
        "texts",
    )
    assert rows_of(count_similar_strings(df, ["side"], max_edits)) == expected


def test_mutually_similar_street_spellings_are_counted_in_tiles(spark, tmp_path):
    users = 3000
    area = {"postal_code": "Z1", "postal_country": "XA"}
    accounts = [
        {"user_id": user, "street": f"12 Long Acre {chr(0x4E00 + user)} Lane", **area}
        for user in range(users)
    ]
    source_dir = write_sources(tmp_path, account_details=accounts)
    with pytest.MonkeyPatch.context() as patch:
        # Materialize the pairs so that every enumerated pair counts as a row written.
        patch.setattr(
            edits,
            "_paired",
            lambda keyed, original=edits._paired: materialize(original(keyed), "pairs"),
        )
        actual, rows_written = measure_rows_written(
            lambda: rows_of(similar_postal_addresses(spark, source_dir))
        )
    assert actual == Counter(
        (user, users - 1, 0, int(user == 0), 1) for user in range(users)
    )
    assert rows_written < 30 * users


def reference_component_ids(edges) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def assert_same_components(edges_df, expected_pairs) -> None:
    expected = reference_component_ids(expected_pairs)
    assert (
        len(set(expected.values())) > 3 and max(Counter(expected.values()).values()) > 5
    )
    assert reference_component_ids(edges_df.collect()) == expected


@given(st.sets(st.tuples(st.integers(0, 7), st.integers(0, 7))), st.integers(-8, 8))
def test_matrix_components_agree_with_edge_list_components(cells, offset):
    row_ids = np.arange(8)[::-1]
    col_ids = np.arange(8) + offset
    adjacency = np.array([[(i, j) in cells for j in range(8)] for i in range(8)])
    nodes, roots = matching.matrix_components(row_ids, col_ids, adjacency)
    assert dict(zip(nodes, roots, strict=True)) == reference_component_ids(
        (row_ids[i], col_ids[j]) for i, j in cells
    )


def test_link_sets_components_agree_with_brute_force(spark, any_tiles):
    """Overlapping ranges form chains of matches. Of the two templates, only the longer one has all its copies match."""
    rng, threshold = random.Random(8), Fraction(7, 10)
    starts = rng.choices(range(300), k=200)
    records = [
        (n if n % 10 else 0, set(range(start, start + 12)))
        for n, start in enumerate(starts)
    ]
    records += [(1000 + n, {*range(1000, 1012), 2000 + n % 35}) for n in range(70)]
    records += [
        (3000 + n, {*range(3000, 3008), 4000 + n % 50, 5000 + n % 50})
        for n in range(70)
    ]
    pairs = [
        (a, b)
        for (a, x), (b, y) in permutations(records, 2)
        if a != b and len(x & y) >= threshold * len(x | y)
    ]
    rows = [
        (record, owner, list(items)) for record, (owner, items) in enumerate(records)
    ]
    records_df = spark.createDataFrame(rows, "record int, owner int, items array<int>")
    assert_same_components(link_sets(records_df, threshold), pairs)


def test_link_scores_components_agree_with_brute_force(spark, monkeypatch):
    monkeypatch.setattr(matching, "TILE_LOAD", 48)
    scores = np.random.default_rng(9).integers(50, size=(150, 2))[np.arange(200) % 150]
    pairs = [
        (a, b)
        for a, b in permutations(range(200), 2)
        if abs(scores[a] - scores[b]).max() <= 3
    ]
    rows = [
        (owner, *result)
        for owner, history in enumerate(scores.tolist())
        for result in enumerate(history)
    ]
    scores_df = spark.createDataFrame(rows, "owner int, item int, score int")
    assert_same_components(link_scores(scores_df, 3, 2, Fraction(1, 2)), pairs)


def test_link_similar_strings_components_agree_with_brute_force(spark, monkeypatch):
    monkeypatch.setattr(matching, "TILE_LOAD", 96)
    rng = random.Random(10)
    rows = [
        (n, n % 9, "".join(rng.choices("aé😀", k=rng.randint(4, 7))), 1)
        for n in range(200)
    ]
    rows += [(n, 0, f"aé{chr(0x4E00 + n)}aa", 1) for n in range(200, 400)]
    pairs = [
        (a[0], b[0])
        for a, b in permutations(rows, 2)
        if a[1] == b[1] and edits_between(a[2], b[2]) <= 2
    ]
    df = materialize(
        spark.createDataFrame(
            rows, "id int, side int, text string, weight int"
        ).coalesce(1),
        "texts",
    )
    edges_df = materialize(link_similar_strings(df, ["side"], 2), "links")
    assert_same_components(edges_df, pairs)
    assert edges_df.count() < 5 * len(rows) < len(pairs) / 10


def test_ring_spans_ticket_quiz_and_address_matches(spark, tmp_path):
    """Users 1 and 2 match on tickets, 2 and 3 on scores, and 3-5 on address. User 6 only repeats their own ticket."""

    def make_contributor(user: int, *scores: int, **columns) -> dict:
        attempts = [
            {"quiz_id": quiz, "score": score} for quiz, score in enumerate(scores)
        ]
        return {"user_id": user, "quiz_attempts": attempts, **columns}

    bodies = [
        (1, TEMPLATE.format(1, 5)),
        (2, TEMPLATE.format(2, 5)),
        *[(6, " ".join(string.ascii_lowercase))] * 2,
    ]
    streets = {
        3: "1 Long Acre",
        4: "1 Lonk Acre",
        5: "1 LONK ACRE",
        6: "2 Long Acre",
        7: "9 Elm Row",
        8: "9 Elm Row",
    }
    area = {"postal_code": "Z1", "postal_country": "XA"}
    malicious = make_contributor(
        3, 83, 60, user_status="TERMINATED", termination_reason="MALICIOUSNESS"
    )
    source_dir = write_sources(
        tmp_path,
        support_tickets=[
            {"ticket_id": n, "user_id": user, "body": body}
            for n, (user, body) in enumerate(bodies)
        ],
        contributors=[
            make_contributor(2, 80, 60),
            malicious,
            make_contributor(6, 87, 60),
        ],
        account_details=[
            {"user_id": user, "street": street, **area}
            for user, street in streets.items()
        ],
    )
    assert sorted(lookalike_rings(spark, source_dir).collect()) == [
        (1, 1, 5, 1, True, False, False),
        (2, 1, 5, 1, True, True, False),
        (3, 1, 5, 1, False, True, True),
        (4, 1, 5, 1, False, False, True),
        (5, 1, 5, 1, False, False, True),
        (7, 7, 2, 0, False, False, True),
        (8, 7, 2, 0, False, False, True),
    ]


def test_twenty_thousand_template_copies_form_one_ring(spark, tmp_path):
    users = 20_000
    source_dir = write_ticket_sources(
        tmp_path, [TEMPLATE.format(user, user % 150) for user in range(users)]
    )
    actual, rows_written = measure_rows_written(
        lambda: rows_of(lookalike_rings(spark, source_dir), "ring_id", "ring_size")
    )
    assert actual == {(0, users): users}
    assert rows_written < 15 * users
