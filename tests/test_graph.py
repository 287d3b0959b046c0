"""Check connected components and hop counts against a breadth-first search in plain Python."""

import random
from collections import Counter, defaultdict
from collections.abc import Iterable

import pytest

from crewledger.marts.fraud.sharing import hops_to_malicious, shared_ip_rings
from crewledger.operators import graph, stars
from crewledger.specs import build_spec_sql
from tests.support import rows_of, run_sql


def build_adjacency(memberships: Iterable[tuple]) -> dict[int, set[int]]:
    groups = defaultdict(set)
    for member, group in memberships:
        if member is not None and group is not None:
            groups[group].add(member)
    adjacency = defaultdict(set)
    for members in groups.values():
        for member in members:
            adjacency[member] |= members - {member}
    return {
        member: neighbours for member, neighbours in adjacency.items() if neighbours
    }


def search(
    adjacency: dict[int, set[int]], sources: Iterable[int]
) -> dict[int, tuple[int, int]]:
    shortest_routes: dict[int, tuple[int, int]] = {}
    frontier = [(0, source, source) for source in sources]
    while frontier:
        next_frontier = []
        for hops, source, member in sorted(frontier):
            if member not in shortest_routes:
                shortest_routes[member] = (hops, source)
                next_frontier += [
                    (hops + 1, source, neighbour)
                    for neighbour in adjacency.get(member, ())
                ]
        frontier = next_frontier
    return shortest_routes


def find_connected_components(adjacency: dict[int, set[int]]) -> set[frozenset[int]]:
    components, unvisited = set(), set(adjacency)
    while unvisited:
        component = frozenset(search(adjacency, [unvisited.pop()]))
        components.add(component)
        unvisited -= component
    return components


@pytest.fixture(scope="module")
def memberships() -> list[tuple]:
    """Return (member, group) rows covering several graph shapes.

    Includes a long chain of pairs and a chain of overlapping triples (both with random IDs), a large clique,
    isolated members, duplicates and nulls.
    """
    rng = random.Random(7)
    chain = rng.sample(range(1000, 2000), 150)
    triple_chain = rng.sample(range(2000, 3000), 60)
    chain[0], triple_chain[0], triple_chain[-1] = 1, 2, 3
    rows = [
        (member, f"chain{n}")
        for n in range(len(chain) - 1)
        for member in chain[n : n + 2]
    ]
    rows += [
        (member, f"thick{n}")
        for n in range(len(triple_chain) - 2)
        for member in triple_chain[n : n + 3]
    ]
    rows += [(member, "crowd") for member in range(-100, 0)]
    return [
        *rows,
        *rows[:20],
        (7, "alone"),
        (7, "alone"),
        (8, None),
        (9, None),
        (None, "alone"),
    ]


@pytest.mark.parametrize("shorten_first", [False, True])
def test_connected_members_matches_bfs_components(spark, memberships, shorten_first):
    df = spark.createDataFrame(memberships, "who bigint, place string")
    labelled_df = graph.connected_members(
        df, "who", "place", shorten_first=shorten_first
    )
    actual = defaultdict(list)
    for member, component in labelled_df.collect():
        actual[component].append(member)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, find_connected_components(build_adjacency(memberships)))
    )
    assert all(component == min(members) for component, members in actual.items())


def test_star_edges_preserve_components_across_batches(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(stars, "LINKS_AT_ONCE", 20)
    rng = random.Random(8)
    edges = [(rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(200)]
    star_edges = stars.to_star_edges(
        spark.createDataFrame([*edges, (None, 1)], "a int, b int").coalesce(2)
    ).collect()

    def get_components(pairs: list[tuple]) -> set[frozenset[int]]:
        return find_connected_components(
            build_adjacency(
                (node, edge_id) for edge_id, pair in enumerate(pairs) for node in pair
            )
        )

    assert get_components(star_edges) == get_components(edges)


def test_nearest_sources_needs_fewer_iterations_than_hops_on_long_chain(
    spark, memberships, monkeypatch
):
    labels, materialize = [], graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df, label: labels.append(label) or materialize(df, label),
    )
    sources = [1, 2, 3, 7, 99]
    actual_df = graph.nearest_sources(
        spark.createDataFrame(memberships, "who bigint, place string"),
        "who",
        "place",
        spark.createDataFrame([(source,) for source in sources], "who bigint"),
    )
    expected = search(build_adjacency(memberships), sources)
    assert rows_of(actual_df) == Counter(
        (member, *route) for member, route in expected.items()
    )
    assert labels.count("routes") < max(hops for hops, _ in expected.values()) / 4


def test_nearest_sources_materializes_only_the_frontier_per_hop(spark, monkeypatch):
    written = defaultdict(list)
    materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df, label: written[label].append(df) or materialize(df, label),
    )
    chain_df = spark.createDataFrame(
        [(n + offset, n) for n in range(4) for offset in (0, 1)],
        "who bigint, place bigint",
    )
    assert (
        graph.nearest_sources(
            chain_df, "who", "place", spark.range(1).toDF("who")
        ).count()
        == 5
    )
    assert [routes_df.count() for routes_df in written["routes"]] == [1, 1, 1, 1, 1, 0]


def _load_graph(source_dir: str) -> tuple[dict[int, set[int]], set[int]]:
    _, user_ips = run_sql(
        f"SELECT user_id, ip_address FROM ({build_spec_sql('unlisted_activity')})",
        source_dir,
    )
    _, malicious = run_sql(build_spec_sql("malicious_accounts"), source_dir)
    return build_adjacency(user_ips), {user for (user,) in malicious}


def test_shared_ip_rings(spark, source_dir):
    adjacency, malicious = _load_graph(source_dir)
    rings = find_connected_components(adjacency)
    expected = [
        (user, min(ring), len(ring), len(ring & malicious))
        for ring in rings
        for user in ring
    ]
    assert rows_of(shared_ip_rings(spark, source_dir)) == Counter(expected)


def test_hops_to_malicious(spark, source_dir):
    expected = search(*_load_graph(source_dir))
    assert rows_of(hops_to_malicious(spark, source_dir)) == Counter(
        (user, *route) for user, route in expected.items()
    )


def test_rings_and_hops_are_empty_for_empty_log(spark, empty_dir):
    assert shared_ip_rings(spark, empty_dir).isEmpty()
    assert hops_to_malicious(spark, empty_dir).isEmpty()
