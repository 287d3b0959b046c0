"""Graph algorithms on membership tables, where two members are adjacent if they share a group.

Pairwise edges are never materialized, because a group of n members has O(n^2) of them. Each iteration joins or
aggregates the memberships and is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from crewledger.functions import ColumnOrName, as_column
from crewledger.operators.joins import skew_join
from crewledger.operators.stars import to_star_edges
from crewledger.operators.union import union_by_name
from crewledger.sources.scratch import materialize

# Most searches converge within this many iterations. The rest are traversing long chains and switch to shortcut edges.
STEPS_BEFORE_SHORTCUTS = 8
# Nodes up to this degree are treated as part of a chain and can be contracted.
MAX_CONTRACTION_DEGREE = 8


def connected_components(links: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in a two-column edge list with its minimum reachable node as ``component``.

    Each iteration merges every node into its lowest-ranked neighbour. Ranking by id collapses a dense group in one
    pass. Random ranking shrinks any graph, even a chain, by a constant factor (Bögeholz, Brand and Todor, 2020).
    The two rankings alternate, so the iteration count is at worst logarithmic in the size of the graph.
    """
    edges = _deduplicate_edges(links.toDF("node", "other"))
    mappings: list[DataFrame] = []
    for iteration in count():
        rank = partial(_random_rank, seed=iteration) if iteration % 2 else as_column
        min_node = when(rank("node") < rank("other"), col("node")).otherwise(
            col("other")
        )
        mapping = (
            _symmetrize_edges(edges)
            .groupBy("node")
            .agg(min_by(min_node, rank(min_node)).alias("component"))
        )
        mappings.append(mapping := materialize(mapping, "merge"))
        edges = _deduplicate_edges(
            _relabel_and_reverse(_relabel_and_reverse(edges, mapping), mapping)
        )
        if edges.isEmpty():
            break

    first_mapping, *later_mappings = mappings
    if not later_mappings:
        return first_mapping
    # A component's minimum node survives the first iteration, so only the few nodes in the second need to be searched.
    labels = reduce(_update_component_labels, later_mappings)
    min_labels = labels.groupBy("component").agg(F.min("node"))
    return _update_component_labels(
        first_mapping, _update_component_labels(labels, min_labels)
    )


def connected_members(
    memberships: DataFrame,
    member_col: str,
    group_col: str,
    *,
    shorten_first: bool = False,
) -> DataFrame:
    """Label each non-isolated member with the minimum member of its connected component as ``component``.

    For integer members, ``shorten_first`` contracts the edges within each task first, reducing the iteration count.
    """
    edges = _filter_shared_groups(memberships, member_col, group_col).select(
        member_col, "_hub"
    )
    return connected_components(
        to_star_edges(edges) if shorten_first else edges
    ).withColumnRenamed("node", member_col)


def nearest_sources(
    memberships: DataFrame, member_col: str, group_col: str, sources: DataFrame
) -> DataFrame:
    """Return the nearest ``source`` (smallest on ties) and the ``hops`` to it for each source and reachable member.

    The graph is bipartite in members and groups, so one hop is two edges. Paths are relaxed until convergence.
    """
    null_member, null_group = (
        lit(None).cast(memberships.schema[c].dataType).alias(c)
        for c in (member_col, group_col)
    )
    member_node = struct(member_col, null_group)
    group_node = struct(null_member, group_col)
    membership_edges = _filter_shared_groups(memberships, member_col, group_col).select(
        member_node.alias("node"),
        group_node.alias("other"),
        lit(1).cast("bigint").alias("length"),
    )
    edges = materialize(_symmetrize_edges(membership_edges), "edges")
    initial_paths = sources.select(member_node, lit(0).cast("bigint"), member_col).toDF(
        "node", "distance", "source"
    )
    layers = _compute_bfs_layers(materialize(initial_paths.distinct(), "routes"), edges)
    if not layers[-1].isEmpty():
        # BFS advanced one hop per iteration, so distances in the earlier layers are final and their nodes can be pruned.
        remaining_edges = materialize(
            _remove_nodes(edges, union_by_name(layers[:-1])), "edges"
        )
        layers[-1] = _compute_shortest_paths(
            layers[-1], _iter_edges_with_shortcuts(remaining_edges)
        )
    paths = union_by_name(layers).filter(col("node")[member_col].isNotNull())
    return paths.select(
        col("node")[member_col].alias(member_col),
        (col("distance") / 2).cast("int").alias("hops"),
        "source",
    )


def _filter_shared_groups(
    memberships: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Return the distinct memberships of multi-member groups, with each group's minimum member as ``_hub``."""
    deduped = (
        memberships.select(member_col, group_col)
        .filter(col(member_col).isNotNull() & col(group_col).isNotNull())
        .distinct()
    )
    group_stats = deduped.groupBy(group_col).agg(
        F.min(member_col).alias("_hub"), F.count("*").alias("_size")
    )
    return skew_join(deduped, group_stats.filter(col("_size") > 1), group_col, "inner")


def _random_rank(node: ColumnOrName, seed: int) -> Column:
    """Return a pseudorandom node rank that varies by seed and is deterministic across task retries."""
    return xxhash64(lit(seed), node)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = array(
        struct("node", "other"),
        struct(col("other").alias("node"), col("node").alias("other")),
    )
    return edges.select(inline(directions), *edges.drop("node", "other").columns)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and materialize the result."""
    normalized = edges.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    return materialize(normalized.filter("node != other").distinct(), "edges")


def _relabel_and_reverse(edges: DataFrame, merge: DataFrame) -> DataFrame:
    return skew_join(edges, merge, "node", "inner").select(
        col("other").alias("node"), col("component").alias("other")
    )


def _update_component_labels(labels: DataFrame, merge: DataFrame) -> DataFrame:
    joined = skew_join(labels, merge.toDF("component", "further"), "component")
    return joined.select("node", coalesce("further", "component").alias("component"))


def _compute_bfs_layers(initial_paths: DataFrame, edges: DataFrame) -> list[DataFrame]:
    """Run a depth-limited BFS and return the members at each hop. The last layer is empty if the search finished."""
    layers = [initial_paths]
    while len(layers) <= STEPS_BEFORE_SHORTCUTS and not layers[-1].isEmpty():
        reached = _select_shortest_paths(
            _extend_paths(
                _select_shortest_paths(_extend_paths(layers[-1], edges)), edges
            )
        )
        # Edges are undirected, so a hop can only revisit nodes from the last two layers.
        layers.append(
            materialize(
                reached.join(union_by_name(layers[-2:]), "node", "left_anti"), "routes"
            )
        )
    return layers


def _compute_shortest_paths(
    frontier: DataFrame, edges_per_iteration: Iterator[DataFrame]
) -> DataFrame:
    """Compute shortest paths over weighted edges. Each iteration extends and materializes only the improved paths."""
    frontiers = [frontier]
    while not frontiers[-1].isEmpty():
        edges = next(edges_per_iteration)
        intermediate = _select_shortest_paths(_extend_paths(frontiers[-1], edges))
        known_paths = union_by_name(frontiers).withColumn("is_new", lit(False))
        candidate_paths = (
            _extend_paths(intermediate, edges)
            .unionByName(intermediate)
            .withColumn("is_new", lit(True))
        )
        shortest_paths = _select_shortest_paths(
            known_paths.unionByName(candidate_paths), "is_new"
        )
        frontiers.append(
            materialize(shortest_paths.filter("is_new").drop("is_new"), "routes")
        )
    return _select_shortest_paths(union_by_name(frontiers))


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    # Spark infers this filter for one of an iteration's two joins. Applying it to both lets them reuse the edge shuffle.
    return skew_join(
        edges.filter(col("other").isNotNull()), paths, "node", "inner"
    ).select(
        col("other").alias("node"),
        (col("distance") + col("length")).alias("distance"),
        "source",
    )


def _select_shortest_paths(paths: DataFrame, *tiebreakers: str) -> DataFrame:
    shortest = F.min(struct("distance", "source", *tiebreakers))
    return paths.groupBy("node").agg(shortest.alias("best")).select("node", "best.*")


def _remove_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in ("node", "other"):
        edges = edges.join(
            nodes.select(col("node").alias(endpoint)), endpoint, "left_anti"
        )
    return edges


def _iter_edges_with_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    core_edges = edges
    for seed in count():
        if not core_edges.isEmpty():
            core_edges = materialize(
                _contract_low_degree_nodes(core_edges, seed), "core"
            )
            edges = edges.unionByName(core_edges.filter("is_bypass").drop("is_bypass"))
        yield edges


def _contract_low_degree_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Contract an independent set of low-degree nodes, adding shortcuts between their neighbours to preserve distances.

    Each call removes a constant fraction of a chain's nodes, so shortcuts (``is_bypass``) grow exponentially in length.
    """
    edges = edges.select("node", "other", "length")
    low_degree_nodes = (
        edges.groupBy("node")
        .count()
        .filter(col("count") <= MAX_CONTRACTION_DEGREE)
        .select("node")
    )
    neighbour_ranks = low_degree_nodes.select(
        col("node").alias("other"), _random_rank("node", seed).alias("rival_rank")
    )
    contracted_nodes = materialize(
        skew_join(
            skew_join(edges, low_degree_nodes, "node", "left_semi"),
            neighbour_ranks,
            "other",
        )
        .groupBy("node")
        .agg(
            F.min("rival_rank").alias("rival_rank"),
            collect_list(struct("other", "length")).alias("around"),
        )
        .filter(
            col("rival_rank").isNull()
            | (_random_rank("node", seed) < col("rival_rank"))
        ),
        "thin_nodes",
    )
    shortcuts = (
        contracted_nodes.select(explode("around").alias("a"), "around")
        .select("a", explode("around").alias("b"))
        .filter("a.other != b.other")
        .selectExpr(
            "a.other AS node",
            "b.other AS other",
            "a.length + b.length AS length",
            "true AS is_bypass",
        )
    )
    return (
        union_by_name([_remove_nodes(edges, contracted_nodes), shortcuts])
        .groupBy("node", "other")
        .agg(F.min("length").alias("length"), bool_or("is_bypass").alias("is_bypass"))
    )
