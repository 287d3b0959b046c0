"""Similarity joins that compute each owner's match count and best match without materializing the pairs.

Owners that compare identically are deduplicated into a weighted *profile*. Matching profiles must share at least one
blocking key. Profiles with the same key are grouped into a *pool*, which is compared in bounded-size tiles that emit
only aggregates. A pair that appears in several pools is counted only in the first, so the totals are additive.

For clustering, a tile instead emits one edge per profile, to the minimum profile in its local connected component.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from crewledger.functions import ColumnOrName
from crewledger.operators.joins import skew_join
from crewledger.operators.stars import local_components
from crewledger.operators.tiles import compare_in_tiles
from crewledger.operators.union import union_by_name
from crewledger.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A profile's load is the number of rows it adds to the comparison matrices.
TILE_LOAD = 2048
# Keys with few profiles are packed into pools of about this load to amortize the fixed cost per tile.
POOL_LOAD = 256
# Values present in more than this fraction of a tile's rows are counted by dense matrix multiplication.
DENSITY_THRESHOLD = 1 / 16
SIGN_BIT = -(2**63)
POOL_COLUMNS = ("left_pools", "right_pools")
TILE_RESULT_SCHEMA = (
    "id long, others long, score double, closest long, partner long, element long"
)


class Comparison(NamedTuple):
    """The result of comparing a batch of left and right profiles.

    Attributes:
        scores: similarity matrix, with 0 for non-matching pairs.
        is_counted: boolean matrix of the pairs included in the match count.
        has_share: whether each left element contributes to a match.
    """

    scores: np.ndarray
    is_counted: np.ndarray
    has_share: np.ndarray


# Takes the elements of the left and right profiles and a boolean matrix of candidate pairs.
Compare = Callable[[pa.ListArray, pa.ListArray, np.ndarray], Comparison]
# The (profiles, members, compare) arguments of ``count_matches`` and ``link_matches``.
Search = tuple[DataFrame, DataFrame, Compare]
# Takes a tile's left and right profiles and their comparison result.
Summarise = Callable[[pa.Table, pa.Table, Comparison], pa.Table]


@dataclass(frozen=True)
class Matches:
    """The result of ``count_matches``, limited to owners with at least one match.

    Attributes:
        totals: one row per ``owner`` with the match count (``others``), the best ``score``, and the smallest owner
            with that score (``closest``).
        evidence: one row per ``owner`` and ``element`` of theirs that contributes to a match.
    """

    totals: DataFrame
    evidence: DataFrame

    def __add__(self, other: "Matches") -> "Matches":
        """Combine the results of two searches. Each pair of owners must be counted by at most one of them."""
        totals = self.totals.union(other.totals)
        evidence = self.evidence.union(other.evidence)
        return Matches(
            _aggregate_results(totals, ["owner"], F.sum("others")), evidence.distinct()
        )


def set_digest(*columns: ColumnOrName) -> Column:
    """Aggregate a group of distinct rows into an order-independent 128-bit hash."""
    return struct(
        *(
            bit_xor(xxhash64(lit(seed), *columns)).alias(f"half_{seed}")
            for seed in (1, 2)
        )
    )


def deduplicate_profiles(owners: DataFrame) -> DataFrame:
    """Assign each ``owner`` a profile ``id`` (the profile's minimum owner) and ``weight`` (its owner count).

    Owners with the same ``digest`` share a profile, except for the smallest, which gets its own. This ensures that
    all owners in a profile have the same closest match, even when that match is one of their duplicates.
    """
    min_owners = owners.groupBy("digest").agg(F.min("owner").alias("first"))
    flagged = skew_join(owners, min_owners, "digest", "inner").withColumn(
        "is_first", col("owner") == col("first")
    )
    profiles = flagged.groupBy("first", "is_first").agg(
        F.min("owner").alias("id"), count("*").alias("weight")
    )
    members = skew_join(flagged, profiles, ["first", "is_first"], "inner")
    return materialize(members.drop("digest", "first", "is_first"), "profile_members")


def count_matches(profiles: DataFrame, members: DataFrame, compare: Compare) -> Matches:
    """Compare profiles that share a blocking key and join the totals to the ``members`` from ``deduplicate_profiles``.

    Each row of ``profiles`` has an ``id``, ``weight``, ``load``, ``keys`` and ``elements``, each with its own ``id``.
    An oversized profile may be split across rows with ``is_part`` set, provided that a match on any part implies a
    match on the profile. Only pairs involving a split profile are emitted individually, so they can be deduplicated.
    The additional ``part_keys`` produce a candidate pair only if at least one of the two rows is a part.
    """
    results = _summarise_tiles(
        profiles, compare, _build_tile_results, TILE_RESULT_SCHEMA
    )
    match_count = when(col("partner").isNull(), F.sum("others")).otherwise(
        F.max("others")
    )
    results = materialize(
        _aggregate_results(results, ["id", "partner", "element"], match_count),
        "findings",
    )
    totals = _aggregate_results(
        results.filter(col("element").isNull()), ["id"], F.sum("others")
    )
    evidence = results.select("id", "element").dropna()
    owners = members.select("owner", "id")
    return Matches(
        *(skew_join(owners, df, "id", "inner").drop("id") for df in (totals, evidence))
    )


def link_matches(
    profiles: DataFrame, members: DataFrame, compare: Compare
) -> DataFrame:
    """Return (``node``, ``other``) edges with the same connected components as the pairs ``count_matches`` counts.

    An edge is not necessarily a direct match. There is at most one per owner, plus one per profile and tile.
    """
    star_edges = materialize(
        _summarise_tiles(
            profiles, compare, _build_star_edges, "id long, other long"
        ).distinct(),
        "stars",
    )
    matched_members = skew_join(
        members.select("owner", "id"),
        star_edges.select("id").distinct(),
        "id",
        "left_semi",
    )
    return (
        star_edges.union(matched_members.select("owner", "id"))
        .toDF("node", "other")
        .filter("node != other")
    )


def _summarise_tiles(
    profiles: DataFrame, compare: Compare, summarise: Summarise, schema: str
) -> DataFrame:
    profiles = materialize(
        profiles.withColumn("row", xxhash64("id", col("elements")[0].id)), "profiles"
    )
    pooled = profiles.drop("keys", "part_keys").join(
        materialize(_assign_pools(profiles), "pools"), ["id", "row"]
    )

    def explode_pools(pools_col: str) -> DataFrame:
        earlier_pools = F.filter(pools_col, lambda pool: pool < col("pool"))
        return (
            pooled.withColumn("pool", explode(pools_col))
            .withColumn("earlier", earlier_pools)
            .drop(*POOL_COLUMNS)
        )

    tile_fn = partial(_compare_tile, compare=compare, summarise=summarise)
    load = col("load")
    return compare_in_tiles(
        *map(explode_pools, POOL_COLUMNS),
        ["pool"],
        tile_fn,
        schema,
        row_id="row",
        block_size=TILE_LOAD,
        row_size=load,
    )


def _aggregate_results(
    results: DataFrame, keys: list[str], others: Column
) -> DataFrame:
    best_match = F.min(struct((-col("score")).alias("distance"), "closest"))
    aggregated = results.groupBy(*keys).agg(
        others.alias("others"), best_match.alias("best")
    )
    return aggregated.select(
        *keys, "others", (-col("best.distance")).alias("score"), "best.closest"
    )


def _assign_pools(profiles: DataFrame) -> DataFrame:
    """Assign left and right pools (``POOL_COLUMNS``) to each row that shares a blocking key with another profile.

    Keys are bucketed by their minimum row hash (MinHash), so keys with nearly the same rows usually share a pool.
    """
    profile_keys = union_by_name(
        profiles.select(
            "id",
            "row",
            "load",
            "is_part",
            explode(keys_col).alias("key"),
            lit(parts_only).alias("for_parts"),
        )
        for keys_col, parts_only in (("keys", False), ("part_keys", True))
    )
    is_part = col("is_part")
    for_parts = col("for_parts")
    min_hash = col("name")
    is_shared = ((F.min("id") != F.max("id")) & bool_or(is_part | ~for_parts)).alias(
        "is_shared"
    )
    shared_keys = profile_keys.groupBy("key", "for_parts").agg(
        F.min("row").alias("name"), F.sum("load").alias("load"), is_shared
    )
    shared_keys = materialize(shared_keys.filter("is_shared"), "shared_keys")

    is_small = col("load") <= POOL_LOAD // 2
    small_loads = (
        shared_keys.filter(is_small).groupBy("name").agg(F.max("load").alias("load"))
    )
    num_packed_pools = small_loads.agg(ceil(F.sum("load") / POOL_LOAD)).scalar()
    pool_id = when(is_small, pmod(min_hash, num_packed_pools)).otherwise(
        min_hash.bitwiseOR(SIGN_BIT)
    )
    assigned = skew_join(
        profile_keys,
        shared_keys.select("key", "for_parts", pool_id.alias("pool")),
        ["key", "for_parts"],
        "inner",
    )

    # Part keys produce two pools: one compares all rows against parts, the other compares parts against unsplit profiles.
    parts_pool, unsplit_pool = (xxhash64("pool", lit(salt)) for salt in (1, 2))
    left_pools = array(
        when(for_parts, parts_pool).otherwise(col("pool")),
        when(for_parts & is_part, unsplit_pool),
    )
    right_pool = (
        when(~for_parts, col("pool")).when(is_part, parts_pool).otherwise(unsplit_pool)
    )
    pool_aggs = array_compact(flatten(collect_set(left_pools))), collect_set(right_pool)
    return assigned.groupBy("id", "row").agg(
        *(agg.alias(name) for agg, name in zip(pool_aggs, POOL_COLUMNS, strict=True))
    )


def _compare_tile(
    left: pa.Table, right: pa.Table, compare: Compare, summarise: Summarise
) -> pa.Table | None:
    """Compare pairs of distinct owners, skipping pairs already covered by an earlier pool."""
    right = right.sort_by("id")
    is_distinct = (left["id"].to_numpy()[:, None] != right["id"].to_numpy()) | (
        right["weight"].to_numpy() > 1
    )
    is_candidate = is_distinct & (
        intersection_sizes(
            left["earlier"].combine_chunks(), right["earlier"].combine_chunks()
        )
        == 0
    )
    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    if not row_mask.any():
        return None
    left = left.filter(row_mask)
    right = right.filter(col_mask)
    is_candidate = is_candidate[row_mask][:, col_mask]
    left_elements = left["elements"].combine_chunks()
    right_elements = right["elements"].combine_chunks()
    return summarise(left, right, compare(left_elements, right_elements, is_candidate))


def _build_tile_results(
    left: pa.Table, right: pa.Table, comparison: Comparison
) -> pa.Table:
    """Build ``TILE_RESULT_SCHEMA`` rows: totals per left profile, plus one per split-profile pair and matched element."""
    left_ids = left["id"].to_numpy()
    right_ids = right["id"].to_numpy()
    weights = right["weight"].to_numpy()
    elements, (scores, is_counted, is_evidence) = (
        left["elements"].combine_chunks(),
        comparison,
    )

    is_split_pair = left["is_part"].to_numpy()[:, None] | right["is_part"].to_numpy()
    is_summed = is_counted & ~is_split_pair
    match_counts = is_summed @ weights - (
        is_summed & (left_ids[:, None] == right_ids)
    ).sum(axis=1)
    best_scores = scores.max(axis=1)
    closest_ids = right_ids[scores.argmax(axis=1)]
    totals = pa.table(
        {
            "id": left_ids,
            "others": match_counts,
            "score": best_scores.astype(np.float64),
            "closest": closest_ids,
        }
    )

    rows, columns = np.nonzero(is_counted & is_split_pair)
    pairs = (
        totals.take(rows)
        .append_column("partner", [right_ids[columns]])
        .drop_columns("others")
    )
    pairs = pairs.append_column(
        "others", [weights[columns] - (left_ids[rows] == right_ids[columns])]
    )
    evidence = pa.table(
        {
            "id": left_ids[list_parent_indices(elements)],
            "element": elements.flatten().field("id"),
        }
    )
    return pa.concat_tables(
        [totals.filter(best_scores > 0), pairs, evidence.filter(is_evidence)],
        promote_options="default",
    )


def _build_star_edges(
    left: pa.Table, right: pa.Table, comparison: Comparison
) -> pa.Table:
    components = matrix_components(
        left["id"].to_numpy(), right["id"].to_numpy(), comparison.scores > 0
    )
    return pa.table(list(components), ["id", "other"])


def matrix_components(
    left_ids: np.ndarray, right_ids: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids that have an edge in the adjacency matrix, and the minimum id in each one's component.

    Rows with the same first neighbour are merged up front, so a dense matrix reduces to about one edge per id.
    """
    rows = np.flatnonzero(adjacency.any(axis=1))
    first_neighbours = adjacency.argmax(axis=1)[rows]
    order = np.argsort(first_neighbours)
    hubs, group_starts = np.unique(first_neighbours[order], return_index=True)
    groups, columns = np.nonzero(
        np.logical_or.reduceat(adjacency[rows[order]], group_starts)
    )
    return local_components(
        np.append(left_ids[rows], right_ids[columns]),
        right_ids[np.append(first_neighbours, hubs[groups])],
    )


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return lists.value_parent_indices().to_numpy()


def find_indices_in_ranges(
    sorted_values: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of interval indices and value indices for the ``sorted_values`` in each closed interval."""
    starts = sorted_values.searchsorted(lows)
    counts = sorted_values.searchsorted(highs, side="right") - starts
    interval_indices = np.repeat(np.arange(len(lows)), counts)
    return interval_indices, (starts + counts - counts.cumsum())[
        interval_indices
    ] + np.arange(len(interval_indices))


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size for every pair of left and right lists. Each list must hold distinct numbers."""
    left_values = left.flatten().to_numpy()
    left_rows = list_parent_indices(left)
    order = np.argsort(right.flatten().to_numpy())
    right_values = right.flatten().to_numpy()[order]
    right_rows = list_parent_indices(right)[order]
    unique_values, counts = np.unique(right_values, return_counts=True)
    dense_values = np.intersect1d(
        unique_values[
            counts > max(DENSITY_THRESHOLD * len(right), 1 / DENSITY_THRESHOLD)
        ],
        left_values,
    )

    def encode_multi_hot(
        lists: int, row_indices: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((lists, len(dense_values)), np.float32)
        is_dense = np.isin(values, dense_values)
        matrix[row_indices[is_dense], dense_values.searchsorted(values[is_dense])] = 1
        return matrix

    dense_counts = (
        encode_multi_hot(len(left), left_rows, left_values)
        @ encode_multi_hot(len(right), right_rows, right_values).T
    )
    sizes = dense_counts.astype(np.int32)
    is_sparse = ~np.isin(left_values, dense_values)
    left_indices, right_indices = find_indices_in_ranges(
        right_values, left_values[is_sparse], left_values[is_sparse]
    )
    np.add.at(
        sizes.reshape(-1),
        left_rows[is_sparse][left_indices] * len(right) + right_rows[right_indices],
        np.int32(1),
    )
    return sizes
