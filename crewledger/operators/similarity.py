"""Similarity joins on sets and score histories, returning exact match counts or edges between matching owners.

Both joins use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). With items sorted by ascending frequency, two sets
with enough overlap must share an item in their prefixes, so very frequent items need not generate candidate pairs.
"""

import sys
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dense_rank,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    log,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from crewledger.functions.numbers import floor_divide, truncate_divide
from crewledger.operators.joins import skew_join
from crewledger.operators.matching import (
    POOL_LOAD,
    Comparison,
    Matches,
    Search,
    count_matches,
    set_digest,
    link_matches,
    deduplicate_profiles,
    intersection_sizes,
    find_indices_in_ranges,
    list_parent_indices,
)
from crewledger.operators.union import union_by_name
from crewledger.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of items that add as much load to a tile as one extra set.
ITEMS_PER_LOAD_UNIT = 64
# Length filter: only sets of similar size are compared. This is the ratio of a size band's upper to lower bound.
BAND_RATIO = 4.0
# A key is hot, and an item is part of its sets' cores, if it occurs in more than this many sets.
CROWD = 512
OWNER_SET_KEYS = ["owner", "element"]


def match_sets(records: DataFrame, min_similarity: Fraction) -> DataFrame:
    """For each owner, count the other owners with a set whose Jaccard similarity is at least ``min_similarity``.

    ``records`` has a ``record`` id, an integer ``owner``, and ``items``, which are compared by 64-bit hash. Duplicate
    rows count once, and empty sets never match. Returns each ``owner`` with a match, the number of ``matched`` records,
    the number of matching owners (``others``), the highest ``similarity`` and the ``closest`` owner (lowest id on ties).

    An item unique to one owner only contributes to the set size. Sets are therefore reduced to their size and shared
    items, so copies of a template that differ only in a unique number or name collapse into one equivalence class.

    Sets with a hot key are reduced further, to their size and their *core* of high-frequency items. Cores give a lower
    bound on similarity, so entire classes can be matched and counted without comparing the full sets. The bound is
    exact unless two sets share a less frequent item, and a second search covers only those cases.
    """
    owner_sets, hot_sets, remaining_sets = _build_candidate_sets(
        records, min_similarity
    )
    matches = count_matches(*_build_set_search(remaining_sets, min_similarity))
    if hot_sets is not None:
        matches += _match_cores(_reduce_to_cores(hot_sets), min_similarity)
    matched = (
        owner_sets.join(matches.evidence, OWNER_SET_KEYS)
        .groupBy("owner")
        .agg(F.sum("count").alias("matched"))
    )
    return matched.join(matches.totals, "owner").withColumnRenamed(
        "score", "similarity"
    )


def link_sets(records: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return a sparse edge list (``node``, ``other``) with the same connected components as ``match_sets``."""
    _, hot_sets, remaining_sets = _build_candidate_sets(records, min_similarity)
    searches = [_build_set_search(remaining_sets, min_similarity)]
    if hot_sets is not None:
        searches.append(_build_core_search(_reduce_to_cores(hot_sets), min_similarity))
    return union_by_name(link_matches(*search) for search in searches)


def _build_candidate_sets(
    records: DataFrame, min_similarity: Fraction
) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """Return all candidate sets, the sets to compare by core (None if no key is hot), and those to compare in full."""
    if not 0 < min_similarity <= 1:
        raise ValueError("The least similarity must be above 0 and at most 1")
    owner_sets = _prune_unique_items(records, min_similarity).withColumn(
        "keys", _prefix_filter_keys(min_similarity)
    )
    owner_sets = materialize(owner_sets, "holdings")
    set_keys = owner_sets.select(*OWNER_SET_KEYS, explode("keys").alias("key"))
    hot_keys = materialize(
        set_keys.groupBy("key").count().filter(col("count") > CROWD), "crowded_keys"
    )
    if hot_keys.isEmpty():
        return owner_sets, None, _with_empty_cores(owner_sets)
    return owner_sets, *_split_by_hot_keys(
        owner_sets, skew_join(set_keys, hot_keys, "key", "left_semi")
    )


def _prefix_filter_keys(min_similarity: Fraction) -> Column:
    min_overlap = _min_overlap(col("size"), min_similarity)
    prefix = F.slice("items", 1, (F.size("items") - min_overlap + 1).cast("int"))
    bands = sequence(
        floor(log(BAND_RATIO, min_overlap)), floor(log(BAND_RATIO, "size"))
    )
    return flatten(
        transform(
            bands, lambda band: transform(prefix, lambda item: xxhash64(item, band))
        )
    )


def _with_empty_cores(owner_sets: DataFrame) -> DataFrame:
    return owner_sets.withColumns(
        {"core_size": lit(0), "part_keys": array().cast("array<bigint>")}
    )


def _split_by_hot_keys(
    owner_sets: DataFrame, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the sets with a hot key, and all sets of owners that still need a full comparison.

    Owners split into multiple parts are excluded from the hot sets and are paired with them on ``part_keys`` instead.
    """
    hot_keys = skew_join(
        hot_keys, owner_sets.groupBy("owner").agg(_num_parts()), "owner"
    )
    hot_keys = skew_join(
        hot_keys,
        hot_keys.groupBy("key").agg((F.max("parts") > 1).alias("for_parts")),
        "key",
    )
    keys_by_set = hot_keys.groupBy(
        *OWNER_SET_KEYS, (col("parts") == 1).alias("was_matched")
    ).agg(
        collect_list("key").alias("crowded_keys"),
        collect_list(when(col("for_parts"), col("key"))).alias("part_keys"),
    )
    flagged = owner_sets.join(
        materialize(keys_by_set, "crowds"), OWNER_SET_KEYS, "left"
    ).fillna({"was_matched": False})
    remaining = flagged.withColumn(
        "keys", coalesce(array_except("keys", "crowded_keys"), "keys")
    )
    remaining = remaining.withColumn(
        "core_size", when(col("was_matched"), col("core_size")).otherwise(0)
    )
    pending_owners = (
        remaining.filter((F.size("keys") > 0) | (F.size("part_keys") > 0))
        .select("owner")
        .distinct()
    )
    return flagged.filter("was_matched"), skew_join(
        remaining, pending_owners, "owner", "left_semi"
    )


def _num_parts() -> Column:
    return ceil(F.sum("load") / POOL_LOAD).alias("parts")


def _reduce_to_cores(hot_sets: DataFrame) -> DataFrame:
    core = F.slice("items", -col("core_size"), col("core_size")).alias("items")
    return _with_element_hash(
        hot_sets.select("owner", "size", core, col("element").alias("whole"))
    )


def _match_cores(cores: DataFrame, min_similarity: Fraction) -> Matches:
    """Return the matches found from cores alone. Their similarities are lower bounds."""
    matches = count_matches(*_build_core_search(cores, min_similarity))
    return Matches(
        matches.totals,
        cores.join(matches.evidence, OWNER_SET_KEYS)
        .select("owner", "whole")
        .toDF(*OWNER_SET_KEYS),
    )


def _build_core_search(cores: DataFrame, min_similarity: Fraction) -> Search:
    distinct_cores = (
        cores.drop("whole")
        .distinct()
        .withColumn("keys", _prefix_filter_keys(min_similarity))
    )
    return _build_set_search(_with_empty_cores(distinct_cores), min_similarity)


def _build_set_search(owner_sets: DataFrame, min_similarity: Fraction) -> Search:
    """Build the set similarity search. Owner pairs already matched by their cores are not counted again."""
    members = deduplicate_profiles(
        owner_sets.groupBy("owner").agg(
            set_digest("size", "items").alias("digest"), _num_parts()
        )
    )
    element = struct(col("element").alias("id"), "size", "items", "core_size")
    profiles = (
        skew_join(owner_sets, members.filter("owner = id"), "owner", "inner")
        .groupBy(
            "id",
            "weight",
            (col("parts") > 1).alias("is_part"),
            pmod("element", "parts").alias("part"),
        )
        .agg(
            F.sum("load").alias("load"),
            *(
                array_distinct(flatten(collect_list(name))).alias(name)
                for name in ("keys", "part_keys")
            ),
            sort_array(collect_list(element)).alias("elements"),
        )
    )
    return (
        profiles.drop("part"),
        members,
        partial(_compare_sets, min_similarity=min_similarity),
    )


def _prune_unique_items(records: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Reduce each set to its ``size`` and shared ``items``, rarest first, dropping sets that share too few to match."""
    hashes = array_distinct(transform("items", lambda item: xxhash64(item))).alias(
        "items"
    )
    sets = (
        records.select("record", col("owner").cast("bigint"), hashes)
        .dropna(subset="owner")
        .distinct()
    )
    sets = materialize(sets, "sets")
    items = sets.select(
        "record", "owner", F.size("items").alias("size"), explode("items").alias("item")
    )
    is_shared = F.min("owner") != F.max("owner")
    item_counts = items.groupBy("item").agg(
        count("*").alias("sets"), is_shared.alias("is_shared")
    )
    return _with_element_hash(
        skew_join(items, item_counts.filter("is_shared"), "item", "inner")
        .groupBy("record", "owner", "size")
        .agg(
            sort_array(collect_list(struct("sets", "item"))).item.alias("items"),
            count_if(col("sets") > CROWD).cast("int").alias("core_size"),
        )
        .filter(F.size("items") >= _min_overlap(col("size"), min_similarity))
        .groupBy("owner", "size", "items", "core_size")
        .count()
    )


def _with_element_hash(sets: DataFrame) -> DataFrame:
    load = 1 + truncate_divide(F.size("items"), ITEMS_PER_LOAD_UNIT)
    return sets.withColumns({"element": xxhash64("size", "items"), "load": load})


def _compare_sets(
    left: pa.ListArray,
    right: pa.ListArray,
    is_open: np.ndarray,
    min_similarity: Fraction,
) -> Comparison:
    def max_by_profile(matrix: np.ndarray) -> np.ndarray:
        for axis, side in enumerate((left, right)):
            if len(side) < matrix.shape[axis]:
                matrix = np.maximum.reduceat(
                    matrix,
                    list_parent_indices(side).searchsorted(np.arange(len(side))),
                    axis,
                )
        return matrix

    def jaccard(overlap: np.ndarray) -> np.ndarray:
        return overlap / (
            left_sets.field("size").to_numpy()[:, None]
            + right_sets.field("size").to_numpy()
            - overlap
        )

    left_sets = left.flatten()
    right_sets = right.flatten()
    similarities = jaccard(
        intersection_sizes(left_sets.field("items"), right_sets.field("items"))
    )
    # Float comparison is safe: equal fractions round identically, and unequal ones stay distinct at these set sizes.
    is_match = (similarities >= float(min_similarity)) & is_open[
        list_parent_indices(left)
    ][:, list_parent_indices(right)]
    scores = max_by_profile(similarities * is_match)
    already_counted = max_by_profile(
        jaccard(
            intersection_sizes(_extract_cores(left_sets), _extract_cores(right_sets))
        )
        >= float(min_similarity)
    )
    return Comparison(scores, (scores > 0) & ~already_counted, is_match.any(axis=1))


def _extract_cores(sets: pa.StructArray) -> pa.ListArray:
    items = sets.field("items")
    core_sizes = sets.field("core_size").to_numpy()
    core_starts = items.value_lengths().to_numpy().cumsum() - core_sizes
    row_indices = list_parent_indices(items)
    core_items = items.flatten().filter(
        np.arange(len(row_indices)) >= core_starts[row_indices]
    )
    return pa.ListArray.from_arrays(
        np.append(0, core_sizes.cumsum()).astype(np.int32), core_items
    )


def match_scores(
    histories: DataFrame, tolerance: int, min_shared: int, min_share: Fraction
) -> DataFrame:
    """For each owner, count the other owners with a similar score history.

    ``histories`` has integer ``owner``, ``item`` and ``score`` columns; rows with a null are dropped. Two owners share
    an item if any of their scores on it differ by at most ``tolerance``. They match if they share at least
    ``min_shared`` items and at least ``min_share`` of the union of their items. Returns each ``owner`` with a match,
    the number of matching owners (``others``), the number of ``items`` shared with any of them, and the ``closest``
    owner by ``most_shared`` (lowest id on ties). Each owner's history must fit in a single row.
    """
    matches = count_matches(
        *_build_score_search(histories, tolerance, min_shared, min_share)
    )
    shared_counts = matches.evidence.groupBy("owner").agg(count("*").alias("items"))
    most_shared = col("score").cast("bigint").alias("most_shared")
    return matches.totals.join(shared_counts, "owner").select(
        "owner", "others", "items", "closest", most_shared
    )


def link_scores(
    histories: DataFrame, tolerance: int, min_shared: int, min_share: Fraction
) -> DataFrame:
    """Return a sparse edge list (``node``, ``other``) with the same connected components as ``match_scores``."""
    return link_matches(
        *_build_score_search(histories, tolerance, min_shared, min_share)
    )


def _build_score_search(
    histories: DataFrame, tolerance: int, min_shared: int, min_share: Fraction
) -> Search:
    if min_shared < 1:
        raise ValueError("A match takes at least one shared item")
    results = (
        histories.select(
            *(col(name).cast("bigint") for name in ("owner", "item", "score"))
        )
        .dropna()
        .distinct()
    )
    results = materialize(results, "results")
    owners = results.groupBy("owner").agg(
        set_digest("item", "score").alias("digest"),
        F.size(collect_set("item")).alias("size"),
    )
    members = deduplicate_profiles(owners.filter(col("size") >= min_shared))

    # Bucket both ends of [score, score + tolerance]. Overlapping intervals always share a bucket.
    buckets = (
        floor_divide(col("score") + offset, tolerance + 1) for offset in (0, tolerance)
    )
    rarity_rank = dense_rank().over(Window.partitionBy("id").orderBy("count", "item"))
    max_unshared = col("size") - greatest(
        _min_overlap(col("size"), min_share), lit(min_shared)
    )
    profiles = (
        skew_join(
            results.join(members.filter("owner = id"), "owner"),
            results.groupBy("item").count(),
            "item",
            "inner",
        )
        .withColumn(
            "keys",
            when(
                rarity_rank <= max_unshared + 1,
                array(*(xxhash64("item", bucket) for bucket in buckets)),
            ),
        )
        .groupBy("id", "weight", lit(False).alias("is_part"))
        .agg(
            count("*").alias("load"),
            array().cast("array<bigint>").alias("part_keys"),
            array_distinct(flatten(collect_list("keys"))).alias("keys"),
            sort_array(collect_list(struct(col("item").alias("id"), "score"))).alias(
                "elements"
            ),
        )
    )
    return (
        profiles,
        members,
        partial(
            _compare_scores,
            tolerance=tolerance,
            min_shared=min_shared,
            min_share=min_share,
        ),
    )


def _compare_scores(
    left: pa.ListArray,
    right: pa.ListArray,
    is_open: np.ndarray,
    tolerance: int,
    min_shared: int,
    min_share: Fraction,
) -> Comparison:
    (left_items, item_indices), (right_items, _) = _distinct_items(
        left
    ), _distinct_items(right)
    left_indices, right_indices = _find_scores_within_tolerance(
        left.flatten(), right.flatten(), tolerance
    )
    is_shared = np.zeros((len(left_items.flatten()), len(right)), bool)
    is_shared[item_indices[left_indices], list_parent_indices(right)[right_indices]] = (
        True
    )

    overlap = np.add.reduceat(
        is_shared, left_items.offsets.to_numpy()[:-1], dtype=np.int64
    )
    left_sizes = left_items.value_lengths().to_numpy()
    right_sizes = right_items.value_lengths().to_numpy()
    union_sizes = (
        left_sizes[:, None].astype(np.int64)
        + right_sizes
        - intersection_sizes(left_items, right_items)
    )
    is_match = (
        is_open
        & (overlap >= min_shared)
        & (overlap * min_share.denominator >= union_sizes * min_share.numerator)
    )
    item_has_match = (is_shared & is_match[list_parent_indices(left_items)]).any(axis=1)
    return Comparison(overlap * is_match, is_match, item_has_match[item_indices])


def _distinct_items(histories: pa.ListArray) -> tuple[pa.ListArray, np.ndarray]:
    """Return the distinct items of each sorted history, and each result's index into those items once flattened."""
    items = histories.flatten().field("id").to_numpy()
    row_indices = list_parent_indices(histories)
    is_first = np.append(
        True, (items[1:] != items[:-1]) | (row_indices[1:] != row_indices[:-1])
    )
    offsets = (
        row_indices[is_first]
        .searchsorted(np.arange(len(histories) + 1))
        .astype(np.int32)
    )
    return pa.ListArray.from_arrays(offsets, items[is_first]), is_first.cumsum() - 1


def _find_scores_within_tolerance(
    results: pa.StructArray, others: pa.StructArray, tolerance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired indices into ``results`` and ``others`` with the same item and scores within ``tolerance``."""
    items, scores, other_items, other_scores = map(
        np.asarray, (*results.flatten(), *others.flatten())
    )
    unique_items = np.union1d(items, other_items)
    unique_scores = np.unique(other_scores)
    # Encode (item, score) as a single sort key. Using ranks avoids overflow however large the values are.
    offsets, other_offsets = (
        unique_items.searchsorted(side) * len(unique_scores)
        for side in (items, other_items)
    )
    sort_keys = other_offsets + unique_scores.searchsorted(other_scores)
    lower_bounds = offsets + unique_scores.searchsorted(scores - tolerance)
    upper_bounds = (
        offsets + unique_scores.searchsorted(scores + tolerance, side="right") - 1
    )
    order = np.argsort(sort_keys)
    result_indices, sorted_positions = find_indices_in_ranges(
        sort_keys[order], lower_bounds, upper_bounds
    )
    return result_indices, order[sorted_positions]


def _min_overlap(size: Column, threshold: Fraction) -> Column:
    return -floor_divide(
        -size.cast("bigint") * threshold.numerator, threshold.denominator
    )
