"""Exact edit-distance self-joins that count, link or list the matches of each string.

If a string is split into ``max_edits + 1`` segments, any match contains at least one of them unchanged at nearly the
same position (Li, Deng, Wang and Feng, 2011). These few blocking keys are enough for most strings. Hot keys are refined
by stripping the block's common prefix and suffix and blocking on deletion variants: two remainders can match only if
deleting a few characters from each makes them equal (Bocek, Hunt and Stiller, 2007).

A key that is still hot after refinement holds strings that really are similar. The counting join compares these in
tiles that emit only aggregates, so it writes a bounded number of rows per string regardless of the number of matches.
"""

import math
import sys
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    arrays_overlap,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    overlay,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from crewledger.functions.numbers import holds, truncate_divide
from crewledger.operators.joins import skew_join, salted_join
from crewledger.operators.matching import (
    Comparison,
    Search,
    count_matches,
    link_matches,
    intersection_sizes,
)
from crewledger.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A key is hot if it generates more than this many candidate pairs per string that indexes or probes it.
PAIRS_PER_TEXT = 8
# Verifying one candidate pair costs about as much as processing this many keys.
KEYS_PER_PAIR = 8
# This many characters or keys add as much load to a tile as one extra string.
VALUES_PER_LOAD_UNIT = 64
# Number of pairs per vectorised batch when computing a tile's distances.
PAIR_BATCH_SIZE = 2**16


def count_similar_strings(
    df: DataFrame, group_columns: Sequence[str], max_edits: int
) -> DataFrame:
    """Compute, for each string, the weighted count of other strings in its group that are within ``max_edits``.

    Each row of ``df`` has a unique integer ``id``, a ``text`` and a ``weight``, such as its occurrence count.
    Returns each matched ``id`` with the total weight of its matches (``others``), the minimum distance (``edits``)
    and the smallest id at that distance (``closest``). Null strings never match.
    """
    matches, hot_key_search = _split_matches_by_skew(df, group_columns, max_edits)
    partial_counts = matches.selectExpr(
        "this.id", "other.weight AS others", "edits", "other.id AS closest"
    )
    if hot_key_search is not None:
        edits = (max_edits + 1 - col("score")).cast("int")
        partial_counts = partial_counts.union(
            count_matches(*hot_key_search).totals.select(
                "owner", "others", edits, "closest"
            )
        )
    totals = partial_counts.groupBy("id").agg(
        F.sum("others").alias("others"), F.min(struct("edits", "closest")).alias("best")
    )
    return totals.select("id", "others", "best.*")


def link_similar_strings(
    df: DataFrame, group_columns: Sequence[str], max_edits: int
) -> DataFrame:
    """Return a sparse edge list (``node``, ``other``) connecting the ids that ``count_similar_strings`` matches."""
    matches, hot_key_search = _split_matches_by_skew(df, group_columns, max_edits)
    edges = (
        matches.filter("this.id > other.id")
        .select("this.id", "other.id")
        .toDF("node", "other")
    )
    return (
        edges if hot_key_search is None else edges.union(link_matches(*hot_key_search))
    )


def similar_strings(
    df: DataFrame, group_columns: Sequence[str], max_edits: int
) -> DataFrame:
    """Return the pairs of (``id``, ``text``) rows that share ``group_columns`` and are within ``max_edits``.

    Each (``id``, ``other_id``, ``edits``) match appears in both directions, so deduplicate identical strings first.
    """
    matches = _verify_candidate_pairs(
        candidate_pairs(df, group_columns, max_edits),
        df.select("id", "text"),
        max_edits,
    )
    return matches.select("this.id", col("other.id").alias("other_id"), "edits")


def candidate_pairs(
    df: DataFrame, group_columns: Sequence[str], max_edits: int
) -> DataFrame:
    """Return candidate pairs (``id`` < ``other_id``) for every shared blocking key, with no false negatives."""
    return _paired(_build_blocking_keys(df, group_columns, max_edits)[0])


def _split_matches_by_skew(
    df: DataFrame, group_columns: Sequence[str], max_edits: int
) -> tuple[DataFrame, Search | None]:
    """Return the matching pairs that share no hot key, and a ``Search`` for the rest (``None`` if no key is hot)."""
    keyed, hot_keys = _build_blocking_keys(
        df.filter(col("text").isNotNull()), group_columns, max_edits
    )
    texts = df.select(*(col(name).cast("bigint") for name in ("id", "weight")), "text")
    if hot_keys is None:
        return _verify_candidate_pairs(_paired(keyed), texts, max_edits), None
    hot_keys_by_id = (
        skew_join(keyed, hot_keys, "key", "left_semi")
        .groupBy("id")
        .agg(collect_set("key").alias("crowds"))
    )
    texts = materialize(texts.join(hot_keys_by_id, "id", "left"), "texts_with_crowds")
    matches = _verify_candidate_pairs(
        _paired(skew_join(keyed, hot_keys, "key", "left_anti")), texts, max_edits
    )
    non_hot_matches = matches.filter(
        ~holds(arrays_overlap("this.crowds", "other.crowds"))
    )
    return non_hot_matches, _build_hot_key_search(
        texts.filter(col("crowds").isNotNull()), max_edits
    )


def _build_blocking_keys(
    df: DataFrame, group_columns: Sequence[str], max_edits: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the index and probe (``seeks``) keys of each ``id``, and the keys still hot after refinement, if any."""
    keyed = _block_by_segments(df, group_columns, max_edits)
    if (hot_keys := _find_hot_keys(keyed)) is None:
        return keyed, None

    hot_texts = (
        skew_join(keyed, hot_keys, "key", "inner")
        .select("key", "pairs", "id", "text")
        .distinct()
    )
    remainders = materialize(
        _strip_common_affixes(materialize(hot_texts, "crowded_texts"), max_edits),
        "rests",
    )
    unrefined = skew_join(
        keyed, remainders.select("key").distinct(), "key", "left_anti"
    )
    variants = _block_by_deletions(remainders, max_edits)
    shared_keys = (
        variants.groupBy("key")
        .agg((F.min("id") != F.max("id")).alias("is_shared"))
        .filter("is_shared")
    )
    variants = materialize(
        skew_join(variants, shared_keys, "key", "left_semi").distinct(),
        "shared_variants",
    )
    keyed = unrefined.drop("text").unionByName(
        variants.withColumn("seeks", explode(lit([False, True])))
    )
    return keyed, _find_hot_keys(keyed)


def _find_hot_keys(keyed: DataFrame) -> DataFrame | None:
    index_count = count_if(~col("seeks")).cast("double")
    probe_count = count_if("seeks")
    block_sizes = keyed.groupBy("key").agg(
        (index_count * probe_count).alias("pairs"), count("*").alias("texts")
    )
    hot_keys = materialize(
        block_sizes.filter(col("pairs") > PAIRS_PER_TEXT * col("texts")), "crowded_keys"
    )
    return None if hot_keys.isEmpty() else hot_keys


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Return the pairs within ``max_edits`` in both directions, as ``this`` and ``other`` structs with ``edits``."""
    records = texts.select("id", struct("*"))
    pairs = skew_join(pairs.distinct(), records.toDF("id", "this"), "id", "inner")
    pairs = skew_join(pairs, records.toDF("other_id", "other"), "other_id", "inner")
    matches = pairs.withColumn("edits", levenshtein("this.text", "other.text")).filter(
        col("edits") <= max_edits
    )
    both_directions = array(
        struct("this", "other"),
        struct(col("other").alias("this"), col("this").alias("other")),
    )
    return matches.select(inline(both_directions), "edits")


def _build_hot_key_search(texts: DataFrame, max_edits: int) -> Search:
    profiles = texts.select(
        "id",
        "weight",
        (
            1 + truncate_divide(F.length("text") + size("crowds"), VALUES_PER_LOAD_UNIT)
        ).alias("load"),
        col("crowds").alias("keys"),
        array(struct("id", "text", "crowds")).alias("elements"),
        lit(False).alias("is_part"),
        array().cast("array<bigint>").alias("part_keys"),
    )
    return (
        profiles,
        texts.select("id", col("id").alias("owner")),
        partial(_compare_texts, max_edits=max_edits),
    )


def _compare_texts(
    left: pa.ListArray, right: pa.ListArray, is_open: np.ndarray, max_edits: int
) -> Comparison:
    (ids, texts, hot_keys), (other_ids, other_texts, other_hot_keys) = (
        left.flatten().flatten(),
        right.flatten().flatten(),
    )
    ids_differ = ids.to_numpy()[:, None] != other_ids.to_numpy()
    is_candidate = (
        is_open & ids_differ & (intersection_sizes(hot_keys, other_hot_keys) > 0)
    )
    scores = (
        max_edits
        + 1
        - edit_distances(
            texts.to_pylist(), other_texts.to_pylist(), is_candidate, max_edits
        )
    )
    return Comparison(scores, scores > 0, np.zeros(len(ids), bool))


def edit_distances(
    texts: list[str], others: list[str], is_candidate: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return the edit distance matrix in code points, with ``max_edits + 1`` for non-candidate or over-limit pairs."""
    left = _Spelled.of(texts, end_mark=-1)
    right = _Spelled.of(others, end_mark=-2)
    pairs = np.argwhere(
        is_candidate & (abs(left.lengths[:, None] - right.lengths) <= max_edits)
    )
    distances = np.full(is_candidate.shape, max_edits + 1, np.int32)
    for batch_start in range(0, len(pairs), PAIR_BATCH_SIZE):
        rows, columns = pairs[batch_start : batch_start + PAIR_BATCH_SIZE].T
        distances[rows, columns] = left.take(rows).distances(
            right.take(columns), max_edits
        )
    return distances


class _Spelled(NamedTuple):
    """Strings packed as code points, each ending in a sentinel that matches no character or opposite-side sentinel."""

    points: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: list[str], end_mark: int) -> "_Spelled":
        lengths = np.array([len(text) for text in texts], np.int32)
        code_points = np.insert(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<i4"),
            lengths.cumsum(),
            end_mark,
        )
        return cls(code_points, (lengths + 1).cumsum() - lengths - 1, lengths)

    def take(self, rows: np.ndarray) -> "_Spelled":
        return _Spelled(self.points, self.starts[rows], self.lengths[rows])

    def distances(self, other: "_Spelled", max_edits: int) -> np.ndarray:
        """Compute element-wise edit distances by tracking the furthest offset on each DP diagonal (Ukkonen, 1985)."""
        distances = np.full(len(self.starts), max_edits + 1)
        furthest = {0: np.full(len(self.starts), -1)}
        for edits in range(max_edits + 1):
            previous, furthest = furthest, {}
            for diag in range(-edits, edits + 1):
                candidates = [
                    previous[d] + (d >= diag)
                    for d in (diag - 1, diag, diag + 1)
                    if d in previous
                ]
                offsets = np.minimum(
                    np.maximum.reduce(candidates),
                    np.minimum(self.lengths, other.lengths - diag),
                )
                furthest[diag] = offsets + self._agreement(
                    other, offsets, (offsets + diag).clip(0)
                )
                is_done = (furthest[diag] == self.lengths) & (
                    other.lengths == self.lengths + diag
                )
                distances[is_done & (distances > edits)] = edits
        return distances

    def _agreement(
        self, other: "_Spelled", offsets: np.ndarray, other_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the length of each pair's longest common prefix, starting at the given offsets."""
        left_pos = self.starts + offsets.clip(0)
        right_pos = other.starts + other_offsets
        lengths = np.zeros(len(left_pos), np.int64)
        active = np.arange(len(left_pos))
        step = 0
        while len(active):
            active = active[
                self.points[left_pos[active] + step]
                == other.points[right_pos[active] + step]
            ]
            lengths[active] = step = step + 1
        return lengths


def _paired(keyed: DataFrame) -> DataFrame:
    sides = (
        keyed.filter(col("seeks") == is_probe).select("key", "id")
        for is_probe in (False, True)
    )
    pairs = salted_join(
        *(side.toDF("key", name) for side, name in zip(sides, "ab", strict=True)), "key"
    ).filter("a != b")
    return pairs.select(
        least("a", "b").alias("id"), greatest("a", "b").alias("other_id")
    )


def _block_by_segments(
    df: DataFrame, group_columns: Sequence[str], max_edits: int
) -> DataFrame:
    """Emit an index ``key`` per string segment, plus probe keys (``seeks``) for strings of equal or shorter length."""

    def hash_segment(length: Column, segment: int, shift: int = 0) -> Column:
        start, end = (
            truncate_divide(length * bound, max_edits + 1).cast("int")
            for bound in (segment, segment + 1)
        )
        return xxhash64(
            *group_columns,
            length,
            lit(segment),
            substring("text", start + shift + 1, end - start),
        )

    def explode_keys(keys: list[Column], is_probe: bool) -> DataFrame:
        key = explode(array_distinct(array(*keys)))
        return df.select("id", "text", key.alias("key"), lit(is_probe).alias("seeks"))

    length = F.length("text")
    segments = range(max_edits + 1)
    # Shifts are bounded because at least one unchanged segment has no more edits than segments on each side of it.
    probe_keys = [
        hash_segment(length - length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return explode_keys(
        [hash_segment(length, segment) for segment in segments], is_probe=False
    ).union(explode_keys(probe_keys, is_probe=True))


def _strip_common_affixes(hot_texts: DataFrame, max_edits: int) -> DataFrame:
    """Strip the prefix and suffix shared by all strings in a block, which preserves their edit distances.

    Blocks are skipped if their remainders are so long that pairwise comparison is cheaper than deletion variants.
    """
    text, length = col("text"), F.length("text")
    block_stats = hot_texts.groupBy("key", "pairs").agg(
        _common_prefix_length(text).alias("head"),
        _common_prefix_length(reverse(text)).alias("tail"),
        F.min(length).alias("shortest"),
        count("*").alias("texts"),
    )
    block_stats = block_stats.withColumn(
        "cut", least(col("head") + col("tail"), "shortest")
    )
    estimated_variants = F.pow(
        col("shortest") - col("cut") + max_edits, max_edits
    ) / math.factorial(max_edits)
    blocks_to_refine = block_stats.filter(
        col("texts") * estimated_variants < KEYS_PER_PAIR * col("pairs")
    ).select("key", "head", "cut")
    remainder = substring(text, col("head") + 1, length - col("cut"))
    return skew_join(hot_texts, blocks_to_refine, "key", "inner").select(
        "key", "id", remainder.alias("rest")
    )


def _common_prefix_length(text: Column) -> Column:
    """Return a group's common prefix length, which equals that of its lexicographic min and max."""
    char_matches = zip_with(
        split(F.min(text), ""),
        split(F.max(text), ""),
        lambda char, other: char.eqNullSafe(other),
    )
    return (array_position(array_append(char_matches, False), False) - 1).cast("int")


def _block_by_deletions(remainders: DataFrame, max_edits: int) -> DataFrame:
    """Emit a ``key`` per variant with up to ``max_edits`` left-to-right deletions. Deleting past the end is a no-op."""
    variants = remainders.withColumn("at", lit(1))
    for _ in range(max_edits):
        variants = variants.withColumn(
            "at", explode(sequence("at", F.length("rest") + 1))
        )
        variants = variants.withColumn("rest", overlay("rest", lit(""), "at", 1))
    return variants.select(xxhash64("key", "rest").alias("key"), "id")
