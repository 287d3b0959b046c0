"""Near-duplicate texts, found by min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013).

The smallest and the largest value of a shingle set under one permutation each agree between two sets with a
probability equal to their Jaccard similarity, so a signature needs half as many permutations as it has values.
Documents that agree on a whole band of it share a bucket, and every link is confirmed on the full sets.

A bucket may hold a third of the corpus, so its pairs are never listed:

1. Documents with equal sets count as one.
2. Each document is compared with one leader, the smallest id in any of its buckets. That settles groups of close
   copies of any size in linear time. A bucket stays open only if its documents ended up with different labels.
3. A document leaves the open buckets if too few of its shingles occur under other labels for it to be linked to one.
   That exact test removes, again in linear time, the many documents that only share a passage.
4. The rest are compared in tiles, which report a spanning forest of their links. Buckets that hold much the same
   documents are pooled for this. Those that only form a long chain are not, which keeps the work on chains linear.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    struct,
    when,
)

from crewledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    ranges,
    splitmix64,
    split_batches,
    split_words,
)
from crewledger.llm.columns import cast_to_long, sanitized_text
from crewledger.operators.dedupe import top_n_per_key
from crewledger.operators.graph import connected_components, connected_members
from crewledger.operators.joins import broadcast_if_few, skew_join
from crewledger.operators.stars import local_components
from crewledger.operators.tiles import compare_in_tiles
from crewledger.sources.scratch import materialize

TEXT_BATCH_BYTES = 2**20
# A block of a tile holds about this many shingles, and each document counts for some more, which bounds its rows.
BLOCK_SHINGLES = 2**18
SHINGLES_PER_ROW = 256
SHINGLES_PER_PRODUCT = 4096
# Sending a set to one more tile costs about as much as comparing it with this many others.
PAIRS_PER_TRANSFER = 256.0


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if ``min_percent`` of the shingles in either are in both.

    A pair of similarity ``s`` shares no bucket with probability ``(1 - s ** band_values) ** bands``: with these
    defaults, 2 in 100,000 at the threshold and 1 in 10 million at 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    band_values: int = 5
    seed: int = 0

    def holds(self, common, size, other_size):
        """For numbers, arrays or columns."""
        return 100 * common >= self.min_percent * (size + other_size - common)


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles``, the smallest id it reaches and whether that is its own.

    Words lie between ASCII white space, with A-Z in lower case. A text's set holds the 64-bit hashes of its distinct
    shingles; a text with fewer words than a shingle is one shingle. A null text or one without words has an empty
    set and links with nothing, and neither does a row with a null id; both are kept. Repeated rows get the same
    result, and an id with several texts links with whatever any of them does. No rows give no rows.
    """
    texts = documents.select(cast_to_long(), sanitized_text())
    schema = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, similarity=similarity), schema),
        "sketches",
    )
    linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    repeated = linkable.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), count("*").alias("size")
    )
    copies = skew_join(
        linkable, repeated.filter("size > 1"), "fingerprint", "inner"
    ).filter("doc_id != original")
    copies = materialize(copies.select("doc_id", "original", "fingerprint"), "copies")
    originals = linkable.join(
        broadcast_if_few(copies), ["doc_id", "fingerprint"], "left_anti"
    )
    links = _find_links(
        texts,
        originals.select("doc_id", explode("buckets").alias("bucket")),
        similarity,
    )

    components = connected_components(copies.drop("fingerprint").union(links)).toDF(
        "doc_id", "component_id"
    )
    component = coalesce("component_id", "doc_id")
    return skew_join(sketches, components, "doc_id").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """The unchanged rows that ``find_near_duplicates`` keeps. Of rows with one id, that with the first text stays."""
    verdicts = (
        find_near_duplicates(documents, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    affected = materialize(
        verdicts.filter("NOT kept OR count > 1").drop("count"), "duplicates"
    )
    unique = documents.join(broadcast_if_few(affected), "doc_id", "left_anti").to(
        documents.schema
    )
    if affected.filter("kept").isEmpty():
        return unique
    repeated = documents.select("doc_id", "text", struct("*").alias("row"))
    repeated = repeated.join(
        broadcast_if_few(affected.filter("kept")), "doc_id", "left_semi"
    )
    return unique.union(
        top_n_per_key(repeated, ["doc_id"], [asc_nulls_last("text")]).select("row.*")
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """The sorted, distinct shingle hashes of each text."""
    words, rows = split_words(texts)
    coded = words.cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64
    )
    # Zeros after each text fill up the only shingle of a short one.
    padded = np.zeros(len(words) + shingle_words * len(texts), np.uint64)
    padded[np.arange(len(words)) + shingle_words * rows] = word_hashes[
        coded.indices.to_numpy()
    ]

    lengths = np.bincount(rows, minlength=len(texts))
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    starts = ranges(lengths_to_offsets(lengths + shingle_words)[:-1], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        hashes = splitmix64(hashes) + padded[starts + offset]
    return [
        _sorted_unique(hashes[start:end])
        for start, end in pairwise(lengths_to_offsets(counts))
    ]


def min_max_signatures(sets: list[np.ndarray], values: int, seed: int) -> np.ndarray:
    """One column for each set: its minima under ``values / 2`` permutations, then its maxima. Zeros if it is empty."""
    sizes = np.array([len(shingles) for shingles in sets])
    # Odd multipliers permute the odd numbers. Among all numbers, 0 would be the minimum under every one of them.
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    keys = splitmix64(np.concatenate(sets)).astype(np.uint32) | 1
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=(values + 1) // 2, dtype=np.uint32
        )
        | 1
    )
    signatures = np.zeros((2, len(multipliers), len(sets)), np.uint32)
    for number, multiplier in enumerate(multipliers):
        permuted = keys * multiplier
        signatures[:, number, sizes > 0] = np.minimum.reduceat(
            permuted, starts
        ), np.maximum.reduceat(permuted, starts)
    return signatures.reshape(-1, len(sets))[:values]


def _find_links(
    texts: DataFrame, entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pairs of ids that connect whatever the links within buckets connect."""
    shared = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    members = materialize(
        skew_join(entries, shared.filter("size > 1").drop("size"), "bucket", "inner"),
        "bucket_members",
    )
    leaders = materialize(
        members.groupBy("doc_id").agg(F.min("leader").alias("leader")), "leaders"
    )

    candidates = texts.join(broadcast_if_few(leaders), "doc_id")
    schema = "doc_id long, leader long, size long, shingles array<long>"
    sets = materialize(
        candidates.mapInArrow(
            partial(_with_shingle_sets, similarity=similarity), schema
        ),
        "shingle_sets",
    )
    led = sets.filter("doc_id != leader").join(
        sets.drop("leader").toDF("leader", "leader_size", "theirs"), "leader"
    )
    common = F.size(array_intersect("shingles", "theirs")).cast("long")
    followers = led.filter(similarity.holds(common, col("size"), col("leader_size")))
    followers = materialize(
        followers.select("doc_id", col("leader").alias("label")).distinct(), "followers"
    )

    labelled = skew_join(members, followers, "doc_id").withColumn(
        "label", coalesce("label", "doc_id")
    )
    unsettled = materialize(
        _filter_multi_label_groups(labelled.drop("leader"), "bucket"), "open_buckets"
    )
    if unsettled.isEmpty():
        return followers
    return followers.union(
        _find_cross_label_links(unsettled, sets.drop("leader"), similarity)
    )


def _find_cross_label_links(
    unsettled: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sets = sets.join(
        broadcast_if_few(unsettled.select("doc_id", "label").distinct()), "doc_id"
    )
    shingles = sets.select(
        "doc_id", "label", "size", explode("shingles").alias("shingle")
    )
    foreign = (
        _filter_multi_label_groups(shingles, "shingle")
        .groupBy("doc_id", "label", "size")
        .count()
    )
    contenders = foreign.filter(
        similarity.holds(col("count"), col("size"), col("count"))
    )
    contenders = materialize(contenders.select("doc_id").distinct(), "contenders")

    pooled = materialize(
        _build_candidate_pools(unsettled.join(contenders, "doc_id", "left_semi")),
        "contender_pools",
    )
    sizes = pooled.groupBy("pool", "label").count()
    largest = sizes.groupBy("pool").agg(
        F.max(struct("count", "label")).label.alias("largest")
    )
    rows = skew_join(pooled, largest, "pool", "inner").join(
        sets.drop("label"), "doc_id"
    )
    rows = materialize(rows, "contender_sets")
    # The documents of a pool's largest label are connected already, so they need not meet one another.
    return compare_in_tiles(
        rows.filter("label != largest"),
        rows,
        ["pool"],
        partial(_find_tile_links, similarity=similarity),
        "label long, root long",
        row_id="doc_id",
        block_size=BLOCK_SHINGLES,
        row_size=col("size") + SHINGLES_PER_ROW,
    )


def _build_candidate_pools(entries: DataFrame) -> DataFrame:
    """Rows of ``doc_id``, ``label`` and ``pool``, such that each bucket with several labels lies within one pool.

    Connected buckets form one pool if comparing all their documents once costs less than doing so bucket by bucket.
    """
    entries = materialize(
        _filter_multi_label_groups(entries, "bucket"), "contested_buckets"
    )
    entries = skew_join(
        entries, connected_members(entries, "label", "bucket"), "label", "inner"
    )
    bucket_cost = col("count") * (col("count") + PAIRS_PER_TRANSFER)
    documents = count_distinct("doc_id")
    apart = (
        entries.groupBy("component", "bucket")
        .count()
        .groupBy("component")
        .agg(F.sum(bucket_cost).alias("apart"))
    )
    together = entries.groupBy("component").agg(
        (documents * (documents + PAIRS_PER_TRANSFER)).alias("together")
    )
    costed = skew_join(entries, apart.join(together, "component"), "component", "inner")
    pool = when(col("together") <= col("apart"), col("component")).otherwise(
        col("bucket")
    )
    return costed.select("doc_id", "label", pool.alias("pool")).distinct()


def _filter_multi_label_groups(rows: DataFrame, key: str) -> DataFrame:
    mixed = (
        rows.groupBy(key)
        .agg((F.min("label") != F.max("label")).alias("is_mixed"))
        .filter("is_mixed")
    )
    return skew_join(rows, mixed.select(key), key, "left_semi")


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, TEXT_BATCH_BYTES):
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        signatures = min_max_signatures(
            sets, similarity.bands * similarity.band_values, similarity.seed
        )
        buckets = np.arange(1, similarity.bands + 1, dtype=np.uint64)[:, None]
        for values in np.split(signatures, similarity.band_values):
            buckets = splitmix64(buckets) + values
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "buckets": to_list_array(
                    buckets.T.ravel().view(np.int64),
                    np.full(len(sets), similarity.bands),
                ),
            }
        )


def _with_shingle_sets(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, TEXT_BATCH_BYTES):
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = to_list_array(np.concatenate(sets).view(np.int64), sizes)
        yield batch.drop_columns("text").append_column("size", sizes).append_column(
            "shingles", shingles
        )


def _find_tile_links(
    left: pa.Table, right: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Count the common shingles of all pairs as a product of incidence matrices over the shingles on both sides."""
    flat = [pc.list_flatten(side["shingles"]).to_numpy() for side in (left, right)]
    on_both = np.intersect1d(*map(_sorted_unique, flat), assume_unique=True)
    common = np.zeros((left.num_rows, right.num_rows), np.int64)
    for ours, theirs in zip(
        _iter_incidence_blocks(left, on_both),
        _iter_incidence_blocks(right, on_both),
        strict=True,
    ):
        common += (ours @ theirs.T).astype(np.int64)
    ours, theirs = np.nonzero(
        similarity.holds(
            common, left["size"].to_numpy()[:, None], right["size"].to_numpy()
        )
    )
    labels, roots = local_components(
        left["label"].to_numpy()[ours], right["label"].to_numpy()[theirs]
    )
    return pa.table({"label": labels, "root": roots})


def _iter_incidence_blocks(side: pa.Table, wanted: np.ndarray) -> Iterator[np.ndarray]:
    """Which row has which of the ``wanted`` shingles, in strips of columns."""
    shingles = pc.list_flatten(side["shingles"]).to_numpy()
    rows = pc.list_parent_indices(side["shingles"]).to_numpy()
    present = np.flatnonzero(np.isin(shingles, wanted))
    present = present[shingles[present].argsort()]
    rows = rows[present]
    columns = wanted.searchsorted(shingles[present])
    for first in range(0, len(wanted), SHINGLES_PER_PRODUCT):
        strip = np.zeros(
            (side.num_rows, min(SHINGLES_PER_PRODUCT, len(wanted) - first)), np.float32
        )
        within = slice(*columns.searchsorted([first, first + SHINGLES_PER_PRODUCT]))
        strip[rows[within], columns[within] - first] = 1
        yield strip
