"""Mix sources to target weights with a multivariate hypergeometric splitting tree, using only built-in functions.

Each source's documents are shuffled with a seed and read, over multiple epochs if needed, until the source's word
quota is met. That stream is split into blocks. A binary tree over the output shards divides the per-source block
counts: each node samples its left child's share without replacement. Shards thus get equal block counts with the
source distribution of a uniform shuffle, and the quotas stay exact. Each leaf takes its own range of permuted blocks.

Planning uses only document sizes, and all randomness is hash-based, so reruns and task retries are deterministic.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from crewledger.functions.numbers import truncate_divide
from crewledger.llm.columns import WORD_PATTERN, let
from crewledger.operators.dedupe import top_n_per_key
from crewledger.operators.hot_keys import shuffle_partitions
from crewledger.operators.joins import skew_join, null_safe_join
from crewledger.sources.scratch import materialize

# Each source's shuffled order is split into 2 ** LANE_BITS hash buckets (lanes), so no task sorts more than one.
LANE_BITS = 12
# Number of strata that sources are hashed into. Sources sharing a stratum are split as they would be on their own.
NUM_STRATA = 1024
# A prime larger than any block count, so modular multiplication by it permutes the block indices.
BLOCK_STRIDE = 2_654_435_761
# Number of tree levels to expand between repartitions.
LEVELS_PER_STAGE = 8
# Hypergeometric sampling ignores outcomes more than TAIL_SIGMAS * (sqrt(mean) + 1) from the mean.
TAIL_SIGMAS = 8
WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixPlan:
    """Sampling and sharding plan for a data mix.

    Attributes:
        sized: one row per document with its ``row`` id, ``doc_id``, ``source``, ``key`` and ``size`` in words.
        sources: one row per ``source`` with its ``source_size`` and ``target``.
        draws: one row per sampled copy of a ``row``: its ``copy`` index, ``words`` taken, ``shard`` and ``position``.
    """

    documents: DataFrame
    sized: DataFrame
    sources: DataFrame
    draws: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``shards`` per document."""
        doc_usage = self.draws.groupBy("row").agg(
            F.sum("words").alias("taken"), collect_list("shard").alias("shards")
        )
        joined = null_safe_join(self.sized, self.sources, "source", "inner").join(
            doc_usage, "row", "left"
        )
        words_taken = coalesce("taken", lit(0))
        shards = coalesce(sort_array("shards"), array())
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            words_taken.alias("taken"),
            shards.alias("shards"),
        )

    def mixed(self, max_partitions: int = 50_000) -> DataFrame:
        """Return one document row per sampled copy. Partitions hold whole shards in order, each shuffled internally."""
        unique_docs = top_n_per_key(
            self.documents.select(
                _row_fingerprint(self.documents), struct("*").alias("doc")
            ),
            ["key"],
            ["key"],
        )
        truncated_text = array_join(
            F.slice(split("doc.text", WORD_END_PATTERN), 1, col("words").cast("int")),
            "",
        )
        text = when(col("words") < col("size"), truncated_text).otherwise(
            col("doc.text")
        )
        # A plain equi-join on the key reuses the deduplication's partitioning, so the texts are not shuffled again.
        sampled = self.draws.join(unique_docs, "key").withColumn(
            "doc", col("doc").withField("text", text)
        )
        num_partitions = min(self.shards, max_partitions)
        partition_id = truncate_divide(col("shard") * num_partitions, self.shards).cast(
            "int"
        )
        partitioned = sampled.select("shard", "position", "doc").repartitionById(
            num_partitions, partition_id
        )
        return partitioned.sortWithinPartitions("shard", "position").select("doc.*")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.5,
    max_repeats: int = 2,
    *,
    whole_documents: bool = False,
    block_words: int = 2**14,
    shard_blocks: int = 256,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the total word count, allocated across sources by ``weights``.

    Each source's target is capped at ``max_repeats`` times its size; the excess is redistributed by weight. Within a
    source, document repeat counts differ by at most one. A null source is treated as a separate source. Null or
    empty texts have size 0 and are never sampled. Rows with null or duplicate ids are treated as ordinary
    documents. Empty input produces empty output.

    Args:
        weights: ``source`` and ``weight`` columns. Sources not listed are excluded from the mix.
        whole_documents: by default one document per source is truncated to meet the word target exactly. If true,
            that document is kept whole or dropped, whichever is closer to the target.
        block_words, shard_blocks: words per block and blocks per shard. A document belongs to the block it starts in.
    """
    word_count = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = documents.select(
        "doc_id",
        "source",
        _row_fingerprint(documents),
        word_count,
        monotonically_increasing_id().alias("row"),
    )
    doc_sizes = materialize(doc_sizes, "document_sizes")
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = null_safe_join(
        sources,
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        "source",
        "left",
    )
    sources = _with_targets(
        materialize(sources.fillna(0, "weight"), "source_sizes"), volume, max_repeats
    )

    quota = F.round("target").cast("long")
    stratum_window = Window.partitionBy("stratum").orderBy("source")
    stratum = pmod(xxhash64("source"), lit(NUM_STRATA))
    sources = sources.withColumns(
        {"quota": quota, "blocks": ceil(quota / block_words), "stratum": stratum}
    )
    sources = materialize(
        sources.withColumn(
            "first_block", _exclusive_cumulative_sum("blocks", stratum_window)
        ),
        "source_quotas",
    )

    strata = (
        sources.filter("blocks > 0")
        .groupBy("stratum")
        .agg(F.sum("blocks").alias("blocks"))
    )
    num_shards = max(
        1, math.ceil((strata.agg(F.sum("blocks")).first()[0] or 0) / shard_blocks)
    )
    draws = _sample_documents(doc_sizes, sources, whole_documents, block_words, seed)
    draws = skew_join(
        draws,
        assign_blocks_to_shards(strata, num_shards, seed),
        ["stratum", "block"],
        "inner",
    )
    return MixPlan(
        documents,
        doc_sizes,
        sources.select("source", "source_size", "target"),
        draws,
        num_shards,
    )


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights`` in source name order, nulls last."""
    sorted_sources = (
        documents.select("source").distinct().orderBy(asc_nulls_last("source"))
    )
    sorted_sources = materialize(
        sorted_sources.withColumn("range", spark_partition_id()), "ordered_sources"
    )
    partition_offsets = (
        sorted_sources.groupBy("range")
        .count()
        .select("range", _exclusive_cumulative_sum("count", Window.orderBy("range")))
    )
    local_index = (
        row_number().over(Window.partitionBy("range").orderBy(asc_nulls_last("source")))
        - 1
    )
    weight = lit([float(weight) for weight in weights])[
        ((col("before") + local_index) % len(weights)).cast("int")
    ]
    return sorted_sources.join(partition_offsets, "range").select(
        "source", weight.alias("weight")
    )


def assign_blocks_to_shards(strata: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each of the ``blocks`` in every ``stratum`` to one shard. Return ``stratum``, ``block`` and ``shard``."""
    quota = struct(
        "stratum",
        col("blocks").alias("all"),
        lit(0).cast("long").alias("first"),
        "blocks",
    )
    nodes = strata.agg(sort_array(collect_list(quota)).alias("quotas"))
    nodes = nodes.select(
        lit(0).cast("long").alias("shard"),
        lit(shards).cast("long").alias("shards"),
        "quotas",
    )
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(shuffle_partitions(nodes), "shard")
    leaves = nodes.select("shard", inline("quotas")).filter("blocks > 0")
    slots = leaves.withColumn(
        "slot", explode(sequence("first", col("first") + col("blocks") - 1))
    )
    shift = pmod(xxhash64(lit(seed), "stratum"), col("all"))
    return slots.select(
        "stratum",
        ((col("slot") * BLOCK_STRIDE + shift) % col("all")).alias("block"),
        "shard",
    )


def sample_hypergeometric(
    population: Column, successes: Column, sample_size: Column, key: Column
) -> Column:
    """Sample the number of successes in a draw without replacement, deterministically for a given ``key``.

    Uses the Gumbel-max trick: each outcome's log probability is derived from the previous one and perturbed with
    Gumbel noise. The argmax follows the target distribution exactly.
    """
    mean = sample_size.cast("double") * successes / greatest(population, lit(1))
    half_width = TAIL_SIGMAS * (sqrt(mean) + 1)
    lower_bound = greatest(
        floor(mean - half_width), sample_size + successes - population, lit(0)
    )
    upper_bound = least(ceil(mean + half_width), sample_size, successes)

    def make_state(
        log_weight: Column, best_score: Column, best_outcome: Column
    ) -> Column:
        return struct(
            log_weight.alias("log_weight"),
            best_score.alias("best"),
            best_outcome.alias("choice"),
        )

    def update_state(acc: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, outcome), 12) + 0.5) / 2.0**52
        score = acc.log_weight - log(-log(uniform))
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (sample_size - outcome)
            / (population - successes - sample_size + outcome + 1)
        )
        best_outcome = when(score > acc.best, outcome).otherwise(acc.choice)
        return make_state(
            acc.log_weight + log(pmf_ratio), greatest(score, acc.best), best_outcome
        )

    return aggregate(
        sequence(lower_bound, upper_bound),
        make_state(lit(0.0), lit(-math.inf), lower_bound),
        update_state,
    ).choice


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split nodes into children, sampling each stratum conditional on earlier draws. A leaf is its own right child."""
    left_shards = shiftright("shards", 1)
    total_blocks = aggregate(
        "quotas.blocks", lit(0).cast("long"), lambda total, count: total + count
    )

    def make_state(
        population: Column, remaining_draws: Column, counts: Column
    ) -> Column:
        return struct(
            population.alias("pool"),
            remaining_draws.alias("wanted"),
            counts.alias("counts"),
        )

    def sample_stratum(acc: Column, quota: Column) -> Column:
        key = xxhash64(lit(seed), "shard", "shards", quota.stratum)
        return let(
            sample_hypergeometric(acc.pool, quota.blocks, acc.wanted, key),
            lambda count: make_state(
                acc.pool - quota.blocks,
                acc.wanted - count,
                array_append(acc.counts, count),
            ),
        )

    def get_remaining_quota(quota: Column, count: Column) -> Column:
        return quota.withField("first", quota.first + count).withField(
            "blocks", quota.blocks - count
        )

    def make_node(first_shard: Column, shards: Column, quotas: Column) -> Column:
        return struct(
            first_shard.alias("shard"), shards.alias("shards"), quotas.alias("quotas")
        )

    initial_state = make_state(
        total_blocks,
        floor(total_blocks * left_shards / col("shards")),
        array().cast("array<long>"),
    )
    with_counts = nodes.withColumn(
        "counts", aggregate("quotas", initial_state, sample_stratum).counts
    )
    left_quotas = zip_with(
        "quotas", "counts", lambda quota, count: quota.withField("blocks", count)
    )
    left = make_node(col("shard"), left_shards, left_quotas)
    right = make_node(
        col("shard") + left_shards,
        col("shards") - left_shards,
        zip_with("quotas", "counts", get_remaining_quota),
    )
    return with_counts.select(inline(array(left, right))).filter("shards > 0")


def _row_fingerprint(documents: DataFrame) -> Column:
    """Build a null-safe row hash that identifies duplicate rows. Casting to string makes any column type hashable."""
    values = (
        col(f"`{name.replace('`', '``')}`").cast("string") for name in documents.columns
    )
    digest = xxhash64(*(part for value in values for part in (value.isNull(), value)))
    return concat_ws(":", "doc_id", digest).alias("key")


def _exclusive_cumulative_sum(column: str, window: WindowSpec) -> Column:
    return (
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - col(column)
    ).alias("before")


def _with_targets(sources: DataFrame, volume: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling, redistributing the excess of capped sources."""
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (
            next_estimate := (volume * total_words - capped_words) / uncapped_weight
        ) <= words_per_weight * (1 + 1e-12):
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = next_estimate


def _sample_documents(
    doc_sizes: DataFrame,
    sources: DataFrame,
    whole_documents: bool,
    block_words: int,
    seed: int,
) -> DataFrame:
    """Return one row per sampled document copy, with the ``stratum`` and ``block`` it starts in."""
    sort_key = xxhash64(lit(seed), "doc_id", "size")
    bucketed = doc_sizes.filter("size > 0").withColumns(
        {"lot": sort_key, "lane": shiftright(sort_key, 64 - LANE_BITS)}
    )
    bucket_stats = bucketed.groupBy("source", "lane").agg(F.sum("size").alias("size"))
    bucket_stats = bucket_stats.select(
        "source",
        "lane",
        _exclusive_cumulative_sum("size", Window.partitionBy("source").orderBy("lane")),
    )
    bucket_stats = null_safe_join(bucket_stats, sources, "source", "inner")
    offset_in_bucket = _exclusive_cumulative_sum(
        "size", Window.partitionBy("source", "lane").orderBy("lot", "key", "row")
    )
    doc_offsets = null_safe_join(bucketed, bucket_stats, ["source", "lane"], "inner")
    doc_offsets = doc_offsets.withColumn(
        "before", col("before") + offset_in_bucket
    ).filter("before < quota")

    copy_offsets = sequence("before", col("quota") - 1, "source_size")
    copies = doc_offsets.select("*", posexplode(copy_offsets).alias("copy", "offset"))
    remaining_quota = col("quota") - col("offset")
    return (
        copies.filter(2 * remaining_quota >= col("size")) if whole_documents else copies
    ).select(
        "row",
        "key",
        "size",
        "copy",
        (col("size") if whole_documents else least("size", remaining_quota)).alias(
            "words"
        ),
        xxhash64("lot", "offset").alias("position"),
        "stratum",
        (col("first_block") + floor(col("offset") / block_words)).alias("block"),
    )
