import math
import random
import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from crewledger.llm.mixing import (
    assign_cyclic_weights,
    assign_blocks_to_shards,
    sample_hypergeometric,
    plan_mix,
)
from crewledger.llm.queries import read_table, source_mix
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    Document,
    generate_text,
    words_of,
)
from tests.support import rows_of


def compute_source_targets(documents: list) -> dict[str | None, float]:
    sizes = Counter()
    for row in documents:
        sizes[row.source] += len(words_of(row.text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            over_cap := [
                source for source in targets if targets[source] > 2 * sizes[source]
            ]
        ):
            return targets | capped
        capped |= {source: 2 * sizes[source] for source in over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


def test_sample_mix_meets_source_targets_and_is_deterministic(
    spark, sample_dir, configure
):
    documents = {row.doc_id: row for row in read_table(spark, sample_dir).collect()}
    targets = compute_source_targets(list(documents.values()))
    mix_df = source_mix(spark, sample_dir)
    sampled_words = Counter()
    rows = mix_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    for row in rows:
        document = documents[row.doc_id]
        assert (row.size, row.target) == (
            len(words_of(document.text)),
            pytest.approx(targets[document.source]),
        )
        assert (
            math.floor(row.target / row.source_size) * row.size
            <= row.taken
            <= 2 * row.size
        )
        sampled_words[document.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)
    assert not re.search(
        "Python|Pandas|Arrow", mix_df._jdf.queryExecution().executedPlan().toString()
    )

    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert rows_of(source_mix(spark, sample_dir)) == Counter(map(tuple, rows))


def test_shards_are_balanced_mixed_and_shuffled(spark):
    rng = random.Random(1)
    rows = [
        Document(n, generate_text(n, rng.randint(5, 15)), source="aaabbc"[n % 6])
        for n in range(6000)
    ]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    weights = spark.createDataFrame(
        [("a", 1), ("b", 3), ("unknown", 9)], "source string, weight int"
    )
    mix = plan_mix(
        documents,
        weights,
        volume=0.8,
        whole_documents=True,
        block_words=50,
        shard_blocks=150,
    )
    shards = defaultdict(list)
    for row in mix.mixed().withColumn("shard", spark_partition_id()).collect():
        assert row[:5] == rows[row.doc_id]
        shards[row.shard].append(row)
    assert len(shards) == mix.shards == 7
    for shard in shards.values():
        assert len(shard) == pytest.approx(0.8 * len(rows) / 7, rel=0.06)
        assert statistics.mean(row.source == "b" for row in shard) == pytest.approx(
            0.75, abs=0.12
        )
        assert (
            {row.source for row in shard[:50]}
            == {row.source for row in shard}
            == {"a", "b"}
        )

    coalesced_rows = (
        mix.mixed(max_partitions=3).select("doc_id", spark_partition_id()).collect()
    )
    assert coalesced_rows == [
        (row.doc_id, shard_id * 3 // 7)
        for shard_id in range(7)
        for row in shards[shard_id]
    ]


def test_assigns_each_block_once_with_uniform_shuffle_variance(spark):
    quotas = {0: 6000, 5: 2999, 7: 1}
    assignments = assign_blocks_to_shards(
        spark.createDataFrame(list(quotas.items()), "stratum long, blocks long"),
        shards=300,
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (stratum, n) for stratum, size in quotas.items() for n in range(size)
    ]
    assert Counter(row.shard for row in assignments) == dict.fromkeys(range(300), 30)
    first_stratum_counts = Counter(
        row.shard for row in assignments if row.stratum == 0
    ).values()
    assert statistics.variance(first_stratum_counts) == pytest.approx(
        30 * 2 / 3 * 1 / 3, rel=0.25
    )


@pytest.mark.parametrize(
    ("population", "marked", "drawn"),
    [(10, 7, 6), (900, 400, 450), (5, 5, 2), (0, 0, 0)],
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, drawn):
    sizes = (lit(size).cast("long") for size in (population, marked, drawn))
    observed = rows_of(
        spark.range(8000).select(sample_hypergeometric(*sizes, col("id")))
    )
    for outcome in range(drawn + 1):
        num_combinations = math.comb(marked, outcome) * math.comb(
            population - marked, drawn - outcome
        )
        expected = 8000 * num_combinations / math.comb(population, drawn)
        assert abs(observed[outcome,] - expected) <= 4 * math.sqrt(expected) + (
            num_combinations > 0
        )


def test_handles_edge_case_rows(odd_documents, no_documents):
    mix = plan_mix(odd_documents, assign_cyclic_weights(odd_documents, (5, 2, 1)))
    usage = mix.usage().collect()
    mixed_df = mix.mixed()
    sampled_words = Counter(
        dict.fromkeys(compute_source_targets(EDGE_CASE_DOCUMENTS), 0)
    )
    assert Counter(row[:2] for row in usage) == Counter(
        (row.doc_id, len(words_of(row.text))) for row in EDGE_CASE_DOCUMENTS
    )
    assert mixed_df.columns == odd_documents.columns
    for row in mixed_df.collect():
        assert any(
            row.doc_id == original.doc_id and (original.text or "").startswith(row.text)
            for original in EDGE_CASE_DOCUMENTS
        )
        sampled_words[row.source] += len(words_of(row.text))
    assert sampled_words == pytest.approx(
        compute_source_targets(EDGE_CASE_DOCUMENTS), abs=0.5
    )
    assert sampled_words.total() == sum(row.taken for row in usage)

    empty_mix = plan_mix(no_documents, assign_cyclic_weights(no_documents, (1,)))
    assert empty_mix.usage().isEmpty() and empty_mix.mixed().isEmpty()
