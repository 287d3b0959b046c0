"""Recomputing shuffle files after an executor failure must not change query results."""

from collections import Counter

import pytest

from crewledger.llm import queries
from tests.support import simulate_shuffle_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_neighbours,
        queries.packed_pieces,
        queries.source_mix,
        queries.document_shards,
        queries.token_alignment_report,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, sample_dir, tmp_path, configure, query
):
    for table in ("documents", "embeddings"):
        queries.read_table(spark, sample_dir, table).repartition(4).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    result_rdd = query(spark, str(tmp_path)).rdd
    expected = Counter(result_rdd.collect())
    simulate_shuffle_loss(spark, result_rdd._jrdd.rdd())
    assert Counter(result_rdd.collect()) == expected
