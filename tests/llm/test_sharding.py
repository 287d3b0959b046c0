import math
import subprocess
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, spark_partition_id, when

from crewledger.llm.arrays import splitmix64
from crewledger.llm.queries import document_shards, read_table
from crewledger.llm.sharding import (
    Shard,
    ShardTree,
    assign_shards,
    estimate_rebalance_traffic,
    plan_moves,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, Document
from tests.support import rows_of

HASHES = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
UNEVEN = ShardTree(
    tuple(
        Shard(
            n,
            "north" if n < 7 else "south",
            f"rack {n % 3}",
            1 + n % 4,
            in_service=n != 5,
        )
        for n in range(12)
    )
)


def brute_force_shard(tree: ShardTree, key_hash: int) -> int:
    def mix_hash(value: int) -> int:
        return int(splitmix64(np.array([value % 2**64], np.uint64))[0])

    def get_path(shard: Shard) -> tuple:
        return shard.region, shard.rack, str(shard.number)

    def draw_delay(seed: int, node: tuple) -> float:
        node_hash = mix_hash(seed ^ xxhash.xxh64_intdigest("/".join(node).encode()))
        weight = sum(
            shard.weight
            for shard in tree.shards
            if get_path(shard)[: len(node)] == node
        )
        return -math.log(((node_hash >> 12) + 0.5) / 2**52) / weight

    def pick_in_service_shard(region: str) -> tuple[float, int]:
        seed, total_delay = key_hash, 0.0
        while True:
            total_delay += draw_delay(seed, (region,))
            rack = min(
                (get_path(s)[:2] for s in tree.shards if s.region == region),
                key=lambda n: draw_delay(seed, n),
            )
            shard = min(
                (s for s in tree.shards if get_path(s)[:2] == rack),
                key=lambda s: draw_delay(seed, get_path(s)),
            )
            if shard.in_service:
                return total_delay, shard.number
            seed = mix_hash(seed + 1)

    return min(map(pick_in_service_shard, {shard.region for shard in tree.shards}))[1]


def assert_contiguous_slots(sharded_df) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in sharded_df.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "tree", [UNEVEN, ShardTree.regular(1), ShardTree.regular(33), ShardTree.regular(40)]
)
def test_placement_matches_brute_force_and_is_proportional_to_weights(tree):
    shard_ids = tree.place(HASHES)
    assert shard_ids[:100].tolist() == [
        brute_force_shard(tree, key_hash) for key_hash in HASHES[:100].tolist()
    ]
    weights = np.array([shard.weight * shard.in_service for shard in tree.shards])
    expected = len(HASHES) * weights / weights.sum()
    assert (
        abs(np.bincount(shard_ids, minlength=len(weights)) - expected)
        <= 4 * np.sqrt(expected)
    ).all()
    assert (ShardTree(tree.shards[::-1]).place(HASHES) == shard_ids).all()


def test_adding_shard_moves_rows_only_to_new_shard():
    before = ShardTree.regular(1).place(HASHES[:20_000])
    for num_shards in range(1, 70):
        after = ShardTree.regular(num_shards + 1).place(HASHES[:20_000])
        assert set(after[after != before]) == {num_shards}
        assert (after != before).mean() == pytest.approx(1 / (num_shards + 1), rel=0.25)
        before = after


def test_shard_failure_moves_only_rows_of_failed_shard():
    before = UNEVEN.place(HASHES)
    after = UNEVEN.changed(3, in_service=False).place(HASHES)
    assert ((before != after) == (before == 3)).all()


def test_reweighting_shard_moves_rows_only_along_its_tree_path():
    tree = ShardTree.regular(48)
    before = tree.place(HASHES)
    after = tree.changed(21, weight=3).place(HASHES)
    for size, parent_size in ((16, 48), (4, 16), (1, 4)):
        moved_to_sibling = (before // parent_size == after // parent_size) & (
            before // size != after // size
        )
        assert set(after[moved_to_sibling] // size) == {21 // size}
    assert 21 not in tree.changed(21, weight=0).place(HASHES)


@pytest.mark.parametrize(
    "shards",
    [
        (),
        (Shard(0, "a", "b", 0),),
        (Shard(0, "a", "b"), Shard(0, "a", "c")),
        (Shard(0, "a", "b", math.nan),),
    ],
)
def test_rejects_invalid_shard_tree(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_document_shards_matches_reference_on_sample_table(
    spark, sample_dir, configure
):
    sharded_df = document_shards(spark, sample_dir)
    trees = [ShardTree.regular(40), ShardTree.regular(41)]
    rows_by_id = {row.doc_id: row for row in sharded_df.collect()}
    for document in read_table(spark, sample_dir).collect():
        row, text_bytes = rows_by_id.pop(document.doc_id), document.text.encode()
        key_hash = xxhash.xxh64_intdigest(str(document.doc_id).encode(), seed=42)
        assert (row.size, row.text_crc32, row.law) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
            "key",
        )
        assert [row.shard, row.grown_shard] == [
            brute_force_shard(tree, key_hash) for tree in trees
        ]
    assert not rows_by_id
    assert_contiguous_slots(sharded_df)
    expected = rows_of(sharded_df)
    configure({"spark.sql.shuffle.partitions": "31"})
    assert rows_of(document_shards(spark, sample_dir)) == expected


def test_slot_assignment_spreads_hot_key_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = assign_shards(
        spark.range(45_000).select(when(col("id") % 3 > 0, col("id")).alias("doc_id")),
        UNEVEN,
    )
    assert_contiguous_slots(df)
    task_sizes = Counter(
        row.task
        for row in df.withColumn("task", spark_partition_id()).collect()
        if not row.doc_id
    )
    assert max(task_sizes.values()) < 0.5 * 15_000


def test_write_shards_preserves_edge_case_rows(spark, odd_documents, output_dir):
    manifest_df = write_shards(
        odd_documents.withColumn("hash", create_map(lit(1), lit(2))), UNEVEN, output_dir
    )
    written_df = spark.read.parquet(output_dir)
    assert rows_of(written_df, *Document._fields) == Counter(EDGE_CASE_DOCUMENTS)
    assert set(written_df.columns) == {*odd_documents.columns, "hash", "slot"}
    assert_contiguous_slots(written_df)
    row_counts = Counter(row.shard for row in written_df.collect())
    assert dict(manifest_df.select("shard", "rows").collect()) == {
        n: row_counts[n] for n in range(12) if n != 5
    }


def test_sharding_by_text_colocates_duplicate_texts(spark):
    docs_df = spark.range(300).select(
        col("id").alias("doc_id"), (col("id") % 20).cast("string").alias("text")
    )
    assert (
        assign_shards(docs_df, UNEVEN, key="text")
        .select("text", "shard")
        .distinct()
        .count()
        == 20
    )
    moves_df = plan_moves(docs_df, UNEVEN, UNEVEN.changed(5, in_service=True))
    assert set(rows_of(moves_df, "to_shard")) == {(5,)}


def test_reweighting_within_rack_causes_no_cross_rack_traffic(spark):
    docs_df = spark.range(5000).selectExpr("id AS doc_id", "'é' AS text")
    before = ShardTree.regular(32)
    after = before.changed(4, weight=0.5).changed(5, weight=1.5)
    routes = estimate_rebalance_traffic(docs_df, before, after).collect()
    assert {
        (route.crosses, route.from_shard // 4, route.bytes / route.rows)
        for route in routes
    } == {("shard", 1, 2)}


def test_rebalance_traffic_matches_reference_for_edge_case_rows(
    odd_documents, no_documents
):
    before = ShardTree.regular(1)
    after = ShardTree.regular(24)
    row_counts = Counter()
    byte_counts = Counter()
    for document in EDGE_CASE_DOCUMENTS:
        key_hash = (
            42
            if document.doc_id is None
            else xxhash.xxh64_intdigest(str(document.doc_id).encode(), seed=42)
        )
        if shard := int(after.place(np.array([key_hash], np.uint64))[0]):
            route = (
                0,
                shard,
                "shard" if shard < 4 else "rack" if shard < 16 else "region",
            )
            row_counts[route] += 1
            byte_counts[route] += len((document.text or "").encode())
    expected = Counter(
        (*route, row_counts[route], byte_counts[route]) for route in row_counts
    )
    assert rows_of(estimate_rebalance_traffic(odd_documents, before, after)) == expected
    assert estimate_rebalance_traffic(no_documents, before, after).isEmpty()


def test_empty_input_produces_empty_shards(no_documents, output_dir):
    assert set(rows_of(write_shards(no_documents, UNEVEN, output_dir), "rows")) == {
        (0,)
    }


def test_placement_udf_does_not_require_library_on_executors(monkeypatch):
    captured_udfs = []
    monkeypatch.setattr(
        F, "arrow_udf", lambda _: lambda func: captured_udfs.append(func) or F.abs
    )
    ShardTree.regular(3).shard_of("doc_id")
    script = "import pickle, sys; sys.modules['crewledger'] = None; (place,) = pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(captured_udfs),
        check=True,
    )
