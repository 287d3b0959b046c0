"""Sharding by hierarchical weighted rendezvous hashing, after CRUSH (Weil, Brandt, Miller and Maltzahn, 2006).

A key is routed to a region, then a rack, then a shard. At each level, every child draws an exponential waiting time
from a hash of the key and its own name, divided by its weight, and the child with the shortest time is selected. A
child's draws are independent of its siblings, so reweighting only moves keys into, out of or within the subtrees whose
weight changed.

An out-of-service shard keeps its weight in the tree but rejects the keys routed to it. On retry, its region adds a new
draw to its waiting time, while the other regions' times are unchanged. This keeps the distribution proportional to the
in-service weights, and enabling or disabling a shard only moves keys to or from that shard.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import attrgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from crewledger.functions import ColumnOrName, as_column, column_named
from crewledger.llm.arrays import splitmix64
from crewledger.operators.hot_keys import build_hot_key_predicate, shuffle_partitions
from crewledger.operators.layout import file_position_hash
from crewledger.sources.scratch import materialize

TOPOLOGY_LEVELS = ("region", "rack", "number")
REJECTED = -1
# A shard's rows are numbered in buckets, with roughly this many buckets per shuffle partition.
BUCKETS_PER_PARTITION = 16


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Racks in different regions may have the same name."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    in_service: bool = True


@dataclass(frozen=True)
class ShardTree:
    """A region/rack/shard topology. A node's weight is the sum of its shards' weights; shard order does not matter."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        valid_numbers = {
            shard.number
            for shard in self.shards
            if shard.number >= 0 and 0 <= shard.weight < math.inf
        }
        if len(valid_numbers) < len(self.shards):
            raise ValueError(
                "Shards need distinct numbers and finite weights, neither of them negative"
            )
        if not any(shard.in_service and shard.weight for shard in self.shards):
            raise ValueError("No shard with a weight is in service")

    @classmethod
    def regular(
        cls, num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 4
    ) -> "ShardTree":
        """Build equal-weight shards 0 to ``num_shards - 1``, padding the last region with out-of-service spares."""
        region_size = shards_per_rack * racks_per_region
        return cls(
            tuple(
                Shard(
                    number,
                    str(number // region_size),
                    str(number // shards_per_rack),
                    in_service=number < num_shards,
                )
                for number in range(math.ceil(num_shards / region_size) * region_size)
            )
        )

    def changed(self, number: int, **changes: Any) -> "ShardTree":
        """Return a copy of the tree with one shard's ``weight`` or ``in_service`` updated."""
        shards = {shard.number: shard for shard in self.shards}
        return ShardTree(
            tuple({**shards, number: replace(shards[number], **changes)}.values())
        )

    def shard_of(self, key: ColumnOrName) -> Column:
        """Return the shard number for ``key``.

        Keys are hashed as strings, so an id maps to the same shard regardless of integer width. Null is a valid key.
        """
        root = self._root()

        @arrow_udf("int")
        def hash_to_shard(hashes: pa.Array) -> pa.Array:
            return pa.array(root.place(hashes.to_numpy().view(np.uint64)))

        # Make the column non-nullable, or a join on it adds a null check that runs in a second Python worker per task.
        return coalesce(hash_to_shard(_hash_key(key)), lit(REJECTED))

    def place(self, hashes: np.ndarray) -> np.ndarray:
        """Map unsigned 64-bit hashes to shard numbers."""
        return self._root().place(hashes)

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per in-service ``shard`` with its ``region``, ``rack`` and ``weight``."""
        rows = [
            (shard.number, shard.region, shard.rack, float(shard.weight))
            for shard in self.shards
            if shard.in_service
        ]
        return spark.createDataFrame(
            rows, "shard int, region string, rack string, weight double"
        )

    def _root(self) -> "_Node":
        return _Node.over([shard for shard in self.shards if shard.weight])


class _Node(NamedTuple):
    """A root, region or rack node with its children's seeds and weights. A leaf is a shard number or ``REJECTED``."""

    seeds: np.ndarray
    weights: np.ndarray
    children: list["_Node | int"]

    @classmethod
    def over(cls, shards: Sequence[Shard], path: tuple[str, ...] = ()) -> "_Node | int":
        if len(path) == len(TOPOLOGY_LEVELS):
            return shards[0].number if shards[0].in_service else REJECTED
        get_name = attrgetter(TOPOLOGY_LEVELS[len(path)])
        shards_by_path = {
            (*path, str(name)): list(group)
            for name, group in groupby(sorted(shards, key=get_name), get_name)
        }
        return cls(
            np.array(
                [
                    xxhash.xxh64_intdigest("/".join(child_path).encode())
                    for child_path in shards_by_path
                ],
                np.uint64,
            ),
            np.array(
                [
                    math.fsum(shard.weight for shard in group)
                    for group in shards_by_path.values()
                ]
            ),
            [
                cls.over(group, child_path)
                for child_path, group in shards_by_path.items()
            ],
        )

    def place(self, hashes: np.ndarray) -> np.ndarray:
        """Route each hash from the root, retrying until it reaches an in-service shard."""
        region_hashes = np.repeat(hashes[:, None], len(self.children), axis=1)
        wait_times = _sample_exponential(region_hashes, self.seeds) / self.weights
        assignments = np.full(len(hashes), REJECTED, np.int32)
        pending = np.arange(len(hashes))
        while len(pending):
            regions = wait_times[pending].argmin(axis=1)
            assignments[pending] = self.hand_down(
                region_hashes[pending, regions], regions
            )
            is_rejected = assignments[pending] == REJECTED
            pending = pending[is_rejected]
            regions = regions[is_rejected]
            region_hashes[pending, regions] = splitmix64(
                region_hashes[pending, regions] + np.uint64(1)
            )
            wait_times[pending, regions] += (
                _sample_exponential(
                    region_hashes[pending, regions], self.seeds[regions]
                )
                / self.weights[regions]
            )
        return assignments

    def descend(self, hashes: np.ndarray) -> np.ndarray:
        return self.hand_down(
            hashes,
            (_sample_exponential(hashes[:, None], self.seeds) / self.weights).argmin(
                axis=1
            ),
        )

    def hand_down(self, hashes: np.ndarray, child_indices: np.ndarray) -> np.ndarray:
        leaves = np.empty(len(hashes), np.int32)
        for child_index in np.unique(child_indices):
            child = self.children[child_index]
            mask = child_indices == child_index
            leaves[mask] = (
                child.descend(hashes[mask]) if isinstance(child, _Node) else child
            )
        return leaves


def _sample_exponential(hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Derive deterministic exponential samples with mean 1 from the hashes and seeds."""
    return -np.log(((splitmix64(hashes ^ seeds) >> 12) + 0.5) / 2**52)


def _hash_key(key: ColumnOrName) -> Column:
    return xxhash64(as_column(key).cast("string"))


def assign_shards(
    documents: DataFrame,
    tree: ShardTree,
    key: ColumnOrName = "doc_id",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add or replace each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    The shard depends only on the key and the tree; ``key="text"`` co-locates identical texts. Slots are ordered by key
    hash, so each shard is in pseudorandom order. Rows with the same key, including null, share a shard and get distinct
    slots, ordered by the tie-breaker columns ``ties`` unless the key is too hot for one task. No other column is
    inspected, so null, empty and long texts pass through unchanged. Empty input returns an empty result.
    """
    row = struct(*map(column_named, documents.drop("shard", "slot").columns))
    sharded = documents.select(
        row.alias("row"),
        _hash_key(key).alias("hash"),
        tree.shard_of(key).alias("shard"),
    )
    bucket_hash = col("hash")
    if (is_hot := build_hot_key_predicate(sharded, ["hash"])) is not None:
        sharded = materialize(sharded, "placed_rows")
        bucket_hash = when(is_hot, file_position_hash()).otherwise(bucket_hash)

    # Buckets are hash ranges, so the bucket count does not affect the slots. The count is bounded by configuration.
    buckets_per_shard = (
        BUCKETS_PER_PARTITION * shuffle_partitions(documents) // len(tree.shards)
    )
    sharded = sharded.withColumn(
        "lot", shiftright(bucket_hash, 63 - buckets_per_shard.bit_length())
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lot")
    ) - col("count")
    bucket_offsets = (
        sharded.groupBy("shard", "lot")
        .count()
        .select("shard", "lot", preceding_rows.alias("first_slot"))
    )

    bucket_window = Window.partitionBy("shard", "lot").orderBy(
        "hash", *(col("row")[name] for name in ties)
    )
    slot = col("first_slot") + row_number().over(bucket_window) - 1
    return sharded.join(broadcast(bucket_offsets), ["shard", "lot"]).select(
        "row.*", "shard", slot.alias("slot")
    )


def plan_moves(
    documents: DataFrame,
    old_tree: ShardTree,
    new_tree: ShardTree,
    key: ColumnOrName = "doc_id",
) -> DataFrame:
    """Return the rows that change shard between the trees, with ``from_shard`` and ``to_shard`` added or replaced."""
    routes = documents.withColumns(
        {"from_shard": old_tree.shard_of(key), "to_shard": new_tree.shard_of(key)}
    )
    return routes.filter("from_shard != to_shard")


def estimate_rebalance_traffic(
    documents: DataFrame,
    old_tree: ShardTree,
    new_tree: ShardTree,
    key: ColumnOrName = "doc_id",
) -> DataFrame:
    """Estimate the rebalance traffic for each ``from_shard`` and ``to_shard`` pair with rows to move.

    Returns the number of ``rows``, the UTF-8 ``bytes`` of their ``text``, and the highest topology level the route
    ``crosses``: ``region``, ``rack`` or ``shard``. Null text counts as zero bytes, duplicate rows are all counted, and
    empty input returns an empty result.
    """
    size = coalesce(octet_length("text"), lit(0))
    routes = plan_moves(documents, old_tree, new_tree, key).groupBy(
        "from_shard", "to_shard"
    )
    routes = routes.agg(count("*").alias("rows"), F.sum(size).alias("bytes"))
    for side, tree in (("from", old_tree), ("to", new_tree)):
        shards = tree.as_frame(documents.sparkSession)
        routes = routes.join(
            shards.toDF(*(f"{side}_{name}" for name in shards.columns)), f"{side}_shard"
        )
    crossed_levels = (
        when(col(f"from_{level}") != col(f"to_{level}"), level)
        for level in ("region", "rack", "shard")
    )
    return routes.select(
        "from_shard",
        "to_shard",
        coalesce(*crossed_levels).alias("crosses"),
        "rows",
        "bytes",
    )


def write_shards(
    documents: DataFrame, tree: ShardTree, path: str, key: ColumnOrName = "doc_id"
) -> DataFrame:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned as ``shard=<number>``.

    Returns the manifest: each in-service shard with its ``region``, ``rack``, ``weight`` and number of ``rows``.
    """
    spark = documents.sparkSession
    sharded = assign_shards(documents, tree, key)
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
    row_counts = (
        spark.read.schema(sharded.schema)
        .parquet(path)
        .groupBy("shard")
        .agg(count("*").alias("rows"))
    )
    return tree.as_frame(spark).join(row_counts, "shard", "left").fillna({"rows": 0})
