"""Tiled pairwise comparison within groups, without materializing pairs or loading a whole group into one task."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewledger.operators.hot_keys import shuffle_partitions
from crewledger.operators.joins import skew_join
from crewledger.operators.union import union_by_name


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table | None],
    schema: str,
    *,
    row_id: str,
    block_size: int,
    row_size: Column | None = None,
    few_keys: bool = False,
) -> DataFrame:
    """Apply ``compare`` per tile, covering each pair of left and right rows with equal ``keys`` exactly once.

    For each key, both sides are hash-partitioned on ``row_id`` into blocks of about ``block_size``, measured in rows or
    by the integer ``row_size``. A tile pairs one block from each side, and a hot key's tiles are spread across tasks.
    Set ``few_keys`` only if the number of keys is bounded: it broadcasts the grid sizes, saving one shuffle of the rows.
    """
    combined = union_by_name(
        [
            left.withColumn("_is_left", lit(True)),
            right.withColumn("_is_left", lit(False)),
        ]
    )
    is_left = col("_is_left")
    height = col("_height")
    width = col("_width")
    size = lit(1) if row_size is None else least(row_size, lit(block_size))
    grid_sizes = combined.groupBy(*keys).agg(
        ceil(F.sum(when(is_left, size)) / block_size).alias("_height"),
        ceil(F.sum(when(~is_left, size)) / block_size).alias("_width"),
    )
    grid_row = pmod(xxhash64(row_id), height)
    grid_col = pmod(xxhash64(row_id), width)
    tile_ids = when(
        is_left, sequence(grid_row * width, grid_row * width + width - 1)
    ).otherwise(sequence(grid_col, height * width - 1, width))
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def compare_tile(tile: pa.Table) -> pa.Table:
        sides = tile.filter(tile["_is_left"]), tile.filter(pc.invert(tile["_is_left"]))
        result = compare(*sides) if all(side.num_rows for side in sides) else None
        return empty_result if result is None else result

    grid_sizes = broadcast(grid_sizes.dropna()) if few_keys else grid_sizes.dropna()
    tiled = skew_join(combined, grid_sizes, keys, "inner").withColumn(
        "_tile", explode(tile_ids)
    )
    # An explicit partition count stops AQE from coalescing small but compute-heavy inputs into one task.
    repartitioned = tiled.repartition(shuffle_partitions(combined), *keys, "_tile")
    return repartitioned.groupBy(*keys, "_tile").applyInArrow(compare_tile, schema)
