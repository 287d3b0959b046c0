"""Range partitioning with boundaries derived from the data."""

import json
import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    when,
)

from crewledger.functions import ColumnOrName, as_column

MIN_KEY = -(2**63)
# A range may always hold this fraction of the table's rows, which limits the partition count of very large tables.
MIN_FRACTION = 1 / 8192
# Allowed relative error in the size of the ranges produced by a split.
TOLERANCE = 0.05


@dataclass(frozen=True)
class KeyRanges:
    """Range partitions of an integer key, each identified by its lower bound. Null is treated as the lowest key.

    A table starts as one range. A range that exceeds ``max_rows`` is split at its quantiles into half-full ranges,
    so dense and sparse keys give ranges of the same size, and monotonically increasing keys only affect the last range.
    """

    key: ColumnOrName
    max_rows: int = 100_000

    def start_of_range(self, lower_bounds: Iterable[int | str]) -> Column:
        """Return the greatest lower bound that does not exceed each row's key, using binary search."""
        sorted_bounds = sorted({MIN_KEY, *map(int, lower_bounds)})
        if len(sorted_bounds) == 1:
            return lit(MIN_KEY)
        bounds_array = from_json(lit(json.dumps(sorted_bounds)), "array<bigint>")
        steps = lit(
            [2**power for power in reversed(range(len(sorted_bounds).bit_length()))]
        )

        def advance(index: Column, step: Column) -> Column:
            return when(
                get(bounds_array, index + step) <= self._number(), index + step
            ).otherwise(index)

        return get(bounds_array, aggregate(steps, lit(0), advance))

    def split(
        self, df: DataFrame, lower_bounds: Iterable[str], table_rows: int
    ) -> dict[str, int]:
        """Split oversized ranges and return estimated row counts by lower bound. ``df`` must hold complete ranges."""
        limit = max(self.max_rows, table_rows * MIN_FRACTION)
        keys = df.select(self._number(), self.start_of_range(lower_bounds)).toDF(
            "key", "start"
        )
        stats = keys.groupBy("start").agg(count("*"), F.max("key")).collect()
        sizes = Counter({start: size for start, size, _ in stats})
        max_keys = {row[0]: row[2] for row in stats}
        oversized, split_points, cumulative_rows = (
            sorted(start for start in sizes if sizes[start] > limit),
            [],
            0,
        )
        for start in oversized:
            num_splits = math.ceil(2 * sizes[start] / limit)
            split_points += [
                (cumulative_rows + i * sizes[start] // num_splits, start)
                for i in range(1, num_splits)
            ]
            cumulative_rows, sizes[start] = cumulative_rows + sizes[start], math.ceil(
                sizes[start] / num_splits
            )
        if split_points:
            probabilities = [rank / cumulative_rows for rank, _ in split_points]
            relative_error = TOLERANCE * limit / 4 / cumulative_rows
            bounds = keys.filter(col("start").isin(oversized)).approxQuantile(
                "key", probabilities, relative_error
            )
            split_sizes = dict(sizes)
            for bound, (_, start) in zip(bounds, split_points, strict=True):
                # Quantiles are approximate floats; clamp them so they cannot fall in a range that is not being rewritten.
                sizes[min(max(int(bound), start), max_keys[start])] += split_sizes[
                    start
                ]
        return {str(start): size for start, size in sizes.items()}

    def _number(self) -> Column:
        return coalesce(as_column(self.key).cast("bigint"), lit(MIN_KEY))
