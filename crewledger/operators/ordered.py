"""Skew-tolerant ``lag`` and ``lead`` for window partitions of any size, including global windows.

A standard window sorts each partition in a single task, which works for all but hot keys. Those are range-partitioned
into balanced segments on the full sort order, so even a burst of rows with the same timestamp is split. A first window
computes the lag or lead within each segment. A second window then combines only the first and last row of each
segment to resolve values across segment boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from crewledger.functions import ColumnOrName
from crewledger.operators.hot_keys import build_hot_key_predicate, shuffle_partitions
from crewledger.operators.layout import range_partition
from crewledger.sources.scratch import materialize


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
    *,
    segment: Column | None = None,
    key_source: DataFrame | None = None,
    where: Column | None = None,
    name: str = "previous",
) -> DataFrame:
    """Add a struct column ``name`` with the previous row's ``columns``, or null for a window partition's first row.

    Args:
        keys: window partition keys; empty for a global window.
        order: sort order within each window partition. Only identical rows may tie.
        segment: an expression known to group rows into small, contiguous segments, such as the day in a series
            of distinct hours. Providing it skips hot key detection and range boundary sampling.
        key_source: hot key detection requires an extra scan of ``rows``. If that is expensive, pass the
            upstream table instead, projected to whichever ``keys`` it contains.
        where: a filter applied to the output. It may reference the ``name`` column.
    """
    window = _SegmentedWindow(
        1, keys, order, columns, lit(True) if where is None else where, name
    )
    return window.add_to(rows, segment, key_source)


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
    *,
    segment: Column | None = None,
    key_source: DataFrame | None = None,
    where: Column | None = None,
    name: str = "next",
) -> DataFrame:
    """Like ``with_previous``, but for the next row."""
    window = _SegmentedWindow(
        -1, keys, order, columns, lit(True) if where is None else where, name
    )
    return window.add_to(rows, segment, key_source)


@dataclass(frozen=True, eq=False)
class _SegmentedWindow:
    offset: int
    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    columns: Sequence[str]
    wanted: Column
    name: str

    def add_to(
        self, rows: DataFrame, segment: Column | None, key_source: DataFrame | None
    ) -> DataFrame:
        if segment is not None:
            return self._by_segment(rows.withColumn("_segment", segment))
        if not self.keys:
            return self._by_range(rows)
        keys_df = rows.select(*self.keys) if key_source is None else key_source
        if (is_hot := build_hot_key_predicate(keys_df, keys_df.columns)) is None:
            return self._by_series(rows)
        hot_key_rows = materialize(rows.filter(is_hot), "hot_series")
        return self._by_series(rows.filter(~is_hot)).unionByName(
            self._by_range(hot_key_rows)
        )

    @property
    def _neighbour(self) -> Column:
        return lag(struct(*self.columns), self.offset)

    def _by_series(self, rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return rows.withColumn(self.name, self._neighbour.over(window)).filter(
            self.wanted
        )

    def _by_range(self, rows: DataFrame) -> DataFrame:
        """Segment by range, breaking ties by row id. Sorting first keeps the ids deterministic across task retries."""
        sort_cols = [*self.keys, *self.order]
        partitioned = range_partition(
            rows.sortWithinPartitions(*sort_cols),
            sort_cols,
            monotonically_increasing_id(),
        )
        segmented = partitioned.withColumn("_segment", spark_partition_id())
        # The window's hash partitioning would assign several segments to some tasks and none to others.
        return self._by_segment(
            segmented.repartitionById(shuffle_partitions(rows), "_segment")
        )

    def _by_segment(self, rows: DataFrame) -> DataFrame:
        segment_window = Window.partitionBy(*self.keys, "_segment").orderBy(*self.order)
        is_segment_end = lead(lit(True), self.offset).over(segment_window).isNull()
        is_unresolved = col(self.name).isNull()
        windowed = rows.withColumns(
            {self.name: self._neighbour.over(segment_window), "_at_cut": is_segment_end}
        )
        windowed = windowed.withColumn(
            "_at_cut", is_unresolved | col("_at_cut")
        ).filter(col("_at_cut") | self.wanted)

        # Co-locate each key's boundary rows. Other rows keep their partition, so range boundaries are sampled only once.
        num_partitions = shuffle_partitions(rows)
        partition_key = when(col("_at_cut"), F.hash("_at_cut", *self.keys)).otherwise(
            spark_partition_id()
        )
        partitioned = windowed.withColumn(
            "_lane", pmod(partition_key, lit(num_partitions))
        ).repartitionById(num_partitions, "_lane")
        boundary_window = Window.partitionBy("_lane", "_at_cut", *self.keys).orderBy(
            *self.order,
            "_segment",
            is_unresolved.desc() if self.offset > 0 else is_unresolved.asc(),
        )
        resolved = partitioned.withColumn(
            self.name, coalesce(self.name, self._neighbour.over(boundary_window))
        )
        return resolved.filter(self.wanted).drop("_segment", "_at_cut", "_lane")
