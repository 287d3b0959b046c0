"""Detection of new and changed input files for incremental loads, by path, size and modification time."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, pmod, unix_millis, xxhash64

from crewledger.sources.footers import file_metadata
from crewledger.sources.scratch import materialize
from crewledger.sources.stored import StoredTable

LOADED_FILES = "loaded_files"
# Files are hashed into this many buckets, which bounds the new-file metadata collected to the driver.
BUCKETS = 2**16


@dataclass(frozen=True)
class Inbox:
    """A point-in-time listing of a raw table's ``files``, together with its ``rows``."""

    files: DataFrame
    rows: DataFrame

    def new_for(self, table: StoredTable) -> DataFrame | None:
        """Return rows from files added or modified since ``table`` was last loaded, or None if there are no such files.

        The scan is pruned to the hash buckets and modification time range of those files.
        A semi join then removes rows from the few other files that pass this filter.
        """
        loaded_files = table.companion(LOADED_FILES)
        if not loaded_files.exists():
            return self.rows
        new_files = materialize(self.files.subtract(loaded_files.read()), "new_files")
        mtime, bucket = _time_and_bucket(col)
        min_mtime, max_mtime, buckets = new_files.agg(
            F.min(mtime), F.max(mtime), collect_set(bucket)
        ).first()
        if not buckets:
            return None
        mtime, bucket = _time_and_bucket(col("_metadata").getField)
        candidates = self.rows.filter(
            mtime.between(min_mtime, max_mtime) & bucket.isin(buckets)
        )
        new_hashes = new_files.select(xxhash64(*new_files.columns).alias("_file"))
        return (
            candidates.withColumn("_file", xxhash64(*file_metadata()))
            .join(new_hashes, "_file", "left_semi")
            .drop("_file")
        )

    def mark_loaded(self, table: StoredTable) -> None:
        """Call after committing the rows. A failure in between replays them, so the load must be idempotent."""
        table.companion(LOADED_FILES).replace(self.files.hint("rebalance"))


def _time_and_bucket(
    get_metadata_col: Callable[[str], Column],
) -> tuple[Column, Column]:
    mtime = unix_millis(get_metadata_col("file_modification_time"))
    return mtime, pmod(xxhash64(mtime, get_metadata_col("file_size")), BUCKETS)
