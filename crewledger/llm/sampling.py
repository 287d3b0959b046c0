"""Size-bounded sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

# Pre-filter to about this multiple of the requested rows, plus a small margin, to bound the sort in each task.
OVERSAMPLING_FACTOR = 2
EXTRA_SAMPLE_ROWS = 100


def bounded_sample(df: DataFrame, id_col: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows, ordered by a hash of ``id_col``."""
    row_count = max(df.count(), 1)
    bucket = pmod(xxhash64(id_col), lit(row_count))
    return (
        df.filter(bucket < OVERSAMPLING_FACTOR * limit + EXTRA_SAMPLE_ROWS)
        .orderBy(bucket, id_col)
        .limit(limit)
    )
