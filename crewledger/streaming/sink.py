"""Exactly-once streaming sink for stored tables."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame

from crewledger.sources.stored import StoredTable

BatchWriter = Callable[[StoredTable, DataFrame, int | None], None]


def write_stream_to_table(
    table: StoredTable,
    stream_df: DataFrame,
    write_batch: BatchWriter,
    interval: str | None = None,
) -> DataFrame:
    """Call ``write_batch`` with each micro-batch and its batch ID, and return the table when the stream terminates.

    Spark replays the last batch on restart. Unless it is already idempotent, ``write_batch`` must pass the batch ID
    as the table's ``delivery``. The checkpoint is stored in the table's directory, as neither is usable alone.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream_df.writeStream.option(
            "checkpointLocation", posixpath.join(table.path, "stream_checkpoint")
        )
        .foreachBatch(lambda batch_df, batch_id: write_batch(table, batch_df, batch_id))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        write_batch(table, table.spark.createDataFrame([], stream_df.schema), None)
    return table.read()
