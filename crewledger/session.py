"""Spark session configuration that the jobs are tuned for. These settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap Arrow batch size: a batch of long strings is held both off-heap and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply each ``DEFAULT_SPARK_CONF`` setting that is not already set on the session."""
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one passed to ``spark-submit`` applies."""
    builder = (
        SparkSession.builder.appName("crewledger")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return apply_default_conf(builder.getOrCreate())
