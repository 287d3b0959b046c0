"""Use Spark's event log to find skewed stages, where one task reads a large share of the shuffled rows.

Usage: python -m tools.task_balance SOURCE_DIR [NAME_REGEX]

Broadcast and skew thresholds are scaled down with the data so that query plans match those of a large run:
only the lookup tables are small enough to broadcast. Prints each query's runtime, shuffled rows and skewed stages.
"""

import json
import logging
import re
import sys
import tempfile
import threading
import time
from collections import defaultdict
from pathlib import Path

from crewledger.catalog import all_queries
from crewledger.session import build_session

MIN_TASK_ROWS = 60_000
MAX_TASK_SHARE = 0.12
QUERY_SECONDS = 150


def run_queries(source_dir: str, pattern: str, temp_dir: Path) -> dict[str, float]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(temp_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.maxPlanStringLength": "100",
        "spark.sql.shuffle.partitions": "48",
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.files.minPartitionNum": "16",
        "spark.sql.autoBroadcastJoinThreshold": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    }
    spark = build_session("local[8]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    logging.getLogger("crewledger").setLevel(logging.ERROR)
    timings = {}
    for name, query in all_queries().items():
        if re.search(pattern, name):
            spark.sparkContext.setLocalProperty("query.name", name)
            watchdog = threading.Timer(QUERY_SECONDS, spark.sparkContext.cancelAllJobs)
            start_time = time.time()
            watchdog.start()
            try:
                query(spark, source_dir).write.format("noop").mode("append").save()
            except Exception as error:
                print(name, "FAILED", str(error)[:200], flush=True)
            watchdog.cancel()
            timings[name] = time.time() - start_time
    spark.stop()
    return timings


def main(source_dir: str, pattern: str = ".") -> None:
    temp_dir = Path(tempfile.mkdtemp(prefix="run-"))
    timings = run_queries(source_dir, pattern, temp_dir)
    stages = defaultdict(list)
    operators = {}
    task_row_counts = defaultdict(list)
    for line in next(temp_dir.glob("local-*")).open():
        if line.startswith('{"Event":"SparkListenerStageSubmitted"'):
            event = json.loads(line)
            stage = event["Stage Info"]
            stages[event["Properties"].get("query.name")].append(stage["Stage ID"])
            scopes = {
                json.loads(rdd["Scope"])["name"].split()[0]
                for rdd in stage["RDD Info"]
                if "Scope" in rdd
            }
            operators[stage["Stage ID"]] = ",".join(sorted(scopes))
        elif line.startswith('{"Event":"SparkListenerTaskEnd"') and "Task Metrics" in (
            event := json.loads(line)
        ):
            task_row_counts[event["Stage ID"]].append(
                event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )
    for name, seconds in timings.items():
        shuffled_rows = sum(sum(task_row_counts[stage]) for stage in stages[name])
        print(f"{name} {seconds:.1f}s {shuffled_rows / 1e6:.1f}M")
        for position, stage in enumerate(stages[name], start=1):
            row_counts = task_row_counts[stage]
            if (
                row_counts
                and max(row_counts) > MIN_TASK_ROWS
                and max(row_counts) > MAX_TASK_SHARE * sum(row_counts)
            ):
                skew_summary = f"{max(row_counts)} of {sum(row_counts)} rows in one of {len(row_counts)} tasks"
                print(
                    f"  UNEVEN {name} stage {position}/{len(stages[name])}: {skew_summary} ({operators[stage]})"
                )


if __name__ == "__main__":
    main(*sys.argv[1:])
