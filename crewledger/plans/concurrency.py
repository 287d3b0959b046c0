"""Concurrent submission of independent Spark actions, so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from graphlib import TopologicalSorter
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Step = TypeVar("Step", bound=Hashable)

MAX_CONCURRENT_STEPS = 8


def run_dag(
    spark: SparkSession,
    dependencies: Mapping[Step, Iterable[Step]],
    run_step: Callable[[Step], None],
) -> None:
    """Call ``run_step`` for each step once its dependencies have completed. No new steps start after a failure."""
    sorter = TopologicalSorter(dependencies)
    sorter.prepare()
    running: dict[Future[None], Step] = {}
    pool = ThreadPoolExecutor(MAX_CONCURRENT_STEPS)
    try:
        while sorter.is_active():
            for step in sorter.get_ready():
                running[
                    pool.submit(inheritable_thread_target(spark)(run_step), step)
                ] = step
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                future.result()
                sorter.done(running.pop(future))
    finally:
        pool.shutdown(cancel_futures=True)
