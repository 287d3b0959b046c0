"""Run jobs against a shared output directory and track their status."""

import posixpath
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from crewledger.functions.numbers import or_zero
from crewledger.operators.union import union_by_name, union_tables
from crewledger.plans.concurrency import run_dag
from crewledger.plans.model import Model
from crewledger.plans.run import CHECK_REPORT, Run
from crewledger.sources.files import Journal
from crewledger.sources.stored import StoredTable

RUNNING = "running"
FINISHED = "finished"
FAILED = "failed"


@dataclass(frozen=True, eq=False)
class Job:
    """A group of tables that are refreshed together.

    Attributes:
        reported: the models in the job's report, each mapped to the SQL aggregate for its control total, or None.
        unreported: additional models that the job writes, such as staging tables.
        report_names: the name to report a table under; tables that share a name are aggregated together.
        hourly: whether the job runs at each of a refresh's hourly times instead of at its run time.
    """

    name: str
    reported: Mapping[Model, str | None]
    unreported: Sequence[Model] = ()
    report_names: Mapping[Model, str] = field(default_factory=dict)
    hourly: bool = False

    @property
    def models(self) -> list[Model]:
        return [*self.reported, *self.unreported]

    @property
    def tables(self) -> set[str]:
        return {model.table for model in self.models}

    def reads_from(self, other: "Job") -> bool:
        return other is not self and any(
            _depends_on_any(model, other.tables) for model in self.models
        )


def _depends_on_any(model: Model, tables: Collection[str]) -> bool:
    return any(ancestor.table in tables for ancestor in model.ancestors())


class Warehouse:
    """Orchestrator for jobs that share an output directory.

    A job reads an upstream job's stored tables if that job has finished for the same run time, and otherwise
    recomputes its dependencies from the raw tables. It only ever writes its own tables.
    """

    def __init__(self, run: Run, jobs: Iterable[Job]):
        self._run = run
        self._jobs = {job.name: job for job in jobs}

    def run_job(self, job: Job) -> DataFrame:
        """Rebuild all of a job's tables and return its report."""
        self._execute(job, job.models, self._run)
        return self.report(job)

    def refresh(
        self,
        jobs: Sequence[Job],
        hourly_times: Sequence[datetime] = (),
        force: bool = False,
    ) -> DataFrame:
        """Run the jobs in dependency order and return the union of their reports with a ``job_name`` column.

        Jobs that have already finished for this run time are skipped unless ``force`` is set, so retrying an
        interrupted refresh runs only the remaining jobs.
        """

        def refresh_job(job: Job) -> None:
            run_times = (
                sorted(hourly_times)
                if job.hourly and hourly_times
                else [self._run.run_time]
            )
            if force or not self.has_finished(job, run_times[-1]):
                for run_time in run_times:
                    self._execute(job, job.models, self._run.at(run_time))

        run_dag(
            self._run.spark,
            {job: filter(job.reads_from, jobs) for job in jobs},
            refresh_job,
        )
        return union_tables(
            {job.name: self.report(job) for job in jobs}, source_column="job_name"
        )

    def rebuild(self, tables: Collection[str]) -> list[str]:
        """Rebuild the given tables and all stored downstream tables across jobs, and return the rebuilt table names.

        An affected job that has not finished for this run time is run in full, so its tables share one run time.
        """
        if unknown := set(tables).difference(
            *(job.tables for job in self._jobs.values())
        ):
            raise ValueError(f"No job stores {sorted(unknown)}")
        stale_models: dict[Job, list[Model]] = {}
        for job in self._jobs.values():
            affected = [
                model
                for model in job.models
                if model.table in tables or _depends_on_any(model, tables)
            ]
            if affected and (job.tables.intersection(tables) or self.outcome(job)):
                stale_models[job] = (
                    affected
                    if self.has_finished(job, self._run.run_time)
                    else job.models
                )
        dependencies = {
            job: filter(job.reads_from, stale_models) for job in stale_models
        }
        run_dag(
            self._run.spark,
            dependencies,
            lambda job: self._execute(job, stale_models[job], self._run),
        )
        return [model.table for models in stale_models.values() for model in models]

    def report(self, job: Job) -> DataFrame:
        """Return the report of the job's last finished run.

        The columns are ``table_name``, ``row_count``, ``control_total`` and ``failures`` (the check failure count).
        """
        return self._report_table(job).read()

    def outcome(self, job: Job) -> dict[str, str] | None:
        """Return the ``status`` and ``run_time`` of the job's last attempt, plus the ``error`` if it failed."""
        return self._outcomes(job).last()

    def has_finished(self, job: Job, run_time: datetime) -> bool:
        return self.outcome(job) == {
            "status": FINISHED,
            "run_time": run_time.isoformat(),
        }

    def _execute(self, job: Job, models: Sequence[Model], run: Run) -> None:
        upstream = [
            other
            for other in self._jobs.values()
            if other is job or job.reads_from(other)
        ]
        up_to_date = {
            table
            for other in upstream
            if self.has_finished(other, run.run_time)
            for table in other.tables
        }
        status_log = self._outcomes(job)
        attempt = {"run_time": run.run_time.isoformat()}
        status_log.add({"status": RUNNING, **attempt})
        try:
            run.publish(*models, current=up_to_date)
            self._report_table(job).replace(self._measure(job))
        except Exception as error:
            status_log.add(
                {
                    "status": FAILED,
                    "error": f"{type(error).__name__}: {error}",
                    **attempt,
                }
            )
            raise
        status_log.add({"status": FINISHED, **attempt})

    def _measure(self, job: Job) -> DataFrame:
        metric_dfs = []
        for model, control_sql in job.reported.items():
            table = self._run.table(model.table)
            name_col = lit(job.report_names.get(model, model.table)).alias("table_name")
            total_col = (or_zero(expr(control_sql)) if control_sql else lit(None)).cast(
                "decimal(38,2)"
            )
            summary_df = table.read().agg(
                name_col,
                count("*").alias("row_count"),
                total_col.alias("control_total"),
            )
            metric_dfs.append(summary_df.withColumn("failures", lit(0)))
            if model.checks:
                metric_dfs.append(
                    table.companion(CHECK_REPORT).read().select(name_col, "failures")
                )
        totals = (
            F.sum(column).alias(column)
            for column in ("row_count", "control_total", "failures")
        )
        return union_by_name(metric_dfs).groupBy("table_name").agg(*totals)

    def _report_table(self, job: Job) -> StoredTable:
        return self._run.table(posixpath.join("job_reports", job.name))

    def _outcomes(self, job: Job) -> Journal:
        return Journal(
            self._run.spark, posixpath.join(self._report_table(job).path, "outcomes")
        )
