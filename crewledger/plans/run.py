"""Compute and persist models for a given source directory and run time."""

import logging
import posixpath
from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crewledger.operators.union import union_tables
from crewledger.plans.concurrency import run_dag
from crewledger.plans.model import RUN_TIME, Model
from crewledger.quality.report import check_report
from crewledger.sources.files import Journal
from crewledger.sources.inbox import Inbox
from crewledger.sources.raw import Sources
from crewledger.sources.scratch import materialize, new_scratch_path
from crewledger.sources.stored import StoredTable
from crewledger.vocabulary import DEFAULT_RUN_TIME

log = logging.getLogger(__name__)

CHECK_REPORT = "check_report"
FAILING_ROWS = "failing_rows"
PASSED_CHECKS = "passed_checks"

Inputs = Mapping[Model | str, DataFrame]


class Run:
    """Execution context holding the raw sources, output directory and run time.

    If ``output_dir`` is omitted, tables are written to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None = None,
        run_time: datetime = DEFAULT_RUN_TIME,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.output_dir = output_dir or new_scratch_path(spark, "output")
        self.run_time = run_time
        self.sources = Sources(spark, source_dir)

    def at(self, run_time: datetime) -> "Run":
        """Return a run with the same directories and the given run time."""
        return Run(self.spark, self.source_dir, self.output_dir, run_time)

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, posixpath.join(self.output_dir, name))

    def compute(self, target: Model) -> DataFrame:
        """Compute a model from the raw tables without writing any output tables."""
        return _Evaluation(self).rows_of(target)[0]

    def publish(
        self,
        *targets: Model,
        current: Collection[str] = (),
        given: Inputs | None = None,
    ) -> DataFrame:
        """Write the target tables in dependency order, run their checks and return the first target's DataFrame.

        ``current`` names other stored tables that are up to date; these are read instead of recomputed.
        ``given`` provides DataFrames that override raw tables or models.
        """
        published_dfs = _Evaluation(self, targets, current, given).rows_of(*targets)
        run_dag(
            self.spark, {target: () for target in targets if target.checks}, self.check
        )
        return published_dfs[0]

    def check(self, target: Model) -> None:
        """Run a model's checks on its stored table and write the report and any failing rows to companion tables.

        For upserted tables, only partitions changed since the last passing run are checked.
        """
        table = self.table(target.table)
        report_table = table.companion(CHECK_REPORT)
        failing_rows_table = table.companion(FAILING_ROWS)
        passed_checks_log = Journal(
            self.spark, posixpath.join(table.path, PASSED_CHECKS)
        )
        df = table.read(changed_after=(passed_checks_log.last() or {}).get("write", 0))
        report_table.replace(check_report(df, target.checks))
        failure_counts = dict(
            report_table.read()
            .filter("NOT passed")
            .select("check_name", "failures")
            .collect()
        )
        for name, count in failure_counts.items():
            log.warning("%s fails %s %s times", target.table, name, count)
        if violations := {
            rule.name: rule.violations(df)
            for rule in target.checks
            if failure_counts.get(rule.name)
        }:
            failing_rows_table.replace(
                union_tables(violations, source_column="check_name")
            )
            return
        if failing_rows_table.exists():
            failing_rows_table.replace(failing_rows_table.read().filter("false"))
        if (version := table.version()).partitions and not failure_counts:
            passed_checks_log.add({"write": version.last_write})


class _Evaluation:
    """A single evaluation of a set of models and their upstream dependencies.

    Models in ``writes`` are written to their tables and read back. Any other model whose table is written in this
    evaluation, or listed in ``current``, is read from that table. The rest are computed, and materialized to the
    shared scratch directory if they have multiple consumers.
    """

    def __init__(
        self,
        run: Run,
        writes: Collection[Model] = (),
        current: Collection[str] = (),
        given: Inputs | None = None,
    ):
        self._run = run
        self._writer_of = {writer.table: writer for writer in writes}
        self._stored = {*self._writer_of, *current}
        self._needs: dict[Model, list[Model]] = {}
        self._values: dict[Model | str, DataFrame | datetime] = {
            RUN_TIME: run.run_time,
            **(given or {}),
        }
        self._inboxes: dict[str, Inbox] = {}

    def rows_of(self, *targets: Model) -> list[DataFrame]:
        for target in targets:
            self._prepare(target)
        run_dag(self._run.spark, self._needs, self._evaluate)
        return [self._values[target] for target in targets]

    def _prepare(self, model: Model) -> None:
        """Record a model's dependencies and open its raw tables, so a missing column fails before any write."""
        if model in self._needs or model in self._values:
            return
        if self._is_read_back(model):
            self._needs[model] = (
                [self._writer_of[model.table]] if model.table in self._writer_of else []
            )
            return
        self._needs[model] = [
            parent for parent in model.parents if parent not in self._values
        ]
        if model.follows and self._writes(model) and model.follows not in self._inboxes:
            self._inboxes[model.follows] = self._run.sources.inbox(model.follows)
        for dependency in model.reads:
            if isinstance(dependency, Model):
                self._prepare(dependency)
            elif dependency not in self._values:
                self._values[dependency] = self._run.sources.read(dependency)

    def _evaluate(self, model: Model) -> None:
        if self._writes(model):
            self._store(model, self._run.table(model.table))
        if model.table in self._stored:
            self._values[model] = self._run.table(model.table).read()
        elif sum(parents.count(model) for parents in self._needs.values()) > 1:
            self._values[model] = materialize(
                self._derive(model), model.transform.__name__
            )
        else:
            self._values[model] = self._derive(model)

    def _store(self, model: Model, table: StoredTable) -> None:
        if model.follows is None:
            model.store(table, self._derive(model))
            return
        snapshot = self._inboxes[model.follows]
        if (new_df := snapshot.new_for(table)) is not None:
            model.store(
                table,
                self._derive(
                    model,
                    snapshot.rows if model.store is StoredTable.replace else new_df,
                ),
            )
            snapshot.mark_loaded(table)

    def _derive(self, model: Model, source_df: DataFrame | None = None) -> DataFrame:
        inputs = (
            self._values
            if source_df is None
            else {**self._values, model.follows: source_df}
        )
        return model(*(inputs[dependency] for dependency in model.reads))

    def _writes(self, model: Model) -> bool:
        return self._writer_of.get(model.table) is model

    def _is_read_back(self, model: Model) -> bool:
        return model.table in self._stored and not self._writes(model)
