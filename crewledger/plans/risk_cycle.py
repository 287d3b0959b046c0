"""Recurring refresh of the IP address labels and the contributor dimension, which have a circular dependency.

The labels compare each address with the home country in the dimension, and the dimension aggregates the labels. To
break the cycle, the labels read the previous run's dimension. Each run therefore writes its tables to its own
directory, ``risk_runs/<run date>``, so a rerun reads the same previous snapshot.
"""

import posixpath
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crewledger.functions.dates import timestamp_ntz_literal
from crewledger.functions.numbers import or_zero
from crewledger.loads.ip_feeds import current_ratings, screen_ratings
from crewledger.marts.dimensions.contributors import describe_contributors
from crewledger.marts.fraud.logins import (
    claimed_countries,
    profile_addresses,
    rate_logins,
)
from crewledger.marts.fraud.summary import summarise_visits
from crewledger.plans.run import Run
from crewledger.sources.files import Folder
from crewledger.sources.stored import StoredTable
from crewledger.vocabulary import DEFAULT_RUN_TIME

RISK_RUNS = "risk_runs"
# These tables are filtered to rows created before the run time.
INCREMENTAL_TABLES = ("contributors", "activity_log", "invoices")
FULL_LOAD_TABLES = ("lookups", "assignments")
REPORT_COLUMNS = (
    "country",
    "last_login",
    "ips_45d",
    "amount_45d",
    "high_risk_rows",
    "review_rows",
    "review_reasons",
)


def risk_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    feed_dir: str | None = None,
) -> DataFrame:
    """Load new IP ratings, rebuild the logins, labels and dimension, and return risk metrics per contributor.

    Users missing from the previous run have no home country yet; on the first run, this applies to all users. Vendor
    files can be read from a separate ``feed_dir``. Only the latest run can be rerun, because the ratings have been
    updated since any earlier one.
    """
    run = Run(spark, source_dir, output_dir, run_time)
    run_date = run_time.date()
    inputs = {
        name: run.sources.read(name)
        for name in (*INCREMENTAL_TABLES, *FULL_LOAD_TABLES)
    }
    inputs |= {
        name: inputs[name].filter(col("date_created") < timestamp_ntz_literal(run_time))
        for name in INCREMENTAL_TABLES
    }
    previous_dim = _previous_dimension(run)
    home_countries = claimed_countries(
        previous_dim.read() if previous_dim else inputs["contributors"].filter("false")
    )
    ratings = Run(spark, feed_dir or source_dir, run.output_dir, run_time).publish(
        screen_ratings
    )

    dated_run = Run(
        spark,
        source_dir,
        posixpath.join(run.output_dir, RISK_RUNS, str(run_date)),
        run_time,
    )
    overrides = {**inputs, claimed_countries: home_countries, current_ratings: ratings}
    # Visits do not depend on ratings, so publishing them as a separate table lets them build in parallel with logins.
    dimension = dated_run.publish(
        describe_contributors,
        profile_addresses,
        rate_logins,
        summarise_visits,
        given=overrides,
    )
    recent_counts = (
        dated_run.table(profile_addresses.table)
        .read()
        .filter("recency = 'Recent'")
        .groupBy("user_id")
        .count()
    )
    return dimension.join(recent_counts, "user_id", "left").select(
        lit(run_date).alias("run_date"),
        "user_id",
        *REPORT_COLUMNS,
        or_zero("count").alias("recent_rows"),
    )


def _previous_dimension(run: Run) -> StoredTable | None:
    """Return the contributor dimension from the latest earlier run date that wrote one, or None."""
    current_run_date = str(run.run_time.date())
    for run_date in reversed(
        Folder(run.spark, posixpath.join(run.output_dir, RISK_RUNS)).names()
    ):
        dimension = run.table(
            posixpath.join(RISK_RUNS, run_date, describe_contributors.table)
        )
        if run_date != current_run_date and dimension.exists():
            if run_date > current_run_date:
                raise ValueError(
                    f"{run.output_dir} already holds the run of {run_date}"
                )
            return dimension
    return None
