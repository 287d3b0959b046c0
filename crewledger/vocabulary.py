"""Business definitions shared across jobs: status groups, the business time zone and the default run time."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col

from crewledger.functions.dates import timestamp_ntz_literal, utc_to_local

# Jobs never read the system clock. They take a run time in UTC, which defaults to this value.
DEFAULT_RUN_TIME = datetime(2024, 7, 1)
BUSINESS_TIMEZONE = "America/Los_Angeles"

# Account statuses, from the narrowest group to the widest.
WORKING_STATUSES = ("ACTIVE", "EXPRESS_ACTIVE")
LIVE_STATUSES = (*WORKING_STATUSES, "CONTRACT_PENDING")
REACHABLE_STATUSES = (*LIVE_STATUSES, "REGISTERED", "ON_HOLD")
HIRED_STATUSES = (*WORKING_STATUSES, "SUSPENDED", "TERMINATED")
APPLICANT_STATUSES = (*HIRED_STATUSES, "CONTRACT_PENDING")
STAFF_STATUSES = ("INTERNAL", "PARTNER")
ACCOUNT_STATUSES = (*APPLICANT_STATUSES, "REGISTERED", "ON_HOLD", *STAFF_STATUSES)

# Assignment statuses, grouped by the funnel stage that they imply was reached.
SCREENED_STATUSES = ("QUALIFYING", "EXAM_SCHEDULED", "EXAM_FAILED", "ACTIVE", "REVOKED")
APPLIED_STATUSES = (*SCREENED_STATUSES, "APPLICATION_RECEIVED", "REJECTED")
ASSIGNMENT_STATUSES = (*APPLIED_STATUSES, "REGISTERED")

# Sort order of the status log. Timestamps have second precision and often tie, so change_id is the tiebreaker.
LOG_ORDER_COLUMNS = ("date_created", "change_id")

# Join keys for the two grains that most tables share.
USER_PROJECT_KEY = ("user_id", "project_id")
USER_PROJECT_LOCALE_KEY = (*USER_PROJECT_KEY, "locale_id")


def to_business_time(run_time: datetime) -> Column:
    """Convert a UTC run time to the business time zone, as used in load timestamps."""
    return utc_to_local(timestamp_ntz_literal(run_time), BUSINESS_TIMEZONE)


def has_account_status(*statuses: str) -> Column:
    return col("user_status").isin(*statuses)


def has_assignment_status(*statuses: str) -> Column:
    return col("assignment_status").isin(*statuses)


def is_malicious() -> Column:
    """True for an account terminated as malicious; never null."""
    return has_account_status("TERMINATED") & col("termination_reason").eqNullSafe(
        "MALICIOUSNESS"
    )


def is_paid() -> Column:
    return col("invoice_status") == "PAID"


def is_enabled() -> Column:
    return col("project_status") == "ENABLED"
