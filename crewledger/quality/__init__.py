"""Data quality checks. Checks only report violations; they never drop rows or fail a job."""
