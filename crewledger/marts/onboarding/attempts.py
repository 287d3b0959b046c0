"""Qualification quiz attempts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    inline,
    min_by,
    posexplode,
    sort_array,
    struct,
    transform,
)

from crewledger.operators.joins import skew_join, hint_no_broadcast, salted_join
from crewledger.plans.model import model
from crewledger.plans.run import Run
from crewledger.vocabulary import USER_PROJECT_KEY


@model("contributors", "projects", "assignments", table="quiz_attempt_results")
def number_attempts(
    contributors: DataFrame, projects: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Number attempts per quiz within each contributor's array, before the join to projects fans them out."""
    sortable_attempts = transform(
        "quiz_attempts",
        lambda attempt, i: struct(
            attempt.quiz_id, attempt.date_created, i, attempt.alias("attempt")
        ),
    )
    sorted_attempts = contributors.select(
        "user_id", sort_array(sortable_attempts).attempt.alias("attempts")
    )
    first_attempt_index = array_position("attempts.quiz_id", col("attempt.quiz_id")) - 1
    attempts = sorted_attempts.select(
        "*", posexplode("attempts").alias("place", "attempt")
    ).select(
        "user_id",
        "attempt.*",
        (col("place") - first_attempt_index + 1).cast("int").alias("attempt_no"),
    )
    project_quizzes = (
        projects.select("project_id", inline("quizzes"))
        .filter(col("usage_type") == "QUALIFICATION")
        .select("project_id", "quiz_id")
        .distinct()
    )
    first_locales = assignments.groupBy(*USER_PROJECT_KEY).agg(
        min_by("locale_id", "assignment_id").alias("locale_id")
    )
    return skew_join(
        salted_join(attempts, project_quizzes, "quiz_id"),
        hint_no_broadcast(first_locales),
        USER_PROJECT_KEY,
    ).select(
        "user_id",
        "quiz_id",
        "project_id",
        "attempt_no",
        "locale_id",
        "quiz_result",
        "score",
        col("date_created").alias("attempted_at"),
    )


def quiz_attempt_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's numbered qualification quiz attempts, joined to the projects that use the quiz."""
    return Run(spark, source_dir).compute(number_attempts)
