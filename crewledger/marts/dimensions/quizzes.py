"""The quiz and question dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, inline

from crewledger.operators.joins import left_join_skewed_right, salted_join
from crewledger.plans.model import model
from crewledger.plans.run import Run
from crewledger.sources.scratch import materialize

QUESTION_COLUMNS = ("question_id", "question_text")


@model("projects", table="quiz_question_dim")
def link_questions(projects: DataFrame) -> DataFrame:
    """Link questions to quizzes, either directly by ``quiz_id`` or through an ``item_id``.

    A single join with an OR condition would compare every quiz with every question, so the two paths are unioned.
    Shared quizzes and questions repeat across projects, so both are deduplicated before joining.
    """
    quizzes = projects.select(inline("quizzes")).filter(col("quiz_id").isNotNull())
    questions = projects.select(inline("questions")).filter(
        col("question_id").isNotNull()
    )

    quiz_items = quizzes.select(
        "quiz_id", explode("item_ids").alias("item_id")
    ).distinct()
    item_links = salted_join(
        questions.select("item_id", *QUESTION_COLUMNS).distinct(), quiz_items, "item_id"
    ).drop("item_id")
    links = materialize(
        questions.select("quiz_id", *QUESTION_COLUMNS)
        .unionByName(item_links)
        .distinct(),
        "quiz_links",
    )
    return left_join_skewed_right(
        quizzes.select("quiz_id", "quiz_title").distinct(), links, "quiz_id"
    )


def quiz_question_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return quizzes with their questions, whether linked directly or through a shared question item."""
    return Run(spark, source_dir).compute(link_questions)
