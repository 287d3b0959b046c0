"""The locale dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crewledger.marts.lookups import locales, filter_by_kind
from crewledger.plans.model import model
from crewledger.plans.run import Run


@model("lookups", table="locale_dim")
def describe_locales(lookups: DataFrame) -> DataFrame:
    """Build the locale dimension, excluding locales with an unknown language or country."""
    languages = filter_by_kind(lookups, "language").select(
        col("code").alias("language_code"), col("display_name").alias("language_name")
    )
    countries = filter_by_kind(lookups, "country").select(
        col("code").alias("country_code"),
        col("code_3").alias("country_3"),
        col("display_name").alias("country_name"),
    )
    return (
        locales(lookups)
        .withColumnRenamed("locale_country", "country_code")
        .join(languages, "language_code")
        .join(countries, "country_code")
        .select(
            "locale_id",
            "locale_code",
            "locale_name",
            *languages.columns,
            *countries.columns
        )
    )


def locale_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each locale with its language and country names."""
    return Run(spark, source_dir).compute(describe_locales)
