"""Exports that reshape tables for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, md5, right
from pyspark.sql.types import ArrayType

from crewledger.functions.text import part, remove_substrings
from crewledger.loads.ip_feeds import SIGNAL_COLUMNS
from crewledger.operators.columns import (
    columns_except,
    empty_strings_to_null,
    column_names_of_type,
)
from crewledger.operators.reshape import melt
from crewledger.sources.raw import Sources

PERSONAL_COLUMNS = ("email", "phone", "first_name", "last_name", "payee_code")
MELTED_COLUMNS = (*SIGNAL_COLUMNS, "country_code", "fraud_score", "batch_no")


def contributor_clean_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the non-PII, non-array contributor columns with a prefix, plus hashed or masked contact details.

    The schema is read from the files, so new columns are exported automatically. Empty strings become null.
    """
    contributors_df = empty_strings_to_null(
        Sources(spark, source_dir).read_as_found("contributors")
    )
    domain = part("email", "@", 2)
    return contributors_df.select(
        *columns_except(
            contributors_df,
            [*PERSONAL_COLUMNS, *column_names_of_type(contributors_df, ArrayType)],
            prefix="c_",
        ),
        md5("email").alias("email_hash"),
        length("email").alias("email_length"),
        domain.alias("email_domain"),
        part(domain, ".", -1).alias("email_suffix"),
        right(remove_substrings("phone", " ", "-"), lit(4)).alias("phone_last4"),
    )


def unpivot_ip_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpivot the raw IP quality records, including invalid ones, to one (name, string value) row per signal."""
    id_cols = ["arrival_id", "ip_address"]
    quality_df = (
        Sources(spark, source_dir).read("ip_feed").filter(col("feed_name") == "quality")
    )
    unpivoted_df = melt(quality_df.select(*id_cols, *MELTED_COLUMNS), keep=id_cols)
    return unpivoted_df.select("arrival_id", "field_name", "ip_address", "field_value")
