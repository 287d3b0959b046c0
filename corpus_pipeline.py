"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage and is materialized to the shared directory before the next one
starts. All stages except the last preserve their input columns. Every stage accepts an empty table. Texts are never
truncated, and extra columns pass through unchanged regardless of their names.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from crewledger.llm.credentials import redact_secrets
from crewledger.llm.language import fit_language_model, filter_by_language
from crewledger.llm.minmax_dedup import drop_near_duplicates
from crewledger.llm.mixing import assign_cyclic_weights, plan_mix
from crewledger.llm.packing import assemble_sequences, pack_documents
from crewledger.llm.queries import SOURCE_WEIGHTS, read_table, with_checksums
from crewledger.session import build_session, apply_default_conf
from crewledger.sources.scratch import materialize

log = logging.getLogger(__name__)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages labeled in ``lang``.

    Null texts and texts with no letters are dropped. A null ``lang`` only excludes a row from training. If there are
    no training rows, a warning is logged and all rows are kept. Duplicate rows are treated identically.
    """
    apply_default_conf(spark)
    if (model := fit_language_model(docs)).languages:
        return filter_by_language(docs, model)
    log.warning(
        "No document has both a language and a letter, so none is filtered by language"
    )
    return docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Rows with no words or a null id are kept."""
    apply_default_conf(spark)
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their linked parts, and update ``n_chars``. No rows are dropped; clean rows are unchanged."""
    apply_default_conf(spark)
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole, non-empty documents up to twice to approximate the weight of each source, including null."""
    apply_default_conf(spark)
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), whole_documents=True
    ).mixed()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document copy and return the training sequence segments. A null text yields only the end token."""
    apply_default_conf(spark)
    return with_checksums(pack_documents(docs))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument("source_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the sequences")
    options = parser.parse_args()
    assemble_sequences(run(build_session(), options.source_dir)).write.parquet(
        options.output_dir, compression="zstd"
    )


if __name__ == "__main__":
    main()
