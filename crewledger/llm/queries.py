"""Queries that run the corpus operators with production settings on the full tables in a source directory."""

import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, crc32, length, lit, sha2

from crewledger.llm import credentials, personal_data
from crewledger.llm.alignment import link_tokens
from crewledger.llm.columns import in_fold
from crewledger.llm.embedding_dedup import find_duplicate_vectors
from crewledger.llm.language import fit_language_model, identify_languages
from crewledger.llm.lattice import read_piece_weights, score_documents
from crewledger.llm.minmax_dedup import find_near_duplicates
from crewledger.llm.mixing import assign_cyclic_weights, plan_mix
from crewledger.llm.neighbours import find_nearest_neighbours
from crewledger.llm.packing import pack_documents
from crewledger.llm.sharding import ShardTree, assign_shards
from crewledger.llm.spans import count_spans_of_kind, format_spans
from crewledger.llm.toxicity import fit_toxicity_model, score_toxicity
from crewledger.session import apply_default_conf

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_SAMPLE_INTERVAL = 20
NUM_SHARDS = 40
# Storage overhead per document, in addition to its text.
RECORD_BYTES = 16


def read_table(
    spark: SparkSession, source_dir: str, table: str = "documents"
) -> DataFrame:
    return apply_default_conf(spark).read.parquet(
        posixpath.join(source_dir, f"{table}.parquet")
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, training on 3/4 of the documents and flagging the rest as ``held_out``."""
    documents = read_table(spark, source_dir).withColumn("held_out", in_fold(4, 2))
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's validated PII counts by kind and all its spans, including discovered identifiers."""
    return _build_span_report(
        personal_data.find_personal_data(read_table(spark, source_dir)),
        personal_data.SEED_DETECTORS,
    )


def duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, and its connected component."""
    return find_duplicate_vectors(read_table(spark, source_dir, "embeddings"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's log10 probability, training on 6/7 of them and flagging the rest as ``held_out``."""
    held_out = in_fold(7, 2)
    scores = score_documents(
        read_table(spark, source_dir), read_piece_weights(), learn_from=~held_out
    )
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    return find_near_duplicates(read_table(spark, source_dir))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding the vector itself."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), embeddings
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    return with_checksums(pack_documents(read_table(spark, source_dir))).drop("ids")


def secrets_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's base secret counts by kind and all its spans, including linked credential parts."""
    return _build_span_report(
        credentials.find_secrets(read_table(spark, source_dir)),
        credentials.BASE_PATTERNS,
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the labels of 4/5 of them and flagging the rest as ``held_out``."""
    documents = read_table(spark, source_dir)
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        documents, read_table(spark, source_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size, and to which shards."""
    documents = read_table(spark, source_dir).select("doc_id", "text", "source")
    usage = plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    ).usage()
    return usage.withColumn(
        "shards", array_join(col("shards").cast("array<string>"), ",")
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's key-based shard and slot, and its shard after scaling out by one shard."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = length(text_bytes).cast("long") + RECORD_BYTES
    checksum = crc32(text_bytes)
    records = read_table(spark, source_dir).select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32")
    )
    sharded = assign_shards(
        records, ShardTree.regular(NUM_SHARDS), ties=["size", "text_crc32"]
    )
    grown_shard = ShardTree.regular(NUM_SHARDS + 1).shard_of("doc_id")
    return sharded.select(
        *records.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard.alias("grown_shard"),
    )


def token_alignment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align each document's tokens between the two tokenizers and score how typical its links are in the corpus."""
    return link_tokens(read_table(spark, source_dir)).scores()


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with a CRC-32 checksum of their token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _build_span_report(detections: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span.kind.isin(*base_kinds))
    return detections.select(
        "doc_id",
        *(count_spans_of_kind(spans, kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
