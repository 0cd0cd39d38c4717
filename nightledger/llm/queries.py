"""Queries that run each operator on a full corpus and return compact, auditable results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, octet_length, xxhash64

from nightledger.llm import quality, toxicity
from nightledger.llm.decontamination import flag_contaminated
from nightledger.llm.html_extraction import extract_main_text
from nightledger.llm.jaccard_join import jaccard_components
from nightledger.llm.labelled import HoldOut, select_training_texts
from nightledger.llm.packing import split_into_pieces, pack_pieces
from nightledger.llm.secret_scan import (
    SecretForest,
    build_dictionary,
    scan_secrets,
    train_secret_forest,
)
from nightledger.llm.sharding import minimax_shards
from nightledger.llm.starter_findings import generate_starter_findings
from nightledger.llm.tables import read_corpus_table, text_or_empty
from nightledger.llm.token_files import read_token_files, write_token_files
from nightledger.sources.scratch import new_scratch_path
from nightledger.sources.tables import Source

TOXICITY_HOLD_OUT = HoldOut(modulus=3, remainder=1)
QUALITY_HOLD_OUT = HoldOut(modulus=4, remainder=2)


def build_toxicity_model(spark: SparkSession, source: Source) -> toxicity.ToxicityModel:
    """Train a toxicity model on the source's labelled documents, excluding the hold-out set."""
    docs, labels = (
        read_corpus_table(spark, source, name) for name in ("documents", "labels")
    )
    return toxicity.train_toxicity(
        select_training_texts(docs, labels, "toxic", TOXICITY_HOLD_OUT)
    )


def train_starter_forest(docs: DataFrame) -> SecretForest:
    """Train a secret classifier on the starter findings, using a dictionary built from ``docs``."""
    dictionary = build_dictionary(docs)
    return train_secret_forest(
        generate_starter_findings(docs.sparkSession, dictionary), dictionary
    )


def _predict(
    docs: DataFrame, score: Column, threshold: float, hold_out: HoldOut
) -> DataFrame:
    is_held_out = hold_out.contains(col("doc_id")).alias("held_out")
    scored = docs.select("doc_id", is_held_out, score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def benchmark_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs, items = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, items)


def secret_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the location and classification of each candidate secret, omitting its value."""
    docs = read_corpus_table(spark, source, "documents")
    findings = scan_secrets(docs, train_starter_forest(docs), path="source")
    return findings.select("doc_id", "start", "length", "score", "is_secret")


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    docs = read_corpus_table(spark, source, "documents")
    score = build_toxicity_model(spark, source).score(col("text"))
    return _predict(docs, score, toxicity.THRESHOLD, TOXICITY_HOLD_OUT)


def near_duplicate_components(spark: SparkSession, source: Source) -> DataFrame:
    """Group documents into connected components by four-word shingle Jaccard similarity >= 0.85."""
    docs = read_corpus_table(spark, source, "documents")
    return jaccard_components(docs, shingle_words=4, threshold=0.85).drop("n_rows")


def packed_pieces(
    spark: SparkSession, source: Source, tokenizer: str | None = None
) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    pieces = split_into_pieces(
        read_corpus_table(spark, source, "documents"), tokenizer=tokenizer
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    docs, labels = (
        read_corpus_table(spark, source, name) for name in ("documents", "labels")
    )
    labelled = select_training_texts(docs, labels, "quality", QUALITY_HOLD_OUT)
    model = quality.train_quality(labelled, quality.learn_word_vectors(docs))
    return _predict(docs, model.score(col("text")), quality.THRESHOLD, QUALITY_HOLD_OUT)


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_corpus_table(spark, source, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def token_file_contents(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and summarise each document."""
    output_dir = output or new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, source, "documents"), output_dir, tokenizer
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def document_shards(spark: SparkSession, source: Source, shards: int = 16) -> DataFrame:
    """Assign documents to shards balanced by size (bytes + 1). Identical texts share a shard."""
    text = text_or_empty()
    doc_metadata = read_corpus_table(spark, source, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("content"),
    )
    sharded = minimax_shards(
        doc_metadata, shards, col("size"), col("content"), col("doc_id")
    )
    # Adding a shard moves every boundary when balancing by bytes, so grown_shard is left null.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
