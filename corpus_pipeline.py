"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near duplicates, drop documents that contain a benchmark
item, redact secrets, and pack the result. Each stage is written to the shared checkpoint directory
and read back by the next, so losing an executor only recomputes part of one stage.

Null and empty texts, duplicate rows and empty tables are handled by each stage's underlying
operator. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from nightledger.llm.decontamination import drop_contaminated
from nightledger.llm.jaccard_join import drop_near_duplicates
from nightledger.llm.packing import split_into_pieces, pack_pieces
from nightledger.llm.queries import train_starter_forest, build_toxicity_model
from nightledger.llm.secret_scan import redact_secrets
from nightledger.llm.tables import read_corpus_table
from nightledger.llm.toxicity import drop_toxic
from nightledger.sources.scratch import Scratch, new_scratch_path, scratch_space
from nightledger.sources.tables import Source


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity of 5-word shingles, keeping each group's lowest id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Redact credentials and recompute ``n_chars``, without dropping any documents."""
    redacted = redact_secrets(docs, train_starter_forest(docs), path="source")
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Return one row per piece, with its token ``ids`` and position in a 2,048-token sequence."""
    return pack_pieces(split_into_pieces(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Run all stages in order on the documents in ``sf_dir`` and return the final output."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_space(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.stage(stage(spark, docs, sf_dir))
        return Scratch(spark, new_scratch_path(spark, "sequences")).stage(
            final_stage(spark, docs, sf_dir)
        )
