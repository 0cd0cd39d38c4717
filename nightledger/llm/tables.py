"""Schemas and read helpers for the text corpus tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from nightledger.sources.tables import Source

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_corpus_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read table ``name`` from a directory of Parquet tables or a mapping of DataFrames."""
    if isinstance(source, Mapping):
        return source[name]
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def text_or_empty(column: Column | str = "text") -> Column:
    return coalesce(column, lit(""))
