"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from nightledger.llm.tokenizer import DEFAULT_VOCABULARY

_SYLLABLES = "ba ke li mo nu pra ste vi wo zu dan fer gol him jas".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES[:6]]
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "two  words",
    "a \n b \n\n  c   d   　e   ",
    "ÄÖÜ äöü İstanbul ß 数据集 🙂🙂 \x00 nul",
    "it's  <|endoftext|> they'll<|endoftext|>  \n",
    "x" * 5000,
]

# Column names that the operators use internally.
_CLASHING_COLUMNS = """
    row key content words template at item item_id candidates gaps findings scores path score label
    weight term code digest block host piece length ids shard slot size group order start
""".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition ``doc_id, text`` DataFrame with extra columns to expose name clashes."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).repartition(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("unrelated") for name in _CLASHING_COLUMNS})


def make_labelled_df(
    spark: SparkSession, rows: Iterable[tuple[str | None, int | None]]
) -> DataFrame:
    schema = pa.schema({"text": pa.string(), "label": pa.int32()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def score_texts(spark: SparkSession, model, texts: list[str | None]) -> list[float]:
    scored_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score(col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


def get_reference_token_ids(
    texts: Iterable[str | None], vocabulary_file: str = DEFAULT_VOCABULARY
) -> list[list[int]]:
    """Encode each text directly with the tokenizer library and append the end-of-text token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary_file)
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]
