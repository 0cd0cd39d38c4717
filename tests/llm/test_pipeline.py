"""End-to-end pipeline test on a synthetic corpus with a case for each stage."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from nightledger.llm.secret_scan import MASK
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_reference_token_ids,
    generate_text,
)


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_applies_every_stage(spark, is_empty):
    rng = random.Random(15)
    benchmark_text = generate_text(rng, 30)
    clean_texts = [generate_text(rng, rng.randrange(60, 200)) for _ in range(150)]
    clean_texts += [*EDGE_CASE_TEXTS, generate_text(rng, 5000)]
    toxic_texts = [
        f"{generate_text(rng, 50)} idiot {generate_text(rng, 50)} loser"
        for _ in range(40)
    ]
    # The password is a dummy test value.
    text_with_secret = (
        f"{generate_text(rng, 40)} password=7c1f09be33a6d5e2 {generate_text(rng, 40)}"
    )
    dropped_texts = [
        *toxic_texts,
        clean_texts[0],
        f"{clean_texts[1]} extra",
        f"{generate_text(rng, 80)} {benchmark_text}",
    ]
    rows = [
        *enumerate([*clean_texts, text_with_secret, *dropped_texts]),
        (2, clean_texts[2]),
    ]
    docs = make_documents_df(spark, [] if is_empty else rows).withColumns(
        {"lang": lit("en"), "source": lit(None).cast("string"), "n_chars": lit(0)}
    )
    tables = {
        "documents": docs,
        "labels": docs.select(
            "doc_id", col("text").contains("idiot").cast("int").alias("toxic")
        ),
        "benchmark": spark.range(1).select(
            col("id").alias("item_id"), lit(benchmark_text).alias("text")
        ),
    }

    token_ids_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, tables).orderBy("doc_id", "piece").collect()
    ):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected_texts = (
        []
        if is_empty
        else [*clean_texts, text_with_secret.replace("7c1f09be33a6d5e2", MASK)]
    )
    assert token_ids_by_doc == dict(enumerate(get_reference_token_ids(expected_texts)))
