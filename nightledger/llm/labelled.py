"""Shared text classifier utilities: hold-out split, per-label sampling and the sigmoid function."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, when, xxhash64

from nightledger.llm.batches import Batches, to_binary_array, rebatch_by_text_size
from nightledger.llm.tables import text_or_empty
from nightledger.operators.joins import broadcast_if_small
from nightledger.sources.scratch import materialize


@dataclass(frozen=True)
class HoldOut:
    """Hold-out split of the documents where ``crc32(str(doc_id)) % modulus == remainder``."""

    modulus: int
    remainder: int

    def contains(self, doc_id: Column) -> Column:
        return crc32(doc_id.cast("string")) % self.modulus == self.remainder


def select_training_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, hold_out: HoldOut
) -> DataFrame:
    """Return ``text, label`` for documents that have a non-null label and are not held out."""
    train_rows = labels.filter(
        col(label_col).isNotNull() & ~hold_out.contains(col("doc_id"))
    )
    train_labels = broadcast_if_small(
        train_rows.select("doc_id", col(label_col).alias("label")).distinct()
    )
    return docs.select("doc_id", "text").join(train_labels, "doc_id").drop("doc_id")


def sample_per_label(labelled: DataFrame, rows_per_label: int) -> DataFrame:
    """Sample up to ``rows_per_label`` distinct texts for each of the labels 0 and 1.

    Returns ``key, text, label, weight``. Texts are selected by their hash, ``key``, so the sample
    is independent of partitioning. ``weight`` is the number of texts each sampled row represents.
    Rows with any other label are ignored.
    """
    text = text_or_empty()
    label = col("label").cast("int")
    keyed = labelled.select(xxhash64(text).alias("key"), text.alias("text"), label)
    keys = materialize(keyed.select("key", "label").distinct())
    weights = [lit(None).cast("double")]
    for label_value, n_texts in (
        keys.filter(label.isin(0, 1)).groupBy("label").count().collect()
    ):
        sampled_keys = (
            keys.filter(label == label_value).orderBy("key").limit(rows_per_label)
        )
        max_key = sampled_keys.agg(F.max("key")).first()[0]
        weight = max(n_texts / rows_per_label, 1.0)
        weights.append(when((label == label_value) & (col("key") <= max_key), weight))
    sample = keyed.withColumn("weight", coalesce(*weights)).filter(
        col("weight").isNotNull()
    )
    n_partitions = labelled.sparkSession.sparkContext.defaultParallelism
    return sample.dropDuplicates(["key", "label"]).coalesce(n_partitions)


def collect_features(
    sample: DataFrame, make_extractor: Callable[[], Callable[[pa.Array], np.ndarray]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect features, labels and weights for a :func:`sample_per_label` result, sorted by key."""

    def featurize(batches: Batches) -> Batches:
        extract_features = make_extractor()
        for batch in rebatch_by_text_size(batches):
            features = extract_features(batch["text"]).astype(np.float32)
            rows = to_binary_array(
                features.ravel(), np.arange(len(batch) + 1) * features.shape[1]
            )
            yield batch.select(["key", "label", "weight"]).append_column(
                "features", rows
            )

    featurized = sample.mapInArrow(
        featurize, "key long, label int, weight double, features binary"
    )
    table = featurized.toArrow().sort_by([("key", "ascending"), ("label", "ascending")])
    n_features = make_extractor()(pa.array([""])).shape[1]
    features = np.frombuffer(b"".join(table["features"].to_pylist()), np.float32)
    return (
        features.reshape(-1, n_features),
        table["label"].to_numpy(),
        table["weight"].to_numpy(),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
