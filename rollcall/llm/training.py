"""Shared training utilities for document classifiers: folds, bounded sampling and an optimiser."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from rollcall.llm.tables import text_or_empty
from rollcall.sources.scratch import materialize

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size in bytes for a training sample."""

    documents: int = 10_000
    text_bytes: int = 24 * 1024 * 1024


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether `crc32(string(doc_id)) % num_folds` equals `fold`. Null ids match no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Collect a deduplicated sample of untruncated texts and their labels to the driver.

    Sampling is hash-based, so it is independent of storage order. Null ids, null labels and empty
    texts are dropped, and conflicting labels are averaged. The limits hold even when one id maps
    to many different texts.
    """
    labelled_df = materialize(
        labels.groupBy("doc_id")
        .agg(avg(col(label_col).cast("double")).alias("label"))
        .dropna()
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("turn", xxhash64("doc_id"))
    )
    examples_df = materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(_take_lowest_hashes(labelled_df, limits.documents)), "doc_id")
        .groupBy("text")
        .agg(avg("label").alias("label"))
        .withColumns({"turn": xxhash64("text"), "size": octet_length("text")})
        .filter(col("size").between(1, limits.text_bytes))
    )
    top_k = _take_lowest_hashes(
        examples_df.select("turn", "size"), limits.documents
    ).toArrow()
    hashes = top_k["turn"].to_numpy()[
        np.cumsum(top_k["size"].to_numpy()) <= limits.text_bytes
    ]
    is_sampled = col("turn") <= int(hashes[-1]) if len(hashes) else lit(False)
    sample = examples_df.filter(is_sampled).toArrow().sort_by("turn")
    return sample["text"], sample["label"].to_numpy()


def _take_lowest_hashes(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first `num_rows` rows in ascending order of the hash column `turn`.

    A plain top-k would gather `num_rows` rows from every partition in one place. Hashes are
    uniform, so pre-filter with a cutoff that keeps about twice that many rows in total, and raise
    the cutoff if too few pass.
    """
    fraction = 2 * num_rows / max(df.count(), 1)
    while fraction < 1:
        candidates_df = df.filter(col("turn") < int(fraction * 2**64) - 2**63)
        if candidates_df.count() >= num_rows:
            return candidates_df.orderBy("turn").limit(num_rows)
        fraction *= 2
    return df.orderBy("turn").limit(num_rows)


def build_predictions(
    df: DataFrame, held_out: Column, threshold: float, *extra_cols: str
) -> DataFrame:
    """Select each document's id, held-out flag, score and predicted label, plus `extra_cols`."""
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def minimize_adam(
    weights: Weights,
    gradient_fn: Callable[[Weights], Mapping[str, np.ndarray]],
    num_steps: int,
    base_lr: float,
) -> Weights:
    """Minimise a loss with Adam (Kingma and Ba, 2015) and linear learning rate decay."""
    weights = dict(weights)
    moment1 = dict.fromkeys(weights, 0.0)
    moment2 = dict.fromkeys(weights, 0.0)
    for step in range(1, num_steps + 1):
        lr = (
            base_lr
            * (1 - step / (num_steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(weights).items():
            moment1[name] = 0.9 * moment1[name] + 0.1 * grad
            moment2[name] = 0.99 * moment2[name] + 0.01 * grad**2
            weights[name] = weights[name] - lr * moment1[name] / (
                np.sqrt(moment2[name]) + 1e-8
            )
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
