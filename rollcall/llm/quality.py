"""A quality classifier that learns passage-level attention from document-level labels.

Each document is a bag of passages. A small network encodes each passage, gated attention weights
the encodings, and their weighted mean is scored (Ilse, Tomczak and Welling, "Attention-based deep
multiple instance learning", 2018). Features are derived from the text only.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollcall.llm.tables import LABELS, read_documents
from rollcall.llm.tasks import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
    with_computed_columns,
)
from rollcall.llm.training import (
    SampleLimits,
    Weights,
    minimize_adam,
    in_fold,
    collect_labelled_sample,
    sigmoid,
    build_predictions,
)
from rollcall.llm.words import Words
from rollcall.sources.tables import read_table

THRESHOLD = 0.7

_HELD_OUT_FOLD = (2, 4)
_PASSAGE_WORDS = 64
_CHARACTER_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
# Class 0 covers all other bytes, which mostly belong to non-ASCII letters.
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_WORD_LENGTH_BINS = (2, 3, 4, 6, 9, 13, 20)
_WORD_BUCKETS = 128

_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_STEPS = 600
_BAGS_PER_STEP = 64
_RATE = 0.01
_DECAY = 3e-4


@dataclass(frozen=True)
class Bags:
    """One row of `features` per passage; document `d` has `sizes[d]` consecutive rows."""

    features: np.ndarray
    sizes: np.ndarray

    def take(self, doc_indices: np.ndarray) -> "Bags":
        sizes = self.sizes[doc_indices]
        return Bags(
            self.features[
                concat_ranges(sizes_to_offsets(self.sizes)[doc_indices], sizes)
            ],
            sizes,
        )

    def gather(self, reducer: np.ufunc, per_passage: np.ndarray) -> np.ndarray:
        return reducer.reduceat(per_passage, sizes_to_offsets(self.sizes)[:-1])

    def spread(self, per_document: np.ndarray) -> np.ndarray:
        return np.repeat(per_document, self.sizes, axis=0)


class AttentionPass:
    """A forward pass of the network. Every bag must contain at least one passage."""

    def __init__(self, weights: Weights, bags: Bags):
        self._weights, self._bags = weights, bags
        self._encoded = np.tanh(
            bags.features @ weights["encoder"] + weights["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = 0.5 + 0.5 * np.tanh(self._encoded @ weights["gate"] / 2)
        attention = (self._content * self._gate) @ weights["interest"]
        attention = np.exp(attention - bags.spread(bags.gather(np.maximum, attention)))
        self.shares = attention / bags.spread(bags.gather(np.add, attention))
        self._pooled = bags.gather(np.add, self.shares[:, None] * self._encoded)
        self.scores = sigmoid(
            self._pooled @ weights["verdict"] + weights["verdict_bias"]
        )

    def passage_scores(self) -> np.ndarray:
        """Score each passage as a standalone document."""
        return sigmoid(
            self._encoded @ self._weights["verdict"] + self._weights["verdict_bias"]
        )

    def gradient(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self._weights
        bags = self._bags
        encoded = self._encoded
        grad_logits = (self.scores - labels) / len(labels)
        grad_pooled = bags.spread(np.outer(grad_logits, weights["verdict"]))
        grad_attention = self.shares * (
            grad_pooled * (encoded - bags.spread(self._pooled))
        ).sum(axis=1)
        grad_gated = np.outer(grad_attention, weights["interest"]) * self._gate
        grad_content = grad_gated * (1 - self._content**2)
        grad_gate = grad_gated * self._content * (1 - self._gate)
        grad_encoder = (1 - encoded**2) * (
            self.shares[:, None] * grad_pooled
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        return {
            "encoder": bags.features.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "interest": grad_attention @ (self._content * self._gate),
            "verdict": grad_logits @ self._pooled,
            "verdict_bias": grad_logits.sum(keepdims=True),
        }


@dataclass(frozen=True)
class QualityModel:
    """Fitted weights, or None without training data, in which case any text with words scores 1."""

    weights: Weights | None

    def score(self, texts: pa.Array) -> np.ndarray:
        bags = passages(texts)
        nonempty_indices = np.flatnonzero(bags.sizes)
        scores = np.where(bags.sizes > 0, 1.0, 0.0)
        if self.weights and len(nonempty_indices):
            scores[nonempty_indices] = AttentionPass(
                self.weights, bags.take(nonempty_indices)
            ).scores
        # Round off floating-point noise in matrix products, which varies with the batch contents.
        return scores.round(9)

    def explain(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's passages with their attention weights and standalone scores."""
        bags = passages(texts)
        attention = 1 / bags.spread(bags.sizes)
        scores = np.ones(len(bags.features))
        if self.weights and len(scores):
            forward_pass = AttentionPass(
                self.weights, bags.take(np.flatnonzero(bags.sizes))
            )
            attention = forward_pass.shares
            scores = forward_pass.passage_scores()
        words = Words(texts)
        fields = [
            *words.spans(*_split_passages(words)[1:]),
            attention.round(9),
            scores.round(9),
        ]
        scored_passages = pa.StructArray.from_arrays(
            fields, ["start", "end", "attention", "score"]
        )
        return to_list_array(scored_passages, bags.sizes)


def passages(texts: pa.Array | pa.ChunkedArray) -> Bags:
    """Split each text into passages of near-equal word count and extract their features."""
    words = Words(texts)
    passage_counts, first_word, word_counts = _split_passages(words)
    byte_counts = words.ends[first_word + word_counts - 1] - words.starts[first_word]
    passage_ids = np.arange(len(first_word))

    def compute_sqrt_frequencies(
        bin_ids: np.ndarray, num_bins: int, counts: np.ndarray = word_counts
    ) -> np.ndarray:
        histogram = np.bincount(
            np.repeat(passage_ids * num_bins, counts) + bin_ids,
            None,
            len(first_word) * num_bins,
        )
        return np.sqrt(
            histogram.reshape(-1, num_bins) / counts[:, None], dtype=np.float32
        )

    char_classes = words.translated(_CLASS_OF_BYTE)[
        concat_ranges(words.starts[first_word], byte_counts)
    ]
    length_bins = np.digitize(words.ends - words.starts, _WORD_LENGTH_BINS)
    passage_word_keys = np.repeat(passage_ids << 32, word_counts) + words.dictionary[1]
    features = [
        compute_sqrt_frequencies(
            (words.hashes() % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        ),
        compute_sqrt_frequencies(
            char_classes, len(_CHARACTER_CLASSES) + 1, byte_counts
        ),
        compute_sqrt_frequencies(length_bins, len(_WORD_LENGTH_BINS) + 1),
        compute_sqrt_frequencies(np.diff(passage_word_keys, prepend=-1) == 0, 2),
        compute_sqrt_frequencies(
            np.diff(np.sort(passage_word_keys), prepend=-1) == 0, 2
        ),
        np.sqrt(word_counts[:, None] / _PASSAGE_WORDS, dtype=np.float32),
    ]
    return Bags(np.hstack(features), passage_counts)


def _split_passages(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage count per text, and each passage's first word index and word count."""
    passage_counts = -(-words.per_text // _PASSAGE_WORDS)
    text_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
    rank = concat_ranges(np.zeros_like(passage_counts), passage_counts)
    first_word = (
        words.first_word[text_indices]
        + rank * words.per_text[text_indices] // passage_counts[text_indices]
    )
    return passage_counts, first_word, np.diff(first_word, append=len(words))


def initial_weights(num_features: int, rng: np.random.Generator) -> Weights:
    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "encoder": init_layer(num_features, _ENCODING_SIZE),
        "encoder_bias": np.zeros(_ENCODING_SIZE),
        "content": init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
        "interest": init_layer(_ATTENTION_SIZE),
        "verdict": init_layer(_ENCODING_SIZE),
        "verdict_bias": np.zeros(1),
    }


def fit_quality_model(
    texts: pa.Array | pa.ChunkedArray, labels: np.ndarray
) -> QualityModel:
    """Fit the network on in-memory texts, ignoring those without words."""
    chunks = [passages(texts[chunk_slice]) for chunk_slice in slice_by_size(texts)]
    if not any(len(chunk.features) for chunk in chunks):
        return QualityModel(None)
    features = np.concatenate([chunk.features for chunk in chunks])
    mean = features.mean(axis=0)
    scale = 1 / (features.std(axis=0) + 0.05)
    # Leave the hashed word features unscaled: there are many and each carries little signal.
    scale[:_WORD_BUCKETS] = 1
    bags = Bags(
        (features - mean) * scale, np.concatenate([chunk.sizes for chunk in chunks])
    )
    nonempty_indices = np.flatnonzero(bags.sizes)
    rng = np.random.default_rng(0)

    def compute_gradient(weights: Weights) -> Weights:
        batch_indices = rng.choice(nonempty_indices, _BAGS_PER_STEP)
        grads = AttentionPass(weights, bags.take(batch_indices)).gradient(
            labels[batch_indices]
        )
        return {name: grad + _DECAY * weights[name] for name, grad in grads.items()}

    weights = minimize_adam(
        initial_weights(len(mean), rng), compute_gradient, _STEPS, _RATE
    )
    weights["encoder"] *= scale[:, None]
    weights["encoder_bias"] -= mean @ weights["encoder"]
    return QualityModel(weights)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bound: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Fit a model to a 0/1 column of `labels`, on a sample of labelled `docs` capped by `bound`."""
    return fit_quality_model(*collect_labelled_sample(docs, labels, label, bound))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    keep: Sequence[str] | None = None,
    name: str = "score",
) -> DataFrame:
    """Return the `keep` columns (default: all) plus `name`, the probability of label 1 for `text`.

    Texts are never truncated. Null texts and texts without words score 0. Each input row yields one
    output row, and duplicates get the same score. An existing `name` column is replaced.
    """
    return with_computed_columns(
        docs, lambda texts: [pa.array(model.score(texts))], f"{name} double", keep
    )


def explain_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the `keep` columns (default: all) plus the `passages` that explain each text's score.

    Each passage has a `start` and exclusive `end` in code points, an `attention` weight and a
    standalone `score`. Null texts and texts without words have no passages. Each input row yields
    one output row. An existing `passages` column is replaced.
    """
    schema = "passages array<struct<start: bigint, end: bigint, attention: double, score: double>>"
    return with_computed_columns(
        docs, lambda texts: [model.explain(texts)], schema, keep
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least `threshold`, leaving their columns unchanged."""
    scored = score_quality(docs, model, name="_quality_score")
    return scored.filter(col("_quality_score") >= threshold).drop("_quality_score")


def fit_quality_from_folder(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a model on a corpus folder's labels, holding out one of four folds."""
    labels = read_table(spark, data_dir, LABELS).filter(~in_fold(*_HELD_OUT_FOLD))
    return fit_quality(read_documents(spark, data_dir), labels)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the labels, then score every document for quality."""
    model = fit_quality_from_folder(spark, data_dir)
    scored = score_quality(read_documents(spark, data_dir), model, keep=["doc_id"])
    return build_predictions(scored, in_fold(*_HELD_OUT_FOLD), THRESHOLD)
