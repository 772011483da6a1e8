"""Sentence-level toxicity classifier trained on document labels (multiple-instance learning).

Each sentence gets a toxicity probability from its features: whole words, plus prefixes and suffixes
to cover inflected forms. A document is clean only if all its sentences are, so its score is the
noisy-OR of the sentence probabilities. Training must therefore attribute each toxic document to at
least one sentence while keeping all sentences of clean documents low. Text is the only input.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import chain, compress, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.tables import LABELS, read_documents
from rollcall.llm.tasks import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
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
from rollcall.llm.words import WHITE_SPACE, Words
from rollcall.sources.tables import read_table

THRESHOLD = 0.5

_HELD_OUT_FOLD = (0, 5)
_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_ENDS_SENTENCE = bytes(byte in b".!?\n" for byte in range(256))
_UNICODE_PUNCTUATION = "¡¿«»‹›‘’‚“”„…–—"
_AFFIX_LENGTHS = range(3, 10)
_WORD_CACHE_SIZE = 500_000

_MIN_LOG_LIKELIHOOD_RATIO = 3.0
# A feature's L1 penalty is this value divided by its squared log-likelihood ratio.
_PENALTY = 15.0
_DROPOUT = 0.5
# Noisy-OR leak: the probability of a toxic label that no feature explains.
_LEAK = 0.02
_PRIOR_BIAS = -10.0
_STEPS, _RATE = 300, 0.3


class Sentences:
    """Sentence segmentation on full stops, question marks, exclamation marks and newlines.

    Sentence `s` belongs to text `text[s]` and starts at word index `first_word[s]`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.words = words = Words(texts, _SEPARATORS)
        terminator_offsets = np.flatnonzero(words.translated(_ENDS_SENTENCE))
        is_sentence_start = np.zeros(len(words) + 1, bool)
        is_sentence_start[0] = True
        is_sentence_start[np.searchsorted(words.starts, terminator_offsets)] = True
        self.first_word = np.flatnonzero(is_sentence_start[:-1])
        self.sizes = np.diff(self.first_word, append=len(words))
        self.text = np.searchsorted(words.first_word, self.first_word, side="right") - 1

    def total(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values, self.first_word)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a sentence's logit is `bias` plus its feature weights from `cues`."""

    cues: dict[str, float]
    bias: float
    _word_weights: dict[bytes, float] = field(
        default_factory=dict, repr=False, compare=False
    )

    def score(self, texts: pa.Array, threshold: float = THRESHOLD) -> list[pa.Array]:
        """Return the toxicity score and offending sentence spans for each text."""
        sentences = Sentences(texts)
        hazards = np.logaddexp(
            0, self.bias + sentences.total(self._weigh(sentences.words))
        )
        scores = np.abs(np.expm1(-np.bincount(sentences.text, hazards, len(texts))))

        # If no sentence of a toxic document reaches the threshold, flag the highest-scoring ones.
        probs = -np.expm1(-hazards)
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, sentences.text, probs)
        cutoffs = np.where(scores >= threshold, max_probs.clip(max=threshold), np.inf)
        flagged = np.flatnonzero(probs >= cutoffs[sentences.text])
        spans = sentences.words.spans(
            sentences.first_word[flagged], sentences.sizes[flagged]
        )
        offending = pa.StructArray.from_arrays(
            [*spans, probs[flagged]], ["start", "end", "score"]
        )
        flagged_counts = np.bincount(sentences.text[flagged], minlength=len(texts))
        return [
            pa.array(scores, pa.float64()),
            to_list_array(offending, flagged_counts),
        ]

    def _weigh(self, words: Words) -> np.ndarray:
        (vocab, codes), cache = words.dictionary, self._word_weights
        if len(cache) > _WORD_CACHE_SIZE:
            cache.clear()
        for word in filterfalse(cache.__contains__, vocab):
            cache[word] = sum(
                self.cues.get(name, 0.0) for name in _extract_word_features(word)
            )
        return np.fromiter(map(cache.get, vocab), float, len(vocab))[codes]


def fit_toxicity_model(
    texts: pa.Array | pa.ChunkedArray, labels: np.ndarray
) -> ToxicityModel:
    """Fit feature weights on in-memory texts by maximising the noisy-OR likelihood."""
    sentences = Sentences(texts)
    names, llr, hit_words, hit_features = _select_features(sentences, labels)
    hit_sentences = np.searchsorted(sentences.first_word, hit_words, side="right") - 1
    # Sentences with no active feature all score the bias, so only their count per text is needed.
    active, hit_sentences = np.unique(hit_sentences, return_inverse=True)
    active_words, hit_words = np.unique(hit_words, return_inverse=True)
    active_texts = sentences.text[active]
    inactive_counts = np.bincount(
        np.delete(sentences.text, active), minlength=len(labels)
    )
    l1_penalty = _PENALTY / llr**2
    rng = np.random.default_rng(0)

    def compute_gradients(weights: Weights) -> Weights:
        # Insults tend to co-occur, so word dropout makes each feature predictive on its own.
        keep_mask = rng.random(len(active_words))[hit_words] >= _DROPOUT
        keep_mask |= labels[active_texts[hit_sentences]] == 0
        hit_weights = weights["cues"].clip(min=0)[hit_features] * keep_mask
        logits = weights["bias"] + np.bincount(hit_sentences, hit_weights, len(active))
        hazards = inactive_counts * np.logaddexp(0, weights["bias"])
        hazards += np.bincount(active_texts, np.logaddexp(0, logits), len(labels))
        hazard_grad = 1 + labels / np.expm1(-hazards - _LEAK)
        logit_grad = hazard_grad[active_texts] * sigmoid(logits)
        feature_grad = np.bincount(
            hit_features, logit_grad[hit_sentences] * keep_mask, len(names)
        )
        bias_grad = logit_grad.sum() + hazard_grad @ inactive_counts * sigmoid(
            weights["bias"]
        )
        return {
            "cues": feature_grad + l1_penalty * np.sign(weights["cues"]),
            "bias": bias_grad + weights["bias"] - _PRIOR_BIAS,
        }

    initial_weights = {"cues": np.minimum(llr / 5, 6.0), "bias": np.array(_PRIOR_BIAS)}
    fitted = minimize_adam(initial_weights, compute_gradients, _STEPS, _RATE)
    coefs = {
        name: w
        for name, w in zip(names, fitted["cues"].tolist(), strict=True)
        if w > 0.05
    }
    return ToxicityModel(coefs, float(fitted["bias"]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    bound: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train on a binary column of `labels`, using a sample of labelled `docs` capped by `bound`.

    If the sample has no toxic examples, the model predicts every document as clean.
    """
    return fit_toxicity_model(*collect_labelled_sample(docs, labels, label, bound))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    keep: Sequence[str] | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score `text` and return the `keep` columns (default: all) plus `score` and `offending`.

    `offending` lists the flagged sentences of documents that score at least `threshold`. Each has a
    `score`, a `start` and an exclusive `end` in code points. Long texts are not truncated; null
    texts and texts without words score 0. Rows map one to one, so duplicates get the same score.
    Existing `score` and `offending` columns are overwritten.
    """
    schema = "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs, lambda texts: broadcast_model.value.score(texts, threshold), schema, keep
    )


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all but the held-out fold, then score every document and locate toxic sentences."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*_HELD_OUT_FOLD)
    model = fit_toxicity(docs, read_table(spark, data_dir, LABELS).filter(~held_out))
    return build_predictions(
        score_toxicity(docs, model, keep=["doc_id"]), held_out, THRESHOLD, "offending"
    )


def _extract_word_features(word: bytes) -> list[str]:
    token = word.decode(errors="replace").lower().strip(_UNICODE_PUNCTUATION)
    lengths = _AFFIX_LENGTHS[: max(len(token) - _AFFIX_LENGTHS.start + 1, 0)]
    return [
        token,
        *(f"{token[:n]}-" for n in lengths),
        *(f"-{token[-n:]}" for n in lengths),
    ]


def _select_features(
    sentences: Sentences, labels: np.ndarray
) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Select features associated with toxic documents by log-likelihood ratio (LLR).

    Return the feature names, their LLRs, and the word index and feature index of each occurrence.
    """
    vocab, codes = sentences.words.dictionary
    # Weight duplicate sentences to count once in total, so repeated text can't skew word counts.
    _, inverse, dup_counts = np.unique(
        sentences.total(sentences.words.hashes()),
        return_inverse=True,
        return_counts=True,
    )
    toxic_tf, clean_tf = (
        np.bincount(
            codes,
            np.repeat(target[sentences.text] / dup_counts[inverse], sentences.sizes),
        )
        for target in (labels, 1 - labels)
    )

    # Only features that occur in a toxic document are candidates.
    names = list(
        dict.fromkeys(
            chain.from_iterable(map(_extract_word_features, compress(vocab, toxic_tf)))
        )
    )
    feature_index = {name: idx for idx, name in enumerate(names)}
    pairs = (
        (term_id, feature_index[feature])
        for term_id, word in enumerate(vocab)
        for feature in _extract_word_features(word)
        if feature in feature_index
    )
    terms, features = np.fromiter(chain.from_iterable(pairs), np.int32).reshape(-1, 2).T

    toxic, clean = (
        np.bincount(features, n[terms], len(names)) + 1e-9 for n in (toxic_tf, clean_tf)
    )
    prior = (toxic_tf.sum() + 1) / (toxic_tf.sum() + clean_tf.sum() + 2)
    toxic_rate = toxic / (toxic + clean)
    llr = toxic * np.log(toxic_rate / prior) + clean * np.log(
        clean / (toxic + clean) / (1 - prior)
    )
    llr[toxic_rate < (1 + prior) / 2] = 0
    selected = np.argsort(-llr, kind="stable")
    selected = selected[llr[selected] >= _MIN_LOG_LIKELIHOOD_RATIO]

    new_ids = np.full(len(feature_index), -1)
    new_ids[selected] = np.arange(len(selected))
    is_selected = new_ids[features] >= 0
    hits_per_term = np.bincount(terms[is_selected], minlength=len(vocab))
    word_idx = np.flatnonzero(hits_per_term[codes])
    counts = hits_per_term[codes[word_idx]]
    hits = new_ids[features[is_selected]][
        concat_ranges(sizes_to_offsets(hits_per_term)[codes[word_idx]], counts)
    ]
    return (
        [names[idx] for idx in selected],
        llr[selected],
        np.repeat(word_idx, counts),
        hits,
    )
