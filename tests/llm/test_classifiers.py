"""Tests for the quality and toxicity classifiers, covering held-out accuracy and edge cases."""

from random import Random
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from rollcall.llm import quality, toxicity
from rollcall.llm.tables import LABELS
from rollcall.llm.training import SampleLimits, collect_labelled_sample
from rollcall.operators.frames import create_small_df
from rollcall.sources.tables import read_table
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import collect_rows

# Synthetic insults: one stem with several suffixes.
INSULTS = ["grobnaku", "grobnakest", "grobnaki", "grobnakor"]


def text_with_junk(rng: Random) -> str:
    """Generate four clean passages and insert one junk passage at a random position."""
    passages = [random_text(rng, 64) for _ in range(4)]
    passages.insert(rng.randrange(5), random_text(rng, 64).replace(" ", "$$$ "))
    return "\n".join(passages)


def text_with_insult(rng: Random, insult: str) -> str:
    words = random_text(rng, 60).split()
    words.insert(rng.randrange(60), insult)
    return " ".join(words)


def fit_classifier(spark, fit_fn, label_col, examples):
    docs_df = documents(
        spark, [(n, text) for n, (text, _) in enumerate(examples)] + edge_case_rows()
    )
    labels = [(n, value) for n, (_, value) in enumerate(examples)]
    edge_case_labels = [
        labels[0],
        (None, 1),
        (1, None),
        (9001, 1),
        (9003, 0),
        (10**9, 1),
    ]
    return fit_fn(
        docs_df,
        create_small_df(
            spark, labels + edge_case_labels, f"doc_id bigint, {label_col} int"
        ),
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = Random(1)
    examples = [
        (random_text(rng, 320), 1) if n % 2 else (text_with_junk(rng), 0)
        for n in range(80)
    ]
    return fit_classifier(spark, quality.fit_quality, "quality", examples)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = Random(2)
    examples = [(text_with_insult(rng, INSULTS[n % 4]), 1) for n in range(24)]
    examples += [(random_text(rng, 60), 0) for _ in range(120)]
    return fit_classifier(spark, toxicity.fit_toxicity, "toxic", examples)


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = quality.Bags(rng.normal(size=(9, 5)), np.array([1, 5, 3]))
    weights = quality.initial_weights(5, rng)
    labels = np.array([1, 0, 1])

    def loss(overrides: dict) -> float:
        scores = quality.AttentionPass(weights | overrides, bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in quality.AttentionPass(weights, bags).gradient(labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_junk_passage_gets_highest_attention(quality_model):
    rng = Random(3)
    texts = [text_with_junk(rng) for _ in range(10)]
    attention = quality.AttentionPass(
        quality_model.weights, quality.passages(pa.array(texts))
    )
    junk_indices = [
        ["$" in line for line in text.split("\n")].index(True) for text in texts
    ]
    assert attention.shares.reshape(10, 5).argmax(axis=1).tolist() == junk_indices
    assert attention.scores.max() < 0.3
    assert (
        quality_model.score(pa.array([random_text(rng, 320) for _ in range(10)])).min()
        > 0.7
    )


def test_quality_scoring_handles_edge_cases(spark, quality_model):
    docs_df = documents(spark, edge_case_rows())
    scores = [
        row.score for row in quality.score_quality(docs_df, quality_model).collect()
    ]
    assert scores[:3] == [0, 0, 0]
    assert scores[4] == scores[5]
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )

    filtered_df = quality.drop_low_quality(docs_df, quality_model)
    assert collect_rows(filtered_df) == [
        row for row, s in zip(collect_rows(docs_df), scores, strict=True) if s >= 0.7
    ]


def test_weighted_passages_cover_text_and_pool_to_document_score(spark, quality_model):
    def log_odds(probability: float) -> float:
        return np.log(probability / (1 - probability))

    docs_df = documents(spark, [(1, text_with_junk(Random(5))), *edge_case_rows()])
    scored_df = quality.score_quality(docs_df, quality_model)
    rows = quality.explain_quality(scored_df, quality_model).collect()
    for row in rows:
        words = [
            word for p in row.passages for word in row.text[p.start : p.end].split()
        ]
        assert words == (row.text or "").split()
        if words:
            pooled_logit = sum(p.attention * log_odds(p.score) for p in row.passages)
            assert pooled_logit == pytest.approx(log_odds(row.score), abs=1e-3)
    top_passage = max(rows[0].passages, key=lambda passage: passage.attention)
    assert rows[0].text[top_passage.start : top_passage.end].count("$$$") == 63
    for model in (quality_model, quality.QualityModel(None)):
        assert model.explain(pa.array(["", " "])).to_pylist() == [[], []]


def test_locates_unseen_insult_variant_at_end_of_long_text(spark, toxicity_model):
    clean_text = "😀 " + random_text(Random(4), 20_000)
    rows = [(1, clean_text), (2, f"{clean_text}\nÜnço GROBNAKISH mine! Kalo.")]
    clean_row, toxic_row = toxicity.score_toxicity(
        documents(spark, rows), toxicity_model
    ).collect()
    assert clean_row.score < 0.5 and clean_row.offending == []
    assert toxic_row.score > 0.5
    assert [toxic_row.text[s.start : s.end] for s in toxic_row.offending] == [
        "Ünço GROBNAKISH mine"
    ]


def test_learns_rare_insults_alongside_frequent_ones():
    rng = Random(5)
    # Random strings simulate a large toxic vocabulary.
    insults = ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(450)]
    occurrences = insults * 6 + insults[:400] * 3
    toxic_texts = [f"{random_text(rng, 4)[:-1]} {insult}" for insult in occurrences]
    clean_texts = [random_text(rng, 18) for _ in occurrences * 8]
    labels = np.repeat([1.0, 0.0], [len(toxic_texts), len(clean_texts)])
    model = toxicity.fit_toxicity_model(pa.array(toxic_texts + clean_texts), labels)
    scores, _ = model.score(pa.array([*insults, random_text(rng, 60)]))
    assert [score >= 0.5 for score in scores.to_pylist()] == [True] * len(insults) + [
        False
    ]


def test_document_score_is_noisy_or_of_sentence_scores():
    score_fn = toxicity.ToxicityModel({"meh": 2.0}, bias=-3.0).score
    scores, offending = score_fn(pa.array(["Meh", "Fine", "Meh. Fine. Meh.\nMeh"]))
    mild_score, clean_score, combined_score = scores.to_pylist()
    assert combined_score == pytest.approx(
        1 - (1 - mild_score) ** 3 * (1 - clean_score)
    )
    assert [len(sentences) for sentences in offending] == [0, 0, 3]


def test_toxicity_scoring_handles_edge_cases(spark, toxicity_model):
    scored_rows = toxicity.score_toxicity(
        documents(spark, edge_case_rows()), toxicity_model
    ).collect()
    assert [row.doc_id for row in scored_rows] == [
        doc_id for doc_id, _ in edge_case_rows()
    ]
    assert [row.score for row in scored_rows[:3]] == [0, 0, 0]
    assert all(row.score < 0.5 and row.offending == [] for row in scored_rows)


def test_models_without_training_data_reject_nothing(spark):
    empty_df = documents(spark, [])
    labels_df = create_small_df(spark, [], LABELS.ddl)
    quality_clf = quality.fit_quality(empty_df, labels_df)
    toxicity_clf = toxicity.fit_toxicity(empty_df, labels_df)
    docs_df = documents(spark, [(1, "Some words.")])
    assert quality.score_quality(docs_df, quality_clf).first().score == 1
    assert toxicity.score_toxicity(docs_df, toxicity_clf).first().score < 0.01
    assert quality.score_quality(empty_df, quality_clf).isEmpty()
    assert toxicity.score_toxicity(empty_df, toxicity_clf).isEmpty()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = spark.range(200).selectExpr(
        "id as doc_id", "rpad(string(id), 10, 'x') as text"
    )
    labels_df = docs_df.selectExpr("doc_id", "doc_id % 2 as odd")
    assert (
        len(
            collect_labelled_sample(
                docs_df, labels_df, "odd", SampleLimits(50, 10**6)
            )[0]
        )
        == 50
    )
    texts, labels = collect_labelled_sample(
        docs_df, labels_df, "odd", SampleLimits(50, 205)
    )
    assert [int(text.rstrip("x")) % 2 for text in texts.to_pylist()] == labels.tolist()
    repartitioned_texts, _ = collect_labelled_sample(
        docs_df.repartition(3), labels_df, "odd", SampleLimits(50, 205)
    )
    assert len(texts) == 20 and repartitioned_texts.equals(texts)


@pytest.mark.parametrize("most", [0, 1, 2, 40])
def test_sample_respects_limit_with_duplicate_ids(spark, most):
    docs_df = spark.range(3000).selectExpr("7L as doc_id", "string(id) as text")
    labels_df = create_small_df(spark, [(7, 1, 0)], LABELS.ddl)
    texts, _ = collect_labelled_sample(
        docs_df, labels_df, "quality", SampleLimits(most)
    )
    first_by_hash = docs_df.orderBy(xxhash64("text")).take(most)
    assert texts.to_pylist() == [row.text for row in first_by_hash]


@pytest.mark.parametrize(
    ("job", "label", "fold", "folds"),
    [
        (quality.run_quality_scores, "quality", 2, 4),
        (toxicity.run_toxicity_scores, "toxic", 0, 5),
    ],
)
def test_held_out_accuracy_on_sample_corpus(spark, sample_dir, job, label, fold, folds):
    labels_df = read_table(spark, sample_dir, LABELS)
    labelled_rows = job(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % folds == fold)
        for row in labelled_rows
    )
    for value in (0, 1):
        is_correct = [
            row.predicted == value
            for row in labelled_rows
            if row.held_out and row[label] == value
        ]
        assert np.mean(is_correct) >= 0.85
