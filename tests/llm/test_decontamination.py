"""Tests for benchmark decontamination against brute-force and SQL reference implementations."""

import re
from random import Random

import pytest

from rollcall.llm import decontamination
from rollcall.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_contamination,
)
from rollcall.llm.sql import CONTAMINATION_SQL
from rollcall.llm.tables import BENCHMARK
from rollcall.operators import joins
from rollcall.operators.frames import create_small_df
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    uses_python_workers,
)
from tests.support import assert_matches_sql, collect_row_counts


def brute_force(
    text: str | None, items: list[tuple], containment: ContainmentConfig
) -> list[tuple]:
    normalized_text = " ".join(["", *re.findall(r"[^\W_]+", (text or "").lower()), ""])
    matches = set()
    for item_id, item_text in items:
        words = re.findall(r"[^\W_]+", (item_text or "").lower())
        starts = range(max(len(words) - containment.words + 1, bool(words)))
        shingles = {
            " ".join(words[start : start + containment.words]) for start in starts
        }
        num_matched = sum(f" {shingle} " in normalized_text for shingle in shingles)
        if num_matched and 100 * num_matched >= containment.percent * len(shingles):
            matches.add((item_id, num_matched / len(shingles)))
    return sorted(matches)


@pytest.mark.parametrize(
    ("containment", "large"),
    [(ContainmentConfig(), False), (ContainmentConfig(3, 50), True)],
)
def test_contamination_matches_brute_force(
    spark, monkeypatch, no_broadcasts, containment, large
):
    if large:
        monkeypatch.setattr(decontamination, "TASK_BYTES", 0)
        monkeypatch.setattr(joins, "TASK_BYTES", 0)
    rng = Random(1)
    prompt = "Which of these four answers is the best one?"
    questions = [
        random_text(rng, num_words) for num_words in (2, 4, 5, 8, 12, 20, 41, 90, 300)
    ]
    questions += [f"{prompt} {random_text(rng, rng.randint(1, 9))}" for _ in range(40)]
    items = [
        *enumerate(questions),
        (3, questions[3]),
        (90, questions[4]),
        (91, None),
        (92, "?!"),
    ]

    def make_text_with_excerpt(question: str) -> str:
        words = question.upper().split()
        excerpt = ",\n".join(words[: round(len(words) * rng.uniform(0.5, 1.1))])
        return f"{random_text(rng, rng.choice([0, 10, 300]))} {excerpt} {random_text(rng, 10)}"

    texts = [make_text_with_excerpt(question) for question in questions[:12] * 8]
    rows = [
        *enumerate(texts),
        (500, f"{random_text(rng, 30_000)} {questions[3]}"),
        *edge_case_rows(),
    ]
    benchmark_df = create_small_df(spark, items, BENCHMARK.ddl)
    result_df = find_contamination(documents(spark, rows), benchmark_df, containment)
    assert not uses_python_workers(result_df)
    actual = [
        (row.doc_id, [tuple(match) for match in row.matches])
        for row in result_df.collect()
    ]
    expected = [
        (doc_id, brute_force(text, items, containment)) for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_drop_contaminated_preserves_clean_rows(spark):
    question = random_text(Random(2), 15)
    benchmark_df = create_small_df(spark, [(None, question)], BENCHMARK.ddl)
    docs_df = documents(
        spark, [(None, question), (9006, f"So: {question}"), *edge_case_rows()]
    )
    assert collect_row_counts(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_row_counts(documents(spark, edge_case_rows()))
    assert collect_row_counts(
        drop_contaminated(docs_df, benchmark_df.limit(0))
    ) == collect_row_counts(docs_df)
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()


def test_sample_corpus_matches_sql(spark, sample_dir):
    result_df = decontamination.run_contamination(spark, sample_dir)
    assert_matches_sql(
        result_df, CONTAMINATION_SQL, sample_dir, ["documents", "benchmark"]
    )
