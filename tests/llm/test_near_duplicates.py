"""Tests for the Jaccard similarity join against brute-force and SQL references."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from rollcall.llm import near_duplicates
from rollcall.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from rollcall.llm.sql import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import assert_matches_sql, collect_row_counts


def shingles(text: str | None, width: int = 5) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force(rows: list[tuple], config: SimilarityConfig) -> Counter:
    shingle_sets = [shingles(text, config.words) for _, text in rows]
    groups = [{idx} for idx in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        union = len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        if overlap and 100 * overlap >= config.percent * union:
            for idx in (merged := groups[left] | groups[right]):
                groups[idx] = merged
    component_ids = [
        min({rows[idx][0] for idx in group} - {None}, default=None) for group in groups
    ]
    return Counter(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            strict=True,
        )
    )


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    words = text.split()
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicate_rows() -> list[tuple]:
    """Build rows of edited copies, overlapping excerpts, combined phrases and edge cases."""
    rng = Random(1)
    source_words = random_text(rng, 400).split()
    phrases = [random_text(rng, 12) for _ in range(7)]
    originals = [random_text(rng, num_words) for num_words in (3, 8, 40, 90, 200)]
    texts = [
        replace_random_words(rng, text, rng.randint(0, 4))
        for text in originals
        for _ in range(20)
    ]
    texts += [
        " ".join(source_words[pos : pos + rng.randint(50, 70)])
        for pos in range(0, 330, 5)
    ]
    texts += [
        " ".join(sorted(rng.sample(phrases, rng.randint(2, 6)))) for _ in range(60)
    ]
    texts += ["Two WORDS", "two\twords\n", "two words", "É", "é"]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(words=1, percent=60)]
)
def test_groups_match_brute_force(spark, no_broadcasts, likeness):
    rows = make_near_duplicate_rows()
    groups_df = near_duplicate_groups(documents(spark, rows), likeness)
    assert collect_row_counts(groups_df) == brute_force(rows, likeness)


def test_jaccard_join_links_and_members_match_brute_force(spark, no_broadcasts):
    rows = make_near_duplicate_rows()
    shingle_sets = {text: shingles(text) for text in {text or "" for _, text in rows}}
    min_id_by_text = {
        text: min(
            {n for n, row_text in rows if (row_text or "") == text} - {None},
            default=None,
        )
        for text in shingle_sets
    }

    def score_link(left: str, right: str) -> tuple[int, float] | None:
        overlap = len(shingle_sets[left] & shingle_sets[right])
        union = len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        return (
            (overlap, overlap / union) if overlap and 4 * overlap >= 3 * union else None
        )

    def build_member_row(doc_id: int | None, text: str) -> tuple:
        num_matches = sum(
            bool(score_link(text, other_text or "")) for _, other_text in rows
        )
        return (
            doc_id,
            min_id_by_text[text],
            len(shingle_sets[text]),
            max(num_matches - 1, 0),
        )

    joined = jaccard_join(documents(spark, rows))
    assert collect_row_counts(joined.links) == Counter(
        (*sorted(map(min_id_by_text.get, pair)), *score_link(*pair))
        for pair in combinations(shingle_sets, 2)
        if score_link(*pair)
    )
    assert collect_row_counts(joined.members) == Counter(
        build_member_row(doc_id, text or "") for doc_id, text in rows
    )


def test_dedup_uses_inclusive_threshold_and_keeps_one_row_per_group(spark):
    words = "a b c d e f g h i".split()
    # With 3, 4 and 2 shingles: the first two have similarity 0.75; the last is below the threshold.
    rows = [
        (2, " ".join(words[:7])),
        (1, " ".join(words[:8])),
        (3, " ".join(words[:6])),
    ]
    docs = documents(spark, [*rows, (None, rows[0][1]), *edge_case_rows()])
    expected_df = documents(spark, [*rows[1:], *dict.fromkeys(edge_case_rows())])
    assert collect_row_counts(drop_near_duplicates(docs)) == collect_row_counts(
        expected_df
    )


def test_candidate_count_is_linear_for_large_cluster(spark, monkeypatch):
    candidate_counts = []
    verify_pairs = near_duplicates._links

    def count_and_verify(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", count_and_verify)
    rng = Random(2)
    original = random_text(rng, 200)
    rows = [(n, replace_random_words(rng, original, n % 4)) for n in range(1500)]
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert collect_row_counts(groups_df.select("component_id")) == {(0,): 1500}
    assert sum(candidate_counts) < 3 * 1500


def test_texts_just_below_threshold_do_not_generate_all_pairs(spark, monkeypatch):
    candidate_counts = []
    verify_pairs = near_duplicates._links

    def count_and_verify(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", count_and_verify)
    monkeypatch.setattr(near_duplicates, "_TILE_TEXTS", 128)
    monkeypatch.setattr(near_duplicates, "_CROWD", 8)
    rng = Random(3)
    # Synthetic texts, each combining five or six of fourteen shared passages.
    passages = [random_text(rng, 150) for _ in range(14)]
    rows = [
        (n, " ".join(sorted(rng.sample(passages, 6 - (n < 20))))) for n in range(500)
    ]
    assert collect_row_counts(
        near_duplicate_groups(documents(spark, rows))
    ) == brute_force(rows, SimilarityConfig())
    assert sum(candidate_counts) < 10 * len(rows)


def test_jaccard_join_returns_all_links_in_dense_cluster(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE_TEXTS", 32)
    original = random_text(Random(4), 100)
    joined = jaccard_join(
        documents(spark, [(n, f"{original} w{n}") for n in range(60)])
    )
    assert collect_row_counts(joined.links.select("doc_id", "other_id")) == Counter(
        combinations(range(60), 2)
    )


def test_empty_input_has_no_groups_or_links(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
    joined = jaccard_join(documents(spark, []))
    assert joined.links.isEmpty() and joined.members.isEmpty()


def test_sample_corpus_groups_match_sql(spark, sample_dir):
    groups_df = near_duplicates.run_near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups_df, NEAR_DUPLICATE_GROUPS_SQL, sample_dir, ["documents"])
