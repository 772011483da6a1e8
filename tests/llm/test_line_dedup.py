"""Tests for line deduplication and its edit-distance join against a brute-force reference."""

from collections import Counter
from random import Random
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import line_dedup, long_lines
from rollcall.llm.edits import (
    PackedLines,
    batch_within_distance,
    probes,
    within_distance,
)
from rollcall.llm.line_dedup import EditTolerance, dedup_lines, drop_repeated_lines
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import collect_row_counts, edit_distance, collect_rows

RESULT_COLUMNS = ["doc_id", "text", "n_exact_lines", "n_near_lines"]


def apply_random_edits(rng: Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def brute_force(rows: list[tuple], tolerance: EditTolerance) -> list[tuple]:
    def is_near_duplicate(left: str, right: str) -> bool:
        min_len, max_len = sorted([len(left), len(right)])
        limit = max(tolerance.max_edits, max_len * tolerance.percent // 100)
        comparable = min_len >= max(tolerance.min_chars, max_len - limit)
        return comparable and edit_distance(left, right) <= limit

    seen, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            if line.strip() and line.strip() in seen:
                n_exact += 1
            elif any(is_near_duplicate(line.strip(), seen_line) for seen_line in seen):
                n_near += 1
            else:
                retained_lines.append(line)
            seen.add(line.strip())
        result.append((doc_id, "\n".join(retained_lines), n_exact, n_near))
    return result


def test_within_distance_matches_full_edit_distance():
    rng = Random(1)
    for _ in range(4000):
        left = "".join(rng.choices("ab", k=rng.randint(0, 14)))
        right = apply_random_edits(rng, left, rng.randint(0, 8))
        limit = rng.randint(0, 5)
        assert within_distance(left, right, limit) == (
            edit_distance(left, right) <= limit
        )


def test_batch_within_distance_matches_full_edit_distance():
    rng = Random(1)
    for _ in range(400):
        line = "".join(rng.choices("ab \0", k=rng.randint(0, 30)))
        variants = [apply_random_edits(rng, line, rng.randint(0, 12)) for _ in range(8)]
        limits = np.array([rng.randint(0, 7) for _ in variants])
        expected = [edit_distance(variant, line) for variant in variants] <= limits
        assert (
            batch_within_distance(variants, line, limits).tolist() == expected.tolist()
        )


def test_batch_within_distance_handles_mixed_length_pairs():
    rng = Random(10)
    for _ in range(150):
        lines = ["".join(rng.choices("ab \0ÿ", k=rng.randint(0, 50))) for _ in range(8)]
        edited = [apply_random_edits(rng, line, rng.randint(0, 25)) for line in lines]
        distances = np.array(list(map(edit_distance, lines, edited)))
        limits = (distances + rng.choices([-3, -1, 0], k=8)).clip(min=0)
        assert (
            batch_within_distance(lines, edited, limits).tolist()
            == (distances <= limits).tolist()
        )


@pytest.mark.parametrize("limit", [0, 1, 2, 3, 5])
def test_near_duplicates_share_segment_key_and_pass_sketch_filter(limit):
    rng = Random(limit)
    for _ in range(300):
        line = random_text(rng, 12)[: rng.randint(2 * limit + 1, 40)]
        pair = PackedLines(
            pa.array(sorted([line, apply_random_edits(rng, line, limit)], key=len))
        )
        shorter_keys, longer_keys = pair.segment_keys(limit)
        assert set(shorter_keys[: limit + 1]) & set(longer_keys)
        differing_bits = (
            np.bitwise_count(np.bitwise_xor(*word)) for word in pair.sketches()
        )
        assert sum(differing_bits) <= 4 * limit


def test_three_edits_require_26_probes():
    assert len(probes(3)) == 26


@pytest.mark.parametrize(
    ("tolerance", "slice_lines"), [(EditTolerance(), 2048), (EditTolerance(2, 8), 4)]
)
def test_dedup_matches_brute_force(spark, monkeypatch, tolerance, slice_lines):
    monkeypatch.setattr(line_dedup, "_SLICE_LINES", slice_lines)
    rng = Random(2)
    base_lines = [
        random_text(rng, 12)[:length] for length in (0, 9, 29, 31, 32, 36, 45)
    ]

    def make_line() -> str:
        return rng.choice(["", " "]) + apply_random_edits(
            rng, rng.choice(base_lines), rng.randint(0, 6)
        )

    rows = [
        (n - 20, "\n".join(make_line() for _ in range(rng.randint(1, 6))))
        for n in range(50)
    ]
    rng.shuffle(rows)
    result_df = dedup_lines(documents(spark, rows), tolerance).select(*RESULT_COLUMNS)
    assert sorted(collect_rows(result_df)) == brute_force(rows, tolerance)


def test_templated_line_dedup_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_SLICE_LINES", 4)
    rng = Random(4)
    names = ("".join(rng.choices("ab😀", k=rng.randint(0, 14))) for _ in range(100))
    rows = [
        (n, f"Made for the visitor {name} just now.") for n, name in enumerate(names)
    ]
    result_df = dedup_lines(documents(spark, rows)).select(*RESULT_COLUMNS)
    assert sorted(collect_rows(result_df)) == brute_force(rows, EditTolerance())


def test_edit_limit_is_five_percent_at_every_length(spark):
    rng = Random(5)
    rows, duplicate_ids = [], set()
    # Synthetic lines with evenly spaced edits, so that as few segments as possible stay intact.
    for length in [*range(70, 700), 1000, 5000]:
        for replacement, extra_edits in [("#", 0), ("", 0), ("#", 1), ("", 1)]:
            line = random_text(rng, length).replace(" ", "_")[:length]
            num_edits = max(3, length // 20) + extra_edits
            chars = list(line)
            for n in range(num_edits):
                chars[n * (length // (num_edits + 1)) + 5] = replacement
            rows += enumerate(rng.sample([line, "".join(chars)], 2), len(rows))
            duplicate_ids |= set() if extra_edits else {(len(rows) - 1,)}
    result_df = (
        dedup_lines(documents(spark, rows)).filter("n_near_lines = 1").select("doc_id")
    )
    assert set(collect_rows(result_df)) == duplicate_ids


@pytest.mark.parametrize(
    ("tolerance", "weight"), [(EditTolerance(), 1024), (EditTolerance(1, 8, 12), 8)]
)
def test_long_line_dedup_matches_brute_force(
    spark, monkeypatch, no_broadcasts, tolerance, weight
):
    monkeypatch.setattr(long_lines, "_SLICE_WEIGHT", weight)
    monkeypatch.setattr(long_lines, "_TRIED_SINGLY", 1)
    rng = Random(6)
    base_lines = [random_text(rng, 40)[:length] for length in (16, 78, 106)]
    base_lines += ["ab " * 30, "".join(rng.choices("ab", k=100))]
    rows = [
        (n, apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 10)))
        for n in range(100)
    ]
    result_df = dedup_lines(documents(spark, rows), tolerance).select(*RESULT_COLUMNS)
    assert sorted(collect_rows(result_df)) == brute_force(rows, tolerance)


def test_lines_sharing_only_short_phrases_have_disjoint_window_keys():
    rng = Random(7)
    phrases = [random_text(rng, 9)[:15] for _ in range(20)]
    # Synthetic lines that match only in runs of 15 characters.
    lines = (
        pa.chunked_array([[separator.join(phrases)]])
        for separator in ("#####", "%%%%%")
    )
    left_keys, right_keys = (
        long_lines.window_keys(EditTolerance(), (0, 1000), line) >> 1 for line in lines
    )
    assert len(left_keys) and not set(left_keys) & set(right_keys)


def test_shared_prefix_and_repetitive_lines_are_not_compared(spark, monkeypatch):
    def fail_on_any_rows(tolerance, batches):
        if any(map(len, batches)):
            raise RuntimeError("Unrelated lines were shuffled as rows")
        return iter(())

    monkeypatch.setattr(long_lines, "_closest", fail_on_any_rows)
    rng = Random(11)
    # Synthetic lines: some with a shared prefix and random suffix, and one that repeats a word.
    suffixes = ("".join(rng.choices(ascii_letters, k=400)) for _ in range(20))
    lines = [f"As was said before{suffix}" for suffix in suffixes]
    docs = documents(spark, list(enumerate([*lines, "again " * 300])))
    assert collect_row_counts(drop_repeated_lines(docs)) == collect_row_counts(docs)


@pytest.mark.parametrize("tolerance", [EditTolerance(), EditTolerance(1, 8, 30)])
def test_handles_clustered_edits_in_unicode_text(spark, tolerance):
    rng, pairs = Random(12), []
    # Synthetic lines with edits near the limit. "é", "ĩ" and "丩" end in the same UTF-8 byte.
    for length in range(80, 480):
        chars = rng.choices(ascii_letters + "éĩ丩😀", k=rng.choice([length, length, 7]))
        line = "".join(chars * length)[:length]
        start, end = sorted(
            rng.choices([0, length, *rng.sample(range(length), 2)], k=2)
        )
        num_edits = int(tolerance.limit(length) * rng.uniform(1, 2))
        edited_span = apply_random_edits(rng, line[start:end], num_edits)
        pairs.append(rng.sample([line, f"{line[:start]}{edited_span}#{line[end:]}"], 2))
    limits = [int(tolerance.limit(max(map(len, pair)))) for pair in pairs]
    duplicate_ids = [
        (2 * n + 1,)
        for n, pair in enumerate(pairs)
        if within_distance(*pair, limits[n])
    ]
    docs = documents(spark, list(enumerate(line for pair in pairs for line in pair)))
    result_df = dedup_lines(docs, tolerance).filter("text = ''").select("doc_id")
    assert (
        0 < len(duplicate_ids) < len(pairs)
        and sorted(collect_rows(result_df)) == duplicate_ids
    )


def test_invalid_utf8_bytes_are_treated_as_same_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    line_expr = "repeat(sha2('a', 256), 2) || string(unhex(if(id = 0, 'FF', '80')))"
    docs = spark.range(2).selectExpr("id as doc_id", f"{line_expr} as text")
    assert sorted(
        collect_rows(dedup_lines(docs).select("doc_id", "n_exact_lines"))
    ) == [(0, 0), (1, 1)]


def test_multiple_key_passes_find_all_matches(spark, monkeypatch):
    monkeypatch.setattr(long_lines, "_FEWEST_PASS_ROWS", 300)
    rng, rows = Random(9), []
    # Synthetic lines, each followed by a near duplicate in which only the last segment is intact.
    for line in (random_text(rng, 40).replace(" ", "_")[:100] for _ in range(200)):
        variant = "".join(
            "#" if pos in range(8, 80, 16) else char for pos, char in enumerate(line)
        )
        rows += enumerate([line, variant], len(rows))
    deduped_df = drop_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert sorted(collect_rows(deduped_df)) == rows[::2]


def test_near_miss_cluster_is_searched_in_bounded_tiles(spark, monkeypatch):
    original_search = long_lines._search

    def search_with_size_check(tolerance, batches):
        batches = list(batches)
        tile_sizes = Counter(
            tile for batch in batches for tile in batch["tile"].to_pylist()
        )
        if max(tile_sizes.values(), default=0) > 128:
            raise MemoryError("One tile holds much of the family")
        return original_search(tolerance, iter(batches))

    monkeypatch.setattr(long_lines, "_search", search_with_size_check)
    monkeypatch.setattr(long_lines, "_SLICE_WEIGHT", 64)
    monkeypatch.setattr(long_lines, "_FEWEST_PASS_ROWS", 10_000)
    rng = Random(8)
    # Synthetic lines with the same prefix and character counts, so counts cannot prune any pair.
    prefix = random_text(rng, 40)[:100]
    lines = [prefix + "".join(rng.sample("abcdefghijkl", 12)) for _ in range(300)]
    duplicate_ids = [
        (n,)
        for n, a in enumerate(lines)
        if any(within_distance(a, b, 5) for b in lines[:n])
    ]
    result_df = dedup_lines(documents(spark, list(enumerate(lines)))).filter(
        "text = ''"
    )
    assert (
        duplicate_ids
        and sorted(collect_rows(result_df.select("doc_id"))) == duplicate_ids
    )


def test_edge_case_rows_without_duplicate_lines_are_unchanged(spark):
    docs = documents(spark, edge_case_rows())
    assert collect_row_counts(drop_repeated_lines(docs)) == collect_row_counts(docs)
    assert dedup_lines(docs.limit(0)).isEmpty()


def test_drops_only_documents_emptied_by_dedup(spark, no_broadcasts):
    long_line = random_text(Random(3), 30_000)
    rows = [
        (1, f"A\n{long_line}"),
        (2, f"\n!{long_line[:-1]}\nA"),
        (3, "A\n\nB"),
        (None, "B\nC"),
    ]
    deduped_df = drop_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert collect_row_counts(deduped_df) == Counter([rows[0], (3, "\nB"), (None, "C")])


def test_multi_slice_block_preserves_distinct_lines(spark):
    line_expr = "repeat(sha2(string(id div 2), 256), 10) || repeat('!', int(id % 2))"
    docs = spark.range(40_000).selectExpr("id as doc_id", f"{line_expr} as text")
    assert collect_row_counts(drop_repeated_lines(docs).selectExpr("doc_id % 2")) == {
        (0,): 20_000
    }


def test_rejects_min_chars_too_small_for_max_edits():
    with pytest.raises(ValueError, match="min_chars"):
        EditTolerance(max_edits=3, min_chars=6)
