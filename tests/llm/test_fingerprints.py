"""Tests that decoding fingerprints by peeling recovers the exact set difference of paragraphs."""

from random import Random

import pytest
import xxhash
from pyspark.sql.functions import col

from rollcall.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint,
)
from rollcall.operators.frames import create_small_df
from tests.llm.support import documents, edge_case_rows, uses_python_workers


def numbered_paragraphs(*ranges: range) -> str:
    return "\n".join(f"Paragraph {n}" for numbers in ranges for n in numbers)


def expected_diff(old_text: str | None, new_text: str | None) -> tuple:
    def hash_paragraphs(text: str | None) -> set[int]:
        paragraphs = {line.strip() for line in (text or "").split("\n")} - {""}
        return {
            int.from_bytes(xxhash.xxh64_digest(p.encode(), 42), signed=True)
            for p in paragraphs
        }

    before = hash_paragraphs(old_text)
    after = hash_paragraphs(new_text)
    dice_similarity = (
        2 * len(before & after) / (len(before) + len(after)) if before | after else 1
    )
    return (
        sorted(before - after),
        sorted(after - before),
        pytest.approx(dice_similarity),
    )


def test_compare_versions_recovers_diffs_of_any_size(spark):
    rng = Random(1)
    boundaries = [
        sorted(rng.choices(range(size), k=3)) for size in [5, 20, 80, 300] * 25
    ]
    pairs = [
        (numbered_paragraphs(range(b)), numbered_paragraphs(range(a, c)))
        for a, b, c in boundaries
    ]
    pairs += [
        (None, ""),
        (None, "A"),
        ("A\n\n B\r\nA", "B\nA"),
        (numbered_paragraphs(range(8000)), "A"),
    ]
    result_df = compare_versions(
        create_small_df(spark, pairs, "old string, new string"), "old", "new"
    )
    assert not uses_python_workers(result_df)
    assert [tuple(row.new_change) for row in result_df.collect()] == [
        expected_diff(*p) for p in pairs
    ]


def test_compare_fingerprints_decodes_small_diffs_and_returns_null_over_capacity(spark):
    old_text = numbered_paragraphs(range(2000))
    pairs = [
        (old_text, numbered_paragraphs(range(5, 2003))),
        (old_text, numbered_paragraphs(range(300, 2000))),
        (None, None),
    ]
    texts_df = create_small_df(spark, pairs, "was string, now string")
    old_col, new_col = col("was"), col("now")
    small_diff, large_diff, empty_diff = texts_df.select(
        compare_fingerprints(fingerprint(old_col), fingerprint(new_col)).alias("usual"),
        compare_fingerprints(
            fingerprint(old_col, 512), fingerprint(new_col, 512)
        ).alias("wide"),
        compare_fingerprints(fingerprint(old_col), fingerprint(new_col, 512)).alias(
            "mixed"
        ),
        fingerprint(old_col).alias("written"),
    ).collect()
    assert tuple(small_diff.usual) == expected_diff(*pairs[0])
    assert large_diff.usual is None and tuple(large_diff.wide) == expected_diff(
        *pairs[1]
    )
    assert tuple(empty_diff.usual) == ([], [], 1)
    assert small_diff.mixed is None and len(small_diff.written.split(",")) == 96


def test_identical_edge_case_texts_have_empty_diff(spark):
    docs_df = documents(spark, edge_case_rows()).selectExpr(
        "*", "text as copy", "0 as copy_change"
    )
    rows = compare_versions(docs_df, "text", "copy").collect()
    assert [(row.doc_id, row.text) for row in rows] == edge_case_rows()
    for row in rows:
        assert (row.text_fingerprint, row["a.b"]) == (row.copy_fingerprint, "extra")
        assert tuple(row.copy_change) == ([], [], 1)
    assert compare_versions(docs_df.limit(0), "text", "copy").isEmpty()
