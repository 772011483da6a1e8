"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import sys
import weakref
from hashlib import sha256
from random import Random

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import tokens
from rollcall.llm.tables import read_documents
from rollcall.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from rollcall.operators.frames import create_small_df
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import collect_rows

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}
TEXT_STRATEGY = st.text(
    "aet h'sl.019\n\t\r\x1c\x85\xa0\u3000éß語😀\u0301-=", max_size=60
)
HYPOTHESIS_SETTINGS = settings(max_examples=300, deadline=None, database=None)


def build_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in vocabulary.tokens.items()}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return build_tiktoken_encoding(vocabulary).encode_ordinary


@HYPOTHESIS_SETTINGS
@given(TEXT_STRATEGY)
def test_encoding_matches_tiktoken(vocabulary, expected_ids, text):
    assert list(vocabulary.encode(text)) == expected_ids(text)


def test_pretokenization_matches_tiktoken_for_all_letters_digits_and_whitespace():
    # Any other character is grouped with the apostrophe, which prevents the only merge.
    vocabulary = Vocabulary(BYTE_VOCABULARY | {b"'s": 256})
    chars = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    text = "".join(f"{char}'s" for char in chars)
    assert vocabulary.encode(text).tolist() == build_tiktoken_encoding(
        vocabulary
    ).encode_ordinary(text)


def test_code_points_unknown_to_tiktoken_are_not_treated_as_letters(
    vocabulary, expected_ids
):
    text = "a\ua7ce's \U000323b0'll 1\U00011de0've"
    assert (
        list(vocabulary.encode(text))
        == vocabulary.revise(text, [])[0]
        == expected_ids(text)
    )


def test_tie_breaking_on_repeated_characters_matches_tiktoken(vocabulary, expected_ids):
    for text in (char * length for char in "a=- 0語" for length in (2, 3, 7, 65, 3001)):
        assert list(vocabulary.encode(text)) == expected_ids(text)


def test_token_unreachable_by_merges_matches_only_whole_piece():
    vocabulary = Vocabulary(
        BYTE_VOCABULARY | {b"bc": 256, b"ab": 257, b"cd": 258, b"abcd": 259}
    )
    assert list(vocabulary.encode("abcd")) == [259]
    assert list(vocabulary.encode("abcde")) == build_tiktoken_encoding(
        vocabulary
    ).encode_ordinary("abcde")


def test_rejects_invalid_ranks():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="ranks before"):
        Vocabulary(BYTE_VOCABULARY | {b"abc": 256, b"ab": 257})


@HYPOTHESIS_SETTINGS
@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
def test_incremental_encoding_matches_full_encoding(
    vocabulary, expected_ids, head, old, new, tail
):
    _, table, _ = vocabulary.revise(head + old + tail, [])
    ids, updated_table, _ = vocabulary.revise(head + new + tail, table)
    assert ids == expected_ids(head + new + tail)
    assert updated_table == vocabulary.revise(head + new + tail, [])[1]


def test_appends_and_edits_recompute_only_nearby_entries(
    spark, vocabulary, expected_ids
):
    text = random_text(Random(1), 500) + " unfinish"
    versions = [text + "ed", text[:900] + "X" + text[905:], text, None]
    initial_df = create_small_df(
        spark, [(text, version) for version in versions], "text string, next string"
    )
    state_df = tokens.encode_revisions(initial_df, vocabulary).selectExpr(
        "next as text", "last_tokens"
    )
    results = tokens.encode_revisions(
        state_df, vocabulary, previous="last_tokens"
    ).collect()
    assert [row.token_ids for row in results] == [
        expected_ids(version or "") for version in versions
    ]
    appended, edited, unchanged, emptied = (row.n_computed for row in results)
    assert (appended, unchanged, emptied) == (2, 0, 0)
    assert 0 < edited < 20


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    docs = documents(spark, edge_case_rows())
    result_df = tokens.decode(tokens.encode(docs, vocabulary), vocabulary)
    assert sorted(result_df.columns) == sorted(docs.columns)
    assert collect_rows(
        result_df.select("doc_id", "token_ids", "decoded", "`a.b`")
    ) == [
        (doc_id, expected_ids(text or ""), (text or "").encode(), "extra")
        for doc_id, text in edge_case_rows()
    ]
    assert tokens.encode_and_decode(docs.limit(0), vocabulary).isEmpty()


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [([],), (None,), ([5, None],), ([-1],), ([10**6],), ([5],)]
    decoded_df = tokens.decode(
        create_small_df(spark, rows, "token_ids array<int>"), vocabulary, keep=[]
    )
    assert collect_rows(decoded_df) == [(b"",), *[(None,)] * 4, (vocabulary.tokens[5],)]


def test_sample_corpus_digests_match_tiktoken(spark, sample_dir, expected_ids):
    def compute_digests(text: str) -> tuple:
        ids = expected_ids(text)
        ids_csv = ",".join(map(str, ids))
        return (
            len(ids),
            sha256(ids_csv.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    texts = collect_rows(read_documents(spark, sample_dir).select("doc_id", "text"))
    expected = sorted((doc_id, *compute_digests(text or "")) for doc_id, text in texts)
    assert sorted(collect_rows(tokens.run_token_digests(spark, sample_dir))) == expected


def test_vocabulary_is_freed_without_cyclic_gc():
    vocabulary = Vocabulary(BYTE_VOCABULARY)
    vocabulary.encode("some text")
    weak_ref = weakref.ref(vocabulary)
    del vocabulary
    assert weak_ref() is None
