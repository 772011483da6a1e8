"""Byte-level BPE tokenization: encode a corpus, decode it, and incrementally re-encode edits.

Each function maps rows one to one without a shuffle, so duplicate rows and null ids are preserved
and empty input gives empty output. Texts are never truncated, and null is treated as empty. Results
have the `keep` columns (default: all) plus the computed ones, which replace any of the same name.
"""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from rollcall.llm.tables import read_documents
from rollcall.llm.tasks import to_list_array, with_computed_columns
from rollcall.llm.vocabulary import Vocabulary

_MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def load_vocabulary(rank_file: str | None = None) -> Vocabulary:
    """Load a BPE rank file, defaulting to the multilingual one in `$TOKENIZER_DIR`."""
    return Vocabulary.from_rank_file(
        rank_file or Path(os.environ["TOKENIZER_DIR"], _MULTILINGUAL_RANKS)
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add the `token_ids` of each `text`."""
    return _map_with_vocabulary(
        docs, vocabulary, _encode, "token_ids array<int>", keep, ["text"]
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add the bytes `decoded` from `token_ids`; null for a null list or any null or unknown id."""
    return _map_with_vocabulary(
        df, vocabulary, _decode, "decoded binary", keep, ["token_ids"]
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] | None = None
) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass through the Python workers."""

    def round_trip(vocab: Vocabulary, texts: pa.Array) -> list[pa.Array]:
        [ids] = _encode(vocab, texts)
        return [ids, *_decode(vocab, ids)]

    schema = "token_ids array<int>, decoded binary"
    return _map_with_vocabulary(docs, vocabulary, round_trip, schema, keep, ["text"])


def encode_revisions(
    docs: DataFrame,
    vocabulary: Vocabulary,
    previous: str | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `token_ids` and `last_tokens`, a table with one entry per byte prefix of `text`.

    `previous` names a column holding the table of an earlier revision, or null if there is none.
    Only entries near appended or edited text are then recomputed; `n_computed` counts them.
    """

    def encode_incrementally(
        vocab: Vocabulary, texts: pa.Array, tables: pa.Array | None = None
    ) -> list[pa.Array]:
        previous_tables = [None] * len(texts) if tables is None else tables.to_pylist()
        revisions = zip(texts.to_pylist(), previous_tables, strict=True)
        ids, last_tokens, n_computed = zip(
            *(vocab.revise(text, table or []) for text, table in revisions)
        )
        return [
            pa.array(ids, _TOKEN_IDS_TYPE),
            pa.array(last_tokens, _TOKEN_IDS_TYPE),
            pa.array(n_computed, pa.int64()),
        ]

    schema = "token_ids array<int>, last_tokens array<int>, n_computed bigint"
    return _map_with_vocabulary(
        docs,
        vocabulary,
        encode_incrementally,
        schema,
        keep,
        ["text", *filter(None, [previous])],
    )


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Count and checksum the `token_ids`, and replace the `decoded` bytes with their checksum."""
    serialized_ids = array_join(col("token_ids").cast("array<string>"), ",")
    digests = {
        "n_tokens": size("token_ids").cast("bigint"),
        "ids_sha256": sha2(serialized_ids, 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("decoded")


def run_token_digests(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and both checksums."""
    docs = read_documents(spark, data_dir)
    encoded = encode_and_decode(docs, load_vocabulary(rank_file), keep=["doc_id"])
    return with_token_digests(encoded).drop("token_ids")


def _map_with_vocabulary(
    df: DataFrame,
    vocabulary: Vocabulary,
    compute: Callable[..., list[pa.Array]],
    schema: str,
    keep: Sequence[str] | None,
    input_cols: Sequence[str],
) -> DataFrame:
    # Each worker deserializes a broadcast once, so its tasks share lookup tables and cached pieces.
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        df,
        lambda *columns: compute(broadcast_vocab.value, *columns),
        schema,
        keep,
        input_cols,
    )


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> list[pa.Array]:
    ids = [vocabulary.encode(text) for text in texts.to_pylist()]
    return [
        to_list_array(
            np.frombuffer(b"".join(ids), np.int32),
            [len(token_ids) for token_ids in ids],
        )
    ]


def _decode(vocabulary: Vocabulary, ids: pa.ListArray) -> list[pa.Array]:
    token_bytes = vocabulary.spellings
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    tokens = token_bytes.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(token_bytes)))
    )
    decoded = pc.binary_join(
        to_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
    )
    return [pc.if_else(ids.is_valid(), decoded, None)]
