"""Vectorised word tokenisation of text batches, using flat arrays to avoid per-word loops."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from rollcall.llm.tasks import sizes_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"


class Words:
    """Word offsets for a batch of texts split on `separators`, which must include the line feed.

    `data` holds all texts in UTF-8, each followed by a line feed. Text `t` starts at byte
    `text_starts[t]` and contains words `first_word[t]:first_word[t + 1]`. Word `w` spans
    bytes `starts[w]:ends[w]`.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
    ):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.data = b"\n".join([*encoded, b""])
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in encoded])
        self._separators = separators

        is_word_byte = self.translated(
            bytes(byte not in separators for byte in range(256))
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte.view(bool), prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first_word = np.searchsorted(self.starts, self.text_starts)
        self.per_text = np.diff(self.first_word)

    def __len__(self) -> int:
        return len(self.starts)

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte of `data` through a 256-entry lookup table."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def spans(
        self, first: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of word ranges within their texts, in code points."""
        continuations = np.flatnonzero(np.frombuffer(self.data, np.uint8) >> 6 == 0b10)

        def to_char_offset(byte_offset: np.ndarray) -> np.ndarray:
            return byte_offset - np.searchsorted(continuations, byte_offset)

        text_idx = np.searchsorted(self.first_word, first, side="right") - 1
        base = to_char_offset(self.text_starts[text_idx])
        last = first + counts - 1
        return (
            to_char_offset(self.starts[first]) - base,
            to_char_offset(self.ends[last]) - base,
        )

    @cached_property
    def dictionary(self) -> tuple[list[bytes], np.ndarray]:
        """Dictionary encoding of the ASCII-lowercased words: distinct values and per-word codes."""
        word_bytes = self.data.lower().translate(None, self._separators)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, ignoring ASCII case."""
        vocab, codes = self.dictionary
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            codes
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
