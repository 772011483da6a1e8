"""Byte-level BPE encoding using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: running BPE on the pair's bytes returns the same two tokens. Dropping the last token
of an encoding therefore gives the encoding of a prefix, and only one of the tokens ending at a
given byte is compatible with the last token of the preceding prefix. A table of these last tokens
represents the encoding of every prefix, and appending bytes never changes an existing entry.
"""

import base64
import math
import re
import weakref
from array import array
from collections.abc import Mapping, Sequence
from functools import cached_property, lru_cache, partial
from itertools import accumulate, pairwise
from os.path import commonprefix
from pathlib import Path

import pyarrow as pa
import regex

# Pre-tokenisation pattern published with the GPT-2 family of rank files. Tokens never span pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that `regex` treats as letters or digits but that postdate tiktoken's Unicode version.
_NEW_CODE_POINTS = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D"
    " 107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F"
    " 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA"
    " 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24"
    " 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED"
    " 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
_NEW_CHARACTERS = re.sub(
    " ?([0-9A-F]+)", lambda match: chr(int(match[1], 16)), _NEW_CODE_POINTS
)
# The leading wide range rejects most characters without checking the many narrow ranges.
_NEW_CHARACTER = re.compile(
    f"[{_NEW_CHARACTERS[0]}-{_NEW_CHARACTERS[-1]}](?<=[{_NEW_CHARACTERS}])"
)
_NONCHARACTER = "\uffff"

_PIECE_CACHE_SIZE = 300_000
_MAX_CACHED_PIECE_LENGTH = 64
_PAIR_CACHE_SIZE = 200_000


class Vocabulary:
    """BPE vocabulary in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._splitter = regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        # Avoid reference cycles so a worker frees the caches as soon as it drops the vocabulary.
        self._compatible = partial(_compatible, self._halves, self._merges)
        self._endings = _build_suffix_token_index(self._learn_merges())
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._compatible)
        self._pieces = _PieceCache(weakref.proxy(self))

    def __reduce__(self) -> tuple:
        return Vocabulary, (self._ranks, self._splitter.pattern)

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a `.tiktoken` file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @cached_property
    def spellings(self) -> pa.Array:
        """Token bytes indexed by id, with null for unused ids."""
        return pa.array(map(self.tokens.get, range(max(self.tokens) + 1)), pa.binary())

    def encode(self, text: str) -> array:
        """Encode `text` as token ids, treating special tokens as ordinary text."""
        return array("i", b"".join(map(self._pieces.__getitem__, self._split(text))))

    def extend(self, last_tokens: list[int], piece: bytes) -> list[int]:
        """Extend an empty or partial last-token table in place to cover all of `piece`."""
        suffix_index = self._endings
        is_compatible = self._may_follow
        start = 0
        for end in range(len(last_tokens) + 1, len(piece) + 1):
            # The longest suffix that is also a token prefix contains every token ending here.
            while (candidates := suffix_index.get(piece[start:end])) is None:
                start += 1
            for size, token in candidates:
                if size == end or is_compatible(last_tokens[-size], token):
                    last_tokens.append(token)
                    break
        return last_tokens

    def read_off(self, last_tokens: Sequence[int], piece: bytes) -> list[int]:
        """Backtrack through the table for token ids. A piece in the vocabulary is never split."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, end = [], len(piece)
        while end:
            ids.append(last_tokens[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def revise(
        self, text: str, old_table: Sequence[int]
    ) -> tuple[list[int], list[int], int]:
        """Re-encode `text` incrementally; return its ids, table and number of recomputed entries.

        An entry depends only on the bytes since the start of its piece, so only the pieces between
        the first and last change are recomputed, starting from the first changed byte.
        """
        old = b"".join(self.tokens[token][-1:] for token in old_table)
        new = text.encode()
        prefix_len = len(commonprefix([old, new]))
        suffix_len = len(commonprefix([old[prefix_len:][::-1], new[prefix_len:][::-1]]))
        old_ends = dict(self._piece_bounds(old.decode()))

        ids, table, num_computed = [], [], 0
        for start, end in self._piece_bounds(text):
            in_suffix = start >= len(new) - suffix_len
            shift = len(old) - len(new) if in_suffix else 0
            unchanged_end = end + shift if in_suffix else min(end, prefix_len)
            reused = old_table[
                start + shift : min(old_ends.get(start + shift, 0), unchanged_end)
            ]
            entries = self.extend(list(reused), new[start:end])
            ids += self.read_off(entries, new[start:end])
            table += entries
            num_computed += len(entries) - len(reused)
        return ids, table, num_computed

    def _split(self, text: str) -> list[str]:
        """Pre-tokenise `text`, treating characters unknown to tiktoken as unassigned."""
        masked, num_masked = _NEW_CHARACTER.subn(_NONCHARACTER, text)
        if not num_masked:
            return self._splitter.findall(text)
        return [
            text[piece.start() : piece.end()]
            for piece in self._splitter.finditer(masked)
        ]

    def _piece_bounds(self, text: str) -> list[tuple[int, int]]:
        sizes = (len(piece.encode()) for piece in self._split(text))
        return list(pairwise(accumulate(sizes, initial=0)))

    def _learn_merges(self) -> dict[bytes, int]:
        """Recover each token's merge pair and return the tokens reachable by merging."""
        reachable = {
            token: rank for token, rank in self._ranks.items() if len(token) == 1
        }

        def find_merge_pair(token: bytes) -> tuple[int, int] | None:
            pairs = (
                (reachable.get(token[:i]), reachable.get(token[i:]))
                for i in range(1, len(token))
            )
            return next(
                (p for p in pairs if None not in p and self._compatible(*p)), None
            )

        for rank, token in sorted(self.tokens.items()):
            if pair := find_merge_pair(token):
                reachable[token], self._halves[rank], self._merges[pair] = (
                    rank,
                    pair,
                    rank,
                )
        if any(
            find_merge_pair(token) for token in self._ranks.keys() - reachable.keys()
        ):
            raise ValueError(
                "A token ranks before one of the two that it is merged from"
            )
        return reachable


def _compatible(halves: dict, merges: dict, left: int, right: int) -> bool:
    """Check that no higher-priority merge crosses the boundary between `left` and `right`.

    Merges along the boundary are undone in reverse order. Rank ties go to the leftmost merge.
    """
    rank_limit = math.inf
    while merges.get((left, right), rank_limit) >= rank_limit:
        if left in halves and (left > right or right not in halves):
            rank_limit, left = left, halves[left][1]
        elif right in halves:
            rank_limit, right = right + 1, halves[right][0]
        else:
            return True
    return False


def _build_suffix_token_index(
    ranks: Mapping[bytes, int],
) -> dict[bytes, tuple[tuple[int, int], ...]]:
    """Map each token prefix to the (length, id) of every token it ends with, longest first."""
    entries = {token: (len(token), rank) for token, rank in ranks.items()}
    prefixes = {token[:size] for token in ranks for size in range(1, len(token) + 1)}
    return {
        prefix: tuple(
            entries[prefix[i:]] for i in range(len(prefix)) if prefix[i:] in entries
        )
        for prefix in prefixes
    }


class _PieceCache(dict[str, bytes]):
    """Two-generation cache of packed token ids by piece, to avoid re-encoding common words.

    When the cache fills, its entries move to the old generation and are promoted back on access.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._retired: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        packed = self._retired.pop(text, None)
        if packed is None:
            piece = text.encode()
            ids = self._vocabulary.read_off(self._vocabulary.extend([], piece), piece)
            packed = array("i", ids).tobytes()
        if len(self) >= _PIECE_CACHE_SIZE:
            self._retired = dict(self)
            self.clear()
        if len(text) <= _MAX_CACHED_PIECE_LENGTH:
            self[text] = packed
        return packed
