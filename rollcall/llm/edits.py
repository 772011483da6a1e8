"""Executor-side steps of an edit-distance join: segment keys, filtering and verification.

If a line is split into `limit` + 1 segments, `limit` edits leave at least one segment intact and
near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Edit distance is measured
in code points.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollcall.llm.tasks import flatten_binary_values, sizes_to_offsets
from rollcall.llm.words import mix64

HISTOGRAM_BINS = 32

_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_BATCH_BITS = 4_000_000


@dataclass(frozen=True)
class EditTolerance:
    """Edit-distance threshold: the greater of `max_edits` and `percent` of the longer line's length.

    Lines shorter than `min_chars` require an exact match.
    """

    max_edits: int = 3
    min_chars: int = 30
    percent: int = 5

    def __post_init__(self):
        if not 0 <= 2 * self.max_edits < self.min_chars:
            raise ValueError("min_chars must be more than twice max_edits")
        if not 0 <= self.percent < 50:
            raise ValueError("percent must be at least 0 and below 50")

    @property
    def long_chars(self) -> float:
        """The minimum length at which `percent` allows more edits than `max_edits`."""
        return (
            math.ceil(100 * (self.max_edits + 1) / self.percent)
            if self.percent
            else math.inf
        )

    def limit(self, max_length: int | np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed, given the length of the longer line."""
        return np.maximum(np.int64(max_length) * self.percent // 100, self.max_edits)


class PackedLines:
    """A batch of lines packed into one array, storing the last UTF-8 byte of each code point.

    Equal characters map to equal bytes, so keys and filters built on them have no false negatives.
    """

    def __init__(self, lines: pa.Array | pa.ChunkedArray):
        encoded = flatten_binary_values(lines, np.uint8)
        self._points = encoded[np.roll(encoded & 0xC0 != 0x80, -1)]
        self.lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
        self._offsets = sizes_to_offsets(self.lengths)

    def segment_keys(self, limit: int) -> np.ndarray:
        """Return a hash matrix with one row per line and one column per entry in `probes`.

        Each hash combines a substring with the target line length and segment index.
        """
        length_diff, segment, shift = probes(limit).T
        length = self.lengths[:, None] - length_diff
        base_offsets = self._offsets[:-1, None] + shift
        starts = base_offsets + segment * length // (limit + 1)
        ends = base_offsets + (segment + 1) * length // (limit + 1)

        powers = _hash_base_powers(len(self._points).bit_length())
        prefix_sums = np.zeros(len(self._points) + 1, np.uint64)
        np.cumsum(self._points * powers[: len(self._points)], out=prefix_sums[1:])
        hashes = (prefix_sums[ends] - prefix_sums[starts]) * _hash_base_powers(
            len(self._points).bit_length(), -1
        )[starts]
        return mix64(hashes ^ mix64((length * (limit + 1) + segment).astype(np.uint64)))

    def window_hashes(
        self, rows: np.ndarray, starts: np.ndarray, width: int, seeds: np.ndarray
    ) -> np.ndarray:
        """Return seeded hashes of the windows at `starts`, with one row per selected line.

        The hash is undefined for windows that extend past the end of their line.
        """
        span = int(starts.max()) + width
        # View the eight characters starting at each position as one uint64.
        strided_view = np.ndarray(
            (len(self._points), span), "<u8", self._padded, strides=(1, 1)
        )
        words = strided_view[self._offsets[rows]]
        if width < 8:
            words &= (1 << 8 * width) - 1
        hashes = seeds
        for offset in [*range(0, width - 8, 8), max(width - 8, 0)]:
            prev_hashes = hashes
            hashes = words.take(starts + offset, 1)
            hashes += prev_hashes
            hashes *= _HASH_BASE
        hashes ^= hashes >> 32
        return hashes

    def parities(self, rows: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a parity bitmask for each substring, in which every character toggles one bit.

        An edit changes at most two bits, including the character it shifts in or out at the end.
        """
        offsets = self._offsets[rows] + starts
        remaining = self.lengths[rows] - starts
        steps = np.arange(width)[:, None]
        bits = np.uint32(steps < remaining) << (self._padded[offsets + steps] & 31)
        return np.bitwise_xor.reduce(bits)

    def tallies(self) -> np.ndarray:
        """Return a binned character histogram for each line, with counts modulo 256.

        An edit changes two counts, or one count and the length, by at most one each.
        """
        lengths = self.lengths
        bin_idx = (
            np.repeat(np.arange(len(lengths)) * HISTOGRAM_BINS, lengths)
            + self._points % HISTOGRAM_BINS
        )
        counts = np.bincount(bin_idx, minlength=len(lengths) * HISTOGRAM_BINS)
        return counts.astype(np.uint8).reshape(-1, HISTOGRAM_BINS)

    def pair_counts(self) -> np.ndarray:
        """Return a character bigram histogram for each line, with counts modulo 256.

        An edit changes at most four counts.
        """
        chars = self._points.astype(np.int64) % HISTOGRAM_BINS
        lengths = self.lengths
        prev_chars = np.roll(chars, 1)
        num_bins = HISTOGRAM_BINS**2
        prev_chars[self._offsets[:-1]] = 0
        bin_idx = (
            np.repeat(np.arange(len(lengths)) * num_bins, lengths)
            + prev_chars * HISTOGRAM_BINS
            + chars
        )
        return (
            np.bincount(bin_idx, minlength=len(lengths) * num_bins)
            .astype(np.int8)
            .reshape(-1, num_bins)
        )

    def sketches(self) -> list[np.ndarray]:
        """Return two 64-bit words per line, in which every character bigram toggles one bit.

        An edit removes at most two bigrams and adds at most two, so it changes at most four bits.
        """
        chars = self._points.astype(np.uint64)
        prev_chars = np.roll(chars, 1)
        prev_chars[self._offsets[:-1]] = 0
        bigram_hashes = mix64(prev_chars << 32 | chars)
        words = (
            ((bigram_hashes >> 6 & 1) ^ half) << (bigram_hashes & 63) for half in (0, 1)
        )
        return [np.bitwise_xor.reduceat(word, self._offsets[:-1]) for word in words]

    @cached_property
    def _padded(self) -> np.ndarray:
        return np.append(self._points, np.zeros(self.lengths.max() + 8, np.uint8))


class WindowLayout:
    """Positions of the index and probe windows for lines in one length class.

    A key identifies a window and the position bucket (zone) it starts in. A line has up to
    `max_segments` segments of equal `width`. It is indexed under the first two windows of each
    segment, in every zone where they could occur in a line of equal or shorter length. A line
    therefore only needs to probe every second window, at positions where a segment could occur.
    """

    def __init__(self, width: int, max_segments: int, max_length: int):
        stride = min(width, 2)
        zone_size = 2 * max_segments
        self.width, self.size = width, width - stride + 1

        # At least one intact segment has no more edits than segments on each side of it.
        segment, offset = np.divmod(np.arange(max_segments * stride), stride)
        start = segment * width + offset
        min_start = start - segment
        max_start = start + np.minimum(segment, max_segments - 1 - segment)
        probe_starts = np.arange(0, max_length - self.size + 1, stride)
        probe_starts = probe_starts[
            min_start.searchsorted(probe_starts, "right")
            > max_start.searchsorted(probe_starts)
        ]

        in_bounds = start + self.size <= max_length
        base_zone = start // zone_size
        min_zone = min_start // zone_size
        max_zone = max_start // zone_size
        crosses_zone = in_bounds & (min_zone != max_zone)
        unaligned = in_bounds & (start % stride > 0)
        probe_segments = np.full(len(probe_starts), max_segments)
        probe_segments[probe_starts.searchsorted(start[in_bounds & ~unaligned])] = (
            segment[in_bounds & ~unaligned]
        )
        adjacent_zones = (min_zone + max_zone - base_zone)[crosses_zone]
        self.starts = np.concatenate(
            [probe_starts, start[unaligned], start[crosses_zone]]
        )
        self.zones = np.concatenate(
            [probe_starts // zone_size, base_zone[unaligned], adjacent_zones]
        )
        self._segments = np.int32(
            np.concatenate([probe_segments, segment[unaligned], segment[crosses_zone]])
        )
        self._ends = np.full(len(self.starts), max_length + 1, np.int32)
        self._ends[: len(probe_starts)] = probe_starts + self.size

    def indexed(self, segment_counts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of each line's index windows, given its segment count."""
        return self._segments < np.int32(segment_counts)[:, None]

    def probed(self, lengths: np.ndarray) -> np.ndarray:
        """Return a boolean mask of each line's probe windows, given its length."""
        return self._ends <= np.int32(lengths)[:, None]


@cache
def probes(limit: int) -> np.ndarray:
    """Return the (length difference, segment index, shift) rows to probe for intact segments.

    At least one intact segment `s` has at most `s` edits before it and `limit - s` after it, which
    bounds its shift from both ends. The first `limit` + 1 rows are a line's own segments.
    """
    combinations = [
        (length_diff, segment, shift)
        for length_diff in range(limit + 1)
        for segment in range(limit + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= limit - segment
    ]
    return np.array(sorted(combinations, key=lambda probe: (probe[0], abs(probe[2]))))


def differing_parts(one: str, other: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which don't affect edit distance, from both texts."""
    for _ in ("start", "end"):
        for step in (256, 32, 4, 1):
            pos, end = 0, min(len(one), len(other)) - step
            while pos <= end and one[pos : pos + step] == other[pos : pos + step]:
                pos += step
            one, other = one[pos:], other[pos:]
        one, other = one[::-1], other[::-1]
    return one, other


def within_distance(one: str, other: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most `limit`.

    Uses Myers' bit-vector algorithm restricted to a diagonal band (Hyyrö, 2003): in column `c` of
    the distance matrix, bit `b` represents row `c + b - limit`.
    """
    distance = abs(len(one) - len(other))
    if distance > limit:
        return False
    final_diagonal = 1 << (limit + len(one) - len(other))
    one, other = differing_parts(one, other)

    bottom_row_bit = 1 << 2 * limit
    band_mask = 2 * bottom_row_bit - 1
    vert_neg = (1 << limit) - 1
    vert_pos = band_mask ^ vert_neg
    # Maps each character to the column where it last entered the band and its bitmask at that time.
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-limit, len(other)):
        if next_char := one[column + limit : column + limit + 1]:
            last_column, bits = char_masks.get(next_char, (column, 0))
            char_masks[next_char] = (
                column,
                bits >> (column - last_column) | bottom_row_bit,
            )
        if column < 0:
            continue
        last_column, bits = char_masks.get(other[column], (column, 0))
        match_mask = bits >> (column - last_column)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        if not diag_zero & final_diagonal:
            distance += 1
            if distance > limit:
                return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def batch_within_distance(
    left_texts: list[str], right_texts: str | list[str], limits: np.ndarray
) -> np.ndarray:
    """Compute `within_distance` for a batch of pairs by packing their bands into one integer.

    If `right_texts` is a single string, it is used in every pair. Every pair costs as much as the
    longest, because shorter pairs are padded with a common suffix.
    """
    right_texts = (
        [right_texts] * len(left_texts) if isinstance(right_texts, str) else right_texts
    )
    limit = int(limits.max())
    num_columns = max(map(len, right_texts))
    length_diffs = np.array(
        [
            len(left) - len(right)
            for left, right in zip(left_texts, right_texts, strict=True)
        ]
    )
    # A path outside the start and final diagonals must also return, which halves the margin needed.
    start_bits = (limit - length_diffs.clip(-limit, limit)) // 2
    final_bits = start_bits + length_diffs.clip(-limit, limit)
    # Reserve bits above each final diagonal to count the columns where its delta is zero.
    lane_width = 8 * math.ceil(
        max(limit + 2, final_bits.max() + num_columns.bit_length()) / 8
    )

    def pack_bits(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    bit_idx = np.tile(np.arange(lane_width), (len(left_texts), 1))
    band_mask = pack_bits(bit_idx <= limit)
    final_diagonal = pack_bits(bit_idx == final_bits[:, None])
    vert_neg = pack_bits(bit_idx < start_bits[:, None])
    vert_pos, packed_counts = band_mask ^ vert_neg, 0
    for match_mask in _iter_match_masks(
        left_texts, right_texts, start_bits, limit + 1, lane_width
    ):
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        packed_counts += diag_zero & final_diagonal
        horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
        shifted_diag = diag_zero >> 1 & band_mask
        vert_pos = diag_zero & vert_pos | band_mask ^ (shifted_diag | horiz_pos)
        vert_neg = shifted_diag & horiz_pos
    lanes = np.frombuffer(
        packed_counts.to_bytes(bit_idx.size // 8, "little"), np.uint8
    ).reshape(len(left_texts), -1)
    zero_counts = [
        int.from_bytes(lane, "little") >> int(shift)
        for lane, shift in zip(lanes, final_bits, strict=True)
    ]
    return abs(length_diffs) + num_columns - zero_counts <= limits


def _iter_match_masks(
    left_texts: list[str],
    right_texts: list[str],
    start_bits: np.ndarray,
    bits: int,
    lane_width: int,
) -> Iterator[int]:
    """Yield a match bitmask for each column, with one lane per pair.

    In column `c`, bit `b` is set if row `c + b - start_bits` matches that column's character.
    """

    def to_char_matrix(texts: Iterator[str], size: int) -> np.ndarray:
        padded = "".join(text.ljust(size)[:size] for text in texts).encode("utf-32-le")
        chars = np.frombuffer(padded, np.uint32).reshape(len(left_texts), size) + 1
        return chars.astype(np.min_scalar_type(chars.max(initial=0))).T.copy()

    num_columns = max(map(len, right_texts))
    row_chars = to_char_matrix(
        (" " * n + text for n, text in zip(start_bits, left_texts, strict=True)),
        num_columns + bits,
    )
    row_chars[:bits] *= np.arange(bits)[:, None] >= start_bits
    column_chars = to_char_matrix(iter(right_texts), num_columns)
    chunk_size = max(_MAX_BATCH_BITS // (len(left_texts) * lane_width), 64)
    for offset in range(0, num_columns, chunk_size):
        chunk = column_chars[offset : offset + chunk_size]
        planes = np.zeros((lane_width // 8, *chunk.shape), np.uint8)
        for bit in reversed(range(bits)):
            plane = planes[bit // 8]
            plane += plane
            plane += (
                row_chars[offset + bit : offset + bit + len(chunk)] == chunk
            ).view(np.uint8)
        for column in np.stack(planes, -1):
            yield int.from_bytes(column.tobytes(), "little")


@lru_cache(maxsize=4)
def _hash_base_powers(bits: int, sign: int = 1) -> np.ndarray:
    """Return the first 2**bits powers of the hash base, or of its inverse, modulo 2**64."""
    return np.cumprod(np.full(1 << bits, pow(_HASH_BASE, sign, 2**64), np.uint64))
