"""Text fingerprints for identifying the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011). Each
distinct paragraph's digest is inserted into three cells. A cell stores a count, the XOR of its
digests and the XOR of their checksums. Subtracting two tables cancels their common entries.
Decoding, or *peeling*, reads the digest from a pure cell (one with a single digest) and removes it
from its other cells, which may become pure in turn. If the difference is too large to decode, it is
retried with larger tables.

A paragraph is a trimmed, non-blank line. Tables are sparse and store only non-empty cells. All
operations run per row using built-in functions, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from rollcall.functions.columns import bit_mask
from rollcall.llm.expressions import let, indices_where, trim_line
from rollcall.llm.tables import text_or_empty

# Cells per subtable; a digest maps to one cell in each subtable. This width (96 cells in total) can
# usually recover about 50 differing paragraphs, regardless of text length.
DEFAULT_TABLE_WIDTH = 32

_NUM_SUBTABLES = 3
_PEELING_ROUNDS = 16
_GROWTH_BITS, _RETRIES = 2, 16
_CELLS_SCHEMA = "array<struct<cell: bigint, count: int, digest: bigint, checksum: int>>"


def distinct_paragraphs(text: Column) -> Column:
    """Return the distinct paragraphs of `text`, or an empty array if it is null."""
    lines = transform(split(coalesce(text, lit("")), "\n"), trim_line)
    return array_distinct(array_remove(lines, ""))


def fingerprint(text: Column, width: int = DEFAULT_TABLE_WIDTH) -> Column:
    """Return the IBLT of `text`, serialized in hex as `width:cell.count.digest.checksum,...`."""
    return _serialize_table(_build_table(_paragraph_digests(text), lit(width)), width)


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Diff two texts using only their fingerprints.

    Returns a struct with the digests of the `removed` and `added` paragraphs, and `likeness`: the
    fraction of both texts' paragraphs that are shared (Dice coefficient), or 1 if there are none.
    A digest is the `xxhash64` of an element of `distinct_paragraphs`. Returns null if decoding
    fails or the fingerprints have different widths.
    """

    def compare(tables: Column, width: Column) -> Column:
        total_count = aggregate(flatten(tables)["count"], lit(0), lambda a, b: a + b)
        return _build_diff_report(
            _peel(tables[0], tables[1], width), total_count / _NUM_SUBTABLES
        )

    def compare_if_same_width(parsed: Column) -> Column:
        widths = parsed["width"]
        return when(
            widths[0] == widths[1],
            let(widths[0], lambda w: compare(parsed["cells"], w)),
        )

    return let(transform(array(old, new), _parse_fingerprint), compare_if_same_width)


def compare_versions(
    df: DataFrame, base_col: str, *version_cols: str, width: int = DEFAULT_TABLE_WIDTH
) -> DataFrame:
    """Fingerprint the given text columns and compare each of `version_cols` with `base_col`.

    Adds `c_fingerprint` for each column `c`, and a `c_change` struct for each version (see
    `compare_fingerprints`). The struct is never null, because failed decodes are retried with
    larger tables. Null text is treated as empty. Rows map one to one, so duplicates get the same
    result. Existing columns with the same names as the new ones are overwritten.
    """
    text_cols = [base_col, *version_cols]
    digests = [col(f"digests_{i}") for i in range(len(text_cols))]
    tables = [col(f"table_{i}") for i in range(len(text_cols))]
    with_tables = df.select(
        struct("*").alias("row"),
        *(
            _paragraph_digests(text_or_empty(name)).alias(f"digests_{i}")
            for i, name in enumerate(text_cols)
        ),
    ).withColumns(
        {
            f"table_{i}": _build_table(column, lit(width))
            for i, column in enumerate(digests)
        }
    )

    def diff_version(i: int) -> Column:
        def retry(diff: Column, attempt: Column) -> Column:
            retry_width = width * bit_mask(attempt * _GROWTH_BITS)
            retry_diff = let(
                retry_width,
                lambda w: _peel(
                    _build_table(digests[0], w), _build_table(digests[i], w), w
                ),
            )
            return coalesce(diff, retry_diff)

        attempts = sequence(lit(1), lit(_RETRIES))
        diff = aggregate(attempts, _peel(tables[0], tables[i], lit(width)), retry)
        return _build_diff_report(diff, size(digests[0]) + size(digests[i]))

    new_cols = {
        f"{name}_fingerprint": _serialize_table(tables[i], width)
        for i, name in enumerate(text_cols)
    }
    new_cols |= {
        f"{name}_change": diff_version(i)
        for i, name in enumerate(version_cols, start=1)
    }
    return with_tables.select(
        *(col("row")[name].alias(name) for name in df.drop(*new_cols).columns),
        *(column.alias(name) for name, column in new_cols.items()),
    )


def _paragraph_digests(text: Column) -> Column:
    return array_distinct(
        transform(distinct_paragraphs(text), lambda paragraph: xxhash64(paragraph))
    )


def _make_cell(
    cell_index: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    fields = {
        "cell": cell_index,
        "count": count,
        "digest": digest,
        "checksum": checksum,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(F.hash(digest), 1)


def _digest_to_cells(digest: Column, count: Column, width: Column) -> Column:
    """Return one cell per subtable for `digest` with `count`. Changing `width` rehashes it."""
    width = width.cast("bigint")

    def make_subtable_cell(subtable: Column) -> Column:
        cell_index = subtable * width + pmod(xxhash64(digest, width, subtable), width)
        return _make_cell(cell_index, count, digest, _checksum(digest))

    return transform(lit(list(range(_NUM_SUBTABLES))), make_subtable_cell)


def _build_table(digests: Column, width: Column) -> Column:
    return _sum_cells(
        flatten(transform(digests, lambda d: _digest_to_cells(d, lit(1), width)))
    )


def _sum_cells(cells: Column) -> Column:
    """Sum the entries by cell index and drop cells that cancel to zero."""

    def add(left: Column, right: Column) -> Column:
        digest, checksum = (
            left[name].bitwiseXOR(right[name]) for name in ("digest", "checksum")
        )
        return _make_cell(
            left["cell"], left["count"] + right["count"], digest, checksum
        )

    def sum_groups(entries: Column, starts: Column) -> Column:
        def sum_group(start: Column, group_index: Column) -> Column:
            num_remaining = (
                coalesce(get(starts, group_index + 1), size(entries)) - start - 1
            )
            group_sum = aggregate(
                F.slice(entries, start + 2, num_remaining), entries[start], add
            )
            return when(num_remaining == 0, entries[start]).otherwise(group_sum)

        return transform(starts, sum_group)

    def merge(entries: Column) -> Column:
        def is_group_start(entry: Column, i: Column) -> Column:
            return ~entry["cell"].eqNullSafe(get(entries, i - 1)["cell"])

        return let(
            indices_where(entries, is_group_start),
            lambda starts: sum_groups(entries, starts),
        )

    merged = let(sort_array(cells), merge)
    return F.filter(merged, lambda cell: (cell["count"] != 0) | (cell["digest"] != 0))


def _peel(old: Column, new: Column, width: Column) -> Column:
    """Decode the digests found only in the old table (`removed`) or only in the new one (`added`).

    Returns null if peeling does not complete.
    """

    def make_state(
        cells: Column, removed: Column, added: Column, made_progress: Column
    ) -> Column:
        fields = {
            "cells": cells,
            "removed": removed,
            "added": added,
            "moving": made_progress,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def find_pure_digests(cells: Column, count: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == count) & (
                cell["checksum"] == _checksum(cell["digest"])
            )

        return array_distinct(F.filter(cells, is_pure)["digest"])

    def peel_digests(state: Column, pure_digests: Column) -> Column:
        def make_inverse_cells(digests: Column, side: Column) -> Column:
            return flatten(
                transform(digests, lambda d: _digest_to_cells(d, 2 * side - 1, width))
            )

        cells = _sum_cells(
            concat(state["cells"], flatten(transform(pure_digests, make_inverse_cells)))
        )
        removed = concat(state["removed"], pure_digests[0])
        added = concat(state["added"], pure_digests[1])
        return make_state(cells, removed, added, size(flatten(pure_digests)) > 0)

    def run_round(state: Column, _: Column) -> Column:
        pure_digests = array(
            find_pure_digests(state["cells"], 1), find_pure_digests(state["cells"], -1)
        )
        should_continue = state["moving"] & (size(state["cells"]) > 0)
        return when(
            should_continue, let(pure_digests, lambda pure: peel_digests(state, pure))
        ).otherwise(state)

    def finalize(state: Column) -> Column:
        sides = (sort_array(state[side]).alias(side) for side in ("removed", "added"))
        return when(size(state["cells"]) == 0, struct(*sides))

    negated = transform(new, lambda cell: cell.withField("count", -cell["count"]))
    empty = array().cast("array<bigint>")
    initial_state = make_state(
        _sum_cells(concat(old, negated)), empty, empty, lit(True)
    )
    return aggregate(
        sequence(lit(1), lit(_PEELING_ROUNDS)), initial_state, run_round, finalize
    )


def _build_diff_report(decoded_diff: Column, total_paragraphs: Column) -> Column:
    def add_similarity(diff: Column) -> Column:
        num_changed = array_size(diff["removed"]) + array_size(diff["added"])
        return diff.withField(
            "likeness", 1 - num_changed / greatest(total_paragraphs, lit(1))
        )

    return let(decoded_diff, add_similarity)


def _serialize_table(table: Column, width: int) -> Column:
    def serialize_cell(cell: Column) -> Column:
        return concat_ws(
            ".", *(F.hex(cell[f]) for f in ("cell", "count", "digest", "checksum"))
        )

    return concat(lit(f"{width:X}:"), array_join(transform(table, serialize_cell), ","))


def _parse_fingerprint(written: Column) -> Column:
    def parse_cell(entry: Column) -> Column:
        numbers = transform(split(entry, r"\."), _from_hex)
        return let(numbers, lambda fields: struct(*(fields[i] for i in range(4))))

    entries = array_remove(split(substring_index(written, ":", -1), ","), "")
    width = _from_hex(substring_index(written, ":", 1))
    return struct(
        width.alias("width"),
        transform(entries, parse_cell).cast(_CELLS_SCHEMA).alias("cells"),
    )


def _from_hex(digits: Column) -> Column:
    return conv(digits, 16, -10).cast("bigint")
