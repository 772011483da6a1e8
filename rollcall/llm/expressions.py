"""Array expression helpers that are evaluated per row, entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    arrays_zip,
    btrim,
    call_function,
    concat_ws,
    greatest,
    lit,
    log2,
    ltrim,
    sequence,
    size,
    transform,
    when,
)

# Whitespace characters other than newline.
PADDING = " \t\v\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, making Spark evaluate `value` once instead of at every reference."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def indices_where(
    array: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indices where `predicate(element, index)` is true."""
    return array_compact(
        transform(array, lambda element, i: when(predicate(element, i), i))
    )


def prefix_scan(array: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with `combine` in a logarithmic number of passes."""

    def scan_pass(acc: Column, level: Column) -> Column:
        step = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: when(i < step, x).otherwise(combine(acc[i - step], x))
        )

    def scan(elements: Column) -> Column:
        max_level = log2(size(elements) + 1).cast("int")
        return aggregate(sequence(lit(0), max_level), elements, scan_pass)

    return let(array, scan)


def word_windows(words: Column, width: int) -> Column:
    """Return each sliding window of `width` words (word n-gram) as a struct.

    `words` must be a plain column reference because it is evaluated repeatedly.
    """
    num_windows = greatest(size(words) - (width - 1), lit(0))
    return arrays_zip(
        *(F.slice(words, start, num_windows) for start in range(1, width + 1))
    )


def window_text(window: Column, width: int) -> Column:
    """Join the words of a `word_windows` struct with spaces."""
    return concat_ws(" ", *(window[str(i)] for i in range(width)))


def trim_line(line: Column) -> Column:
    return btrim(line, lit(PADDING))


def is_blank(line: Column) -> Column:
    """Check whether the line is empty after `trim_line`.

    Only the left side is trimmed, because Spark scans the whole line to trim the right.
    """
    return ltrim(line, lit(PADDING)) == ""
