"""Deterministic, consecutive row numbers that are independent of file layout and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rollcall.functions.columns import ColumnOrName, quoted
from rollcall.operators.frames import TASK_BYTES, estimate_size_bytes

# A 64-bit position splits into a 24-bit section, a 24-bit block and a 16-bit index in the block.
_BLOCK_BITS = 16
_SECTION_BITS = 24
_MIN_LONG = -(2**63)


def number_rows(
    rows: DataFrame,
    name: str,
    position: str = "src_ord",
    tie_breaks: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Number rows at any scale from `after` + 1, ordered by integer `position`, then `tie_breaks`.

    Rows are ranked within blocks of adjacent positions, and each block is offset by the row count
    of all preceding blocks. Offsets use a two-level prefix sum, so regardless of the distribution,
    no task ranks more than 2**16 positions or sums more than 2**24 counts at once. The input is
    computed once and shuffled once. Null positions sort first.
    """
    block_expr = f"shiftright(coalesce({quoted(position)}, {_MIN_LONG}), {_BLOCK_BITS}) AS _block"
    partitioned_df = rows.selectExpr("*", block_expr).repartition("_block")

    # Counting whole rows prevents column pruning on this branch, which would make Spark recompute
    # the input instead of reusing the shuffle above.
    block_size = expr(f"count(if(_block > {_MIN_LONG}, struct(*), NULL)) AS size")
    offsets_df = _block_offsets(partitioned_df.groupBy("_block").agg(block_size))

    order = ", ".join(map(quoted, [position, *tie_breaks]))
    return (
        partitioned_df.selectExpr(
            "*", f"row_number() OVER (PARTITION BY _block ORDER BY {order}) _rank"
        )
        .join(offsets_df, "_block")
        .selectExpr(
            f"_offset + _rank + {after} AS {quoted(name)}", *map(quoted, rows.columns)
        )
    )


def number_list(
    rows: DataFrame, name: str, position: str = "src_ord", after: int = 0
) -> DataFrame:
    """Number a small table in a single partition, falling back to `number_rows` if it is large."""
    if estimate_size_bytes(rows) > TASK_BYTES:
        return number_rows(rows, name, position, after=after)
    row_number_expr = f"bigint(row_number() OVER (ORDER BY {quoted(position)})) + {after} AS {quoted(name)}"
    return rows.coalesce(1).selectExpr(row_number_expr, "*")


def add_row_numbers(report_df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Sort a final report and prepend a `row_no` column.

    Runs in a single task, so use it only on reports bounded by the calendar, a fixed list or top-k.
    """
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return report_df.select(row_number.alias("row_no"), "*").orderBy("row_no")


def _block_offsets(counts_df: DataFrame) -> DataFrame:
    """Compute the `_offset` of each `_block` as the sum of `size` over all preceding blocks."""
    section_expr = f"shiftright(_block, {_SECTION_BITS}) AS section"
    running_total_expr = (
        "sum(size) OVER (PARTITION BY section ORDER BY _block) AS running"
    )
    blocks_df = counts_df.selectExpr("*", section_expr).selectExpr(
        "*", running_total_expr
    )
    sections_df = (
        blocks_df.groupBy("section")
        .agg(expr("max(running) AS total"))
        .selectExpr(
            "section", "sum(total) OVER (ORDER BY section) - total AS before_section"
        )
    )
    offset_expr = "before_section + running - size AS _offset"
    return blocks_df.join(sections_df, "section").selectExpr("_block", offset_expr)
