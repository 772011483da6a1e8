"""Incremental corrections: an append-only attendance ledger and the totals derived from it.

The latest record for an employee number and date is the one with the highest `src_ord`. The ledger
is partitioned by month. An upsert reads only the affected months and returns the superseded values,
so that totals can subtract the old values and add the new ones without a full recomputation.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
)

from rollcall.functions.columns import ColumnOrName
from rollcall.functions.dates import month_start
from rollcall.functions.measures import TOTAL_COLUMNS, total_aggregates, sum_columns
from rollcall.operators.joins import bloom_prefilter
from rollcall.operators.ranking import latest_per_key
from rollcall.sources.store import Draft
from rollcall.star.dimensions import filter_valid_dates

LEDGER = "ledger"
DAY_KEY = ["nip", "tanggal"]


def filter_valid_keys(attendance: DataFrame) -> DataFrame:
    """Return raw records with a valid date and a non-null employee number, which is not cleaned."""
    return filter_valid_dates(attendance).filter(isnotnull("nip"))


def get_latest_records(attendance: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest record per employee number and date, ignoring invalid keys."""
    return latest_per_key(
        filter_valid_keys(attendance).select(*DAY_KEY, "src_ord", *columns), DAY_KEY
    )


def collect_months(attendance: DataFrame) -> list[date]:
    """Collect the distinct months of valid record dates. The calendar bounds the result size."""
    return filter_valid_dates(attendance).agg(collect_set(month_start())).first()[0]


def upsert_records(
    draft: Draft,
    attendance: DataFrame,
    columns: Sequence[str],
    months: Collection[date],
) -> DataFrame:
    """Append the new and updated raw records for `months` to the ledger, and return them.

    The `replaced` struct holds the `columns` of the record that each one supersedes, if any.
    Records that are already in the ledger, or older than the stored version, are ignored.
    """
    incoming = get_latest_records(attendance, columns)
    draft.create(LEDGER, incoming.schema)
    draft.compact(LEDGER, month_start())
    entries = bloom_prefilter(
        draft.read(LEDGER, months), filter_valid_keys(attendance), DAY_KEY
    )
    existing = latest_per_key(entries, DAY_KEY).select(
        *DAY_KEY, col("src_ord").alias("known_ord"), struct(*columns).alias("replaced")
    )
    is_newer = isnull("known_ord") | (col("src_ord") > col("known_ord"))
    changes = (
        incoming.join(existing, DAY_KEY, "left").filter(is_newer).drop("known_ord")
    )
    return draft.append(LEDGER, changes, month_start())


def to_signed_deltas(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode upserted changes into additions (`sign` 1) and retractions (`sign` -1)."""
    records_by_sign = create_map(lit(1), struct(*columns), lit(-1), "replaced")
    return (
        changes.select(*DAY_KEY, explode(records_by_sign).alias("sign", "record"))
        .filter(isnotnull("record"))
        .select(*DAY_KEY, "sign", "record.*")
    )


def weighted_totals(
    records: DataFrame, keys: Sequence[ColumnOrName], weight: str
) -> DataFrame:
    """Compute partial `TOTAL_COLUMNS` grouped by `keys`, weighted by the `weight` column."""
    totals = records.groupBy(*keys, weight).agg(*total_aggregates())
    return totals.withColumns(
        {name: col(name) * col(weight) for name in TOTAL_COLUMNS}
    ).drop(weight)


def apply_total_deltas(
    draft: Draft,
    name: str,
    deltas: DataFrame,
    month_col: Column,
    months: Collection[date],
) -> DataFrame:
    """Add `deltas` to a totals table, rewriting only `months`, and return the rewritten rows.

    Columns outside `TOTAL_COLUMNS` form the grouping key. Fully retracted groups are dropped.
    """
    draft.create(name, deltas.schema)
    keys = [column for column in deltas.columns if column not in TOTAL_COLUMNS]
    totals = (
        draft.read(name, months)
        .unionByName(deltas)
        .groupBy(*keys)
        .agg(*sum_columns(*TOTAL_COLUMNS))
    )
    return draft.replace_months(name, totals.filter(col("total_absen") > 0), month_col)
