"""Low-level helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, pmod

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def bit_mask(position: ColumnOrName) -> Column:
    """Return a bigint with only bit `position` mod 64 set. Combine into a bitset with `bit_or`."""
    return call_function("shiftleft", lit(1).cast("bigint"), pmod(position, lit(64)))
