"""Normalization of manually entered text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, coalesce, lit, upper

from rollcall.functions.columns import ColumnOrName, as_column

# Placeholder stored in required warehouse text columns when the source value is null.
MISSING = "NONE"

# All Unicode whitespace, ending at U+3000 (ideographic space). Spark's `trim` only strips " ".
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(ord("\u3000") + 1))))


def clean_text(text: ColumnOrName, missing: str | None = MISSING) -> Column:
    """Upper-case a value and trim surrounding whitespace; null becomes `missing`."""
    stripped = btrim(upper(as_column(text).cast("string")), lit(WHITE_SPACE))
    return coalesce(stripped, lit(missing))


def clean_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: clean_text(name) for name in names})


def has_value(cleaned_text: ColumnOrName) -> Column:
    """Check that cleaned text is neither empty nor `MISSING`, so it can serve as an identifier."""
    return ~as_column(cleaned_text).isin(MISSING, "")
