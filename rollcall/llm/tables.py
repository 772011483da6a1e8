"""Table schemas for a corpus folder, and the keys that operators use to identify texts and rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from rollcall.schemas import Field, Table
from rollcall.sources.scratch import materialize
from rollcall.sources.tables import read_table

_DOC_ID = Field("doc_id", "bigint")

DOCUMENTS = Table(
    "documents",
    (
        _DOC_ID,
        Field("text"),
        Field("lang"),
        Field("source"),
        Field("n_chars", "bigint"),
    ),
)
LABELS = Table("labels", (_DOC_ID, Field("quality", "int"), Field("toxic", "int")))
PAGES = Table("pages", (Field("page_id", "bigint"), Field("url"), Field("html")))
BENCHMARK = Table("benchmark", (Field("item_id", "bigint"), Field("text")))

ROW_KEY_BYTES = 16
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOCUMENTS)


def text_or_empty(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_digest() -> Column:
    """Return a 16-byte hash of `text`. An 8-byte hash would collide across billions of texts."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def row_key() -> Column:
    """Return a binary key that sorts by `doc_id`, nulls last, with a text hash as tiebreaker."""
    sortable_id = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)).bitwiseXOR(
        -(2**63)
    )
    return concat(big_endian(sortable_id, 8), big_endian(xxhash64(text_or_empty()), 8))


def big_endian(number: Column, num_bytes: int) -> Column:
    return unhex(lpad(F.hex(number), 2 * num_bytes, "0"))


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` and delete its shuffle files as soon as it is written.

    Spark otherwise keeps them until its next garbage collection, so a job that shuffles a corpus
    in two successive steps would need disk space for both shuffles.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
