"""Extract the main text of web pages by comparing pages from the same host.

Each host's pages are hash-partitioned into cohorts of a few dozen, and wrapper induction runs per
cohort. Every page is therefore parsed and shuffled only once, and even a host with a third of all
pages is distributed across the cluster without skew.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)

from rollcall.llm.dom import parse
from rollcall.llm.tables import PAGES, text_or_empty
from rollcall.llm.tasks import ship_library, iter_sorted_groups
from rollcall.llm.wrappers import Wrapper
from rollcall.operators.joins import lookup_list
from rollcall.sources.scratch import materialize
from rollcall.sources.tables import read_table

_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
# Cohorts above this size, for example due to duplicate rows, are processed in chunks.
_MAX_HTML_BATCH_BYTES = 16 * 1024 * 1024


def extract_articles(pages: DataFrame, cohort_size: int = 32) -> DataFrame:
    """Return `page_id`, `url` and the article's `text`, `n_chars` and `content_path` for each row.

    The text contains the article's blocks in page order, one per line, with character references
    decoded and whitespace collapsed. Null HTML and pages without an article produce an empty
    string. Pages with a null URL are treated as one host. Duplicate rows are preserved; other
    columns are dropped.
    """
    ship_library(pages.sparkSession)
    host = lower(regexp_extract(text_or_empty("url"), _HOST, 1)).alias("host")
    pages_with_host = pages.select(
        "page_id", "url", host, text_or_empty("html").alias("html")
    )
    large_hosts = (
        pages_with_host.groupBy("host")
        .agg(ceil(count("*") / cohort_size).alias("cohorts"))
        .filter(col("cohorts") > 1)
    )
    salt = pmod(xxhash64("page_id", "url", "html"), coalesce("cohorts", lit(1)))
    schema = f"{pages_with_host.select('page_id', 'url').schema.toDDL()}, text string, content_path string"
    return (
        lookup_list(pages_with_host, materialize(large_hosts), "host", "left")
        .select("page_id", "url", "html", xxhash64("host", salt).alias("cohort"))
        .repartition("cohort")
        .sortWithinPartitions("cohort", "page_id", "url")
        .mapInArrow(_extract_article_batches, schema)
        .withColumn("n_chars", length("text").cast("bigint"))
        .select("page_id", "url", "text", "n_chars", "content_path")
    )


def run_article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from every web page."""
    return extract_articles(read_table(spark, data_dir, PAGES))


def _extract_article_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for cohort in iter_sorted_groups(batches, "cohort", _MAX_HTML_BATCH_BYTES):
        trees = [parse(html) for html in cohort["html"].to_pylist()]
        texts, paths = zip(*map(Wrapper(trees).article, trees), strict=True)
        articles = {"text": pa.array(texts), "content_path": pa.array(paths)}
        yield pa.record_batch(
            {"page_id": cohort["page_id"], "url": cohort["url"], **articles}
        )
