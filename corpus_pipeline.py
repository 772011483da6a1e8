"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the output of the previous one. `sf_dir` is the corpus directory, which also
holds the labelled examples and the benchmark. All stages but the last return only the columns of
the `documents` schema. Every stage handles nulls, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rollcall.llm.decontamination import drop_contaminated
from rollcall.llm.line_dedup import drop_repeated_lines
from rollcall.llm.near_duplicates import drop_near_duplicates
from rollcall.llm.quality import drop_low_quality, fit_quality_from_folder
from rollcall.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    materialize_and_clean_shuffle,
    read_documents,
)
from rollcall.llm.tokens import encode_and_decode, load_vocabulary, with_token_digests
from rollcall.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality, including null or wordless ones.

    Rows are not deduplicated.
    """
    return drop_low_quality(
        DOCUMENTS.conform(docs), fit_quality_from_folder(spark, sf_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute `n_chars`.

    Documents that lose all their lines are dropped. Those already null or blank are kept.
    """
    deduped_df = drop_repeated_lines(DOCUMENTS.conform(docs))
    return deduped_df.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest id. Wordless texts are not clustered."""
    return drop_near_duplicates(DOCUMENTS.conform(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        DOCUMENTS.conform(docs), read_table(spark, sf_dir, BENCHMARK)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids`, token count and checksums. Null text yields no tokens."""
    return with_token_digests(
        encode_and_decode(docs, load_vocabulary(), keep=["doc_id"])
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
