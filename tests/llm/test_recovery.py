"""Tests that operators with shuffles return the same rows after repeated shuffle output loss."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from random import Random
from threading import Event

import pytest
from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.decontamination import drop_contaminated
from rollcall.llm.extraction import extract_articles
from rollcall.llm.line_dedup import dedup_lines
from rollcall.llm.near_duplicates import near_duplicate_groups
from rollcall.llm.personal_data import redact_personal_data
from rollcall.llm.sharding import assign_shards
from rollcall.operators.frames import create_small_df
from rollcall.sources.scratch import materialize
from tests.llm.support import random_text
from tests.support import collect_row_counts

JOBS_BETWEEN_FAILURES = 2

OPERATORS = {
    "line_dedup": dedup_lines,
    "near_duplicates": near_duplicate_groups,
    "decontamination": lambda docs: drop_contaminated(
        docs,
        docs.filter("doc_id < 9").selectExpr(
            "doc_id as item_id", "left(text, 200) as text"
        ),
    ),
    "personal_data": redact_personal_data,
    "sharding": lambda docs: assign_shards(docs, "doc_id", [1, 2, 3]),
    "extraction": lambda docs: extract_articles(
        docs.selectExpr(
            "doc_id as page_id", "'//a.example' as url", "'<p>' || text as html"
        )
    ),
}


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle map output."""
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def inject_failures() -> int:
        num_failures = next_failure_job_id = 0
        while not stop_event.wait(0.005):
            if (
                job_id := max(status_tracker.getActiveJobsIds(), default=-1)
            ) >= next_failure_job_id:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                num_failures = num_failures + 1
                next_failure_job_id = job_id + JOBS_BETWEEN_FAILURES
        return num_failures

    with ThreadPoolExecutor(1) as pool:
        failures_future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert failures_future.result()


@pytest.fixture(scope="module")
def docs(spark) -> DataFrame:
    """Build documents with one exact and one near duplicate each. Email addresses are synthetic."""
    rng, texts = Random(1), []
    for n in range(20):
        text = f"{random_text(rng, 60)}\n{random_text(rng, 30)} Write to user{n}@mail.example"
        texts += [text, text, f"X{text}"]
    return materialize(
        create_small_df(spark, enumerate(texts), "doc_id bigint, text string")
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, docs, name):
    expected = collect_row_counts(OPERATORS[name](docs))
    with losing_shuffles(spark):
        assert collect_row_counts(OPERATORS[name](docs)) == expected
