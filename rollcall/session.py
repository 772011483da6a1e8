"""SparkSession configuration and a helper for running independent Spark actions concurrently."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only: job results don't depend on the session configuration.
SPARK_TUNING_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. Master and resources come from `settings` or spark-submit."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**SPARK_TUNING_CONF, **(settings or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> dict[Item, Result]:
    """Run `action` on a few items concurrently, so small tables don't leave the cluster idle.

    The threads inherit the caller's job group, so cancelling it cancels their jobs too.
    """
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
