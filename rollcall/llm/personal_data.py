"""Detect personal data (PII) by format, then bootstrap further matches from context patterns.

Values that match a known format are the seeds, and their neighbouring words become patterns such
as `call me _`. Confidence propagates in both directions over the bipartite pattern-value graph, so
each iteration can discover identifiers in formats that no rule covers (based on Agichtein and
Gravano, "Snowball", 2000). Uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice, repeat

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    product,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rollcall.llm.expressions import window_text, word_windows
from rollcall.llm.identifiers import FORMATS, WORD, mentions, redact
from rollcall.llm.tables import read_documents, text_or_empty
from rollcall.operators.joins import lookup, bloom_prefilter
from rollcall.sources.scratch import materialize

# An unknown value may be an undiscovered entity, so it only slightly penalizes a pattern.
_UNKNOWN_VALUE_WEIGHT = 0.25
_CONFIDENCE_SMOOTHING = 0.5


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a context pattern.

    A pattern needs `min_support` distinct known values of one kind and a confidence of at least
    `min_confidence`. At least `min_coverage` of its phrase's occurrences in the corpus must also
    be adjacent to a candidate identifier, which excludes generic patterns like `the _`.

    Bootstrapping runs until no new value is found, or for at most `rounds` iterations if set.
    """

    rounds: int | None = None
    min_support: int = 3
    min_confidence: float = 0.5
    min_coverage: float = 0.2


def find_personal_data(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return the `keep` columns and the `spans` of personal data in each row's full `text`.

    A span has a `kind`, a `start` and exclusive `end` in code points, a `confidence`, and a
    `learned` flag that is false for format matches. Spans are sorted by kind, known formats first,
    then by start. `seeds` can supply known entities of any kind as (`value`, `kind`) rows.

    Null and empty texts have no spans. Each input row yields one output row regardless of its id,
    and duplicate texts do not increase a pattern's support. An existing `spans` column is replaced.
    """
    doc_mentions = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            struct(*keep).alias("kept"),
            mentions(text_or_empty()).alias("mentions"),
        )
    )
    exploded_mentions = doc_mentions.select("row", inline("mentions"))
    seed_entities = exploded_mentions.filter(col("kind").isNotNull()).select(
        "value", "kind"
    )
    if seeds is not None:
        seed_entities = seed_entities.union(seeds.select("value", "kind").dropna())
    seed_entities = seed_entities.groupBy("value").agg(
        F.min("kind").alias("kind"), lit(1.0).alias("confidence")
    )
    entities = discover_entities(
        build_pattern_graph(exploded_mentions, docs, bootstrap),
        materialize(seed_entities),
        bootstrap,
    )

    candidates = exploded_mentions.filter(col("kind").isNull()).select(
        "row", "start", "end", "value"
    )
    learned_spans = (
        lookup(candidates, entities, "value")
        .groupBy("row")
        .agg(
            collect_list(_make_span(struct("*"), col("confidence"), True)).alias(
                "learned"
            )
        )
    )
    format_spans = transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda mention: _make_span(mention, lit(1.0), False),
    )
    sorted_spans = sort_array(concat(format_spans, coalesce("learned", array())))
    spans = transform(sorted_spans, lambda span: span.dropFields("rank"))
    result = doc_mentions.join(learned_spans, "row", "left").select(
        col("kept").withField("spans", spans)
    )
    return result.toDF("row").select("row.*")


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace personal data in `text` with markers like `[EMAIL]`, keeping all rows and columns."""
    wrapped = docs.select("text", struct("*").alias("row"))
    with_spans = find_personal_data(wrapped, ["row"], seeds, bootstrap)
    redacted = col("row").withField("text", redact(col("row.text"), col("spans")))
    return with_spans.select(redacted.alias("row")).select("row.*")


def build_pattern_graph(
    exploded_mentions: DataFrame, docs: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return distinct (`pattern`, `value`) edges for patterns with enough support and coverage."""

    def make_pattern(words: Column, template: str) -> Column:
        phrase = array_join(words, " ")
        return struct(
            format_string(template, phrase).alias("pattern"), phrase.alias("phrase")
        )

    context_patterns = array(
        make_pattern(col("before"), "%s _"),
        make_pattern(F.slice("before", -1, 1), "%s _"),
        make_pattern(col("after"), "_ %s"),
    )
    edges = materialize(
        exploded_mentions.select("value", inline(array_distinct(context_patterns)))
        .filter(col("phrase") != "")
        .groupBy("pattern", "phrase", "value")
        .count()
    )
    supported_patterns = materialize(
        edges.groupBy("pattern", "phrase")
        .agg(count("*").alias("values"), F.sum("count").alias("filled"))
        .filter(col("values") > bootstrap.min_support)
    )
    specific_patterns = supported_patterns.join(
        _count_phrases(docs, supported_patterns), "phrase"
    ).filter(col("filled") >= bootstrap.min_coverage * col("count"))
    candidate_patterns = materialize(specific_patterns.select("pattern"))
    return materialize(
        lookup(edges, candidate_patterns, "pattern", "left_semi").select(
            "pattern", "value"
        )
    )


def find_trusted_patterns(
    graph: DataFrame, entities: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return each `pattern` sufficiently supported by `entities`, with `kind` and `confidence`."""
    stats_by_kind = (
        lookup(graph, entities, "value", "left")
        .groupBy("pattern", "kind")
        .agg(count("*").alias("values"), F.sum("confidence").alias("vouched"))
    )
    weight = col("values") * when(
        col("kind").isNull(), _UNKNOWN_VALUE_WEIGHT
    ).otherwise(1)
    total_weight = (
        F.sum(weight).over(Window.partitionBy("pattern")) + _CONFIDENCE_SMOOTHING
    )
    return (
        stats_by_kind.withColumn(
            "confidence", F.round(col("vouched") / total_weight, 9)
        )
        .filter(col("values") >= bootstrap.min_support)
        .filter(col("confidence") >= bootstrap.min_confidence)
        .select("pattern", "kind", "confidence")
    )


def discover_entities(
    graph: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return `seeds` plus values reachable via trusted patterns, with `kind` and `confidence`."""
    entities = seeds
    for _ in islice(repeat(None), bootstrap.rounds):
        patterns = materialize(find_trusted_patterns(graph, entities, bootstrap))
        noisy_or = F.round(1 - product(1 - col("confidence")), 9)
        new_entities = materialize(
            lookup(graph, patterns, "pattern")
            .groupBy("value", "kind")
            .agg(noisy_or.alias("confidence"))
            .groupBy("value")
            .agg(F.max(struct("confidence", "kind")).alias("best"))
            .join(entities, "value", "left_anti")
            .select("value", "best.kind", "best.confidence")
        )
        if new_entities.isEmpty():
            break
        entities = materialize(entities.union(new_entities))
    return entities


def run_personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's personal data spans, with counts and a checksum of format matches."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(format_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    format_spans = F.filter("spans", lambda span: ~span["learned"])
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in FORMATS),
        sha2(serialize_spans(format_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def _make_span(mention: Column, confidence: Column, is_learned: bool) -> Column:
    format_rank = array_position(lit(list(FORMATS)), mention["kind"])
    return struct(
        when(format_rank > 0, format_rank).otherwise(len(FORMATS) + 1).alias("rank"),
        *(mention[name].alias(name) for name in ("kind", "start", "end")),
        confidence.alias("confidence"),
        lit(is_learned).alias("learned"),
    )


def _count_phrases(docs: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Return the corpus-wide `count` of each unigram or bigram `phrase` in `target_phrases`."""
    words = regexp_extract_all(lower(text_or_empty()), lit(WORD), 0)
    bigrams = docs.select(array_append(words, "").alias("words")).select(
        explode(word_windows(col("words"), 2)).alias("pair")
    )
    ngrams = array(*(window_text(col("pair"), width) for width in (1, 2)))
    phrases = bigrams.select(explode(ngrams).alias("phrase"))
    return (
        bloom_prefilter(phrases, target_phrases, ["phrase"]).groupBy("phrase").count()
    )
