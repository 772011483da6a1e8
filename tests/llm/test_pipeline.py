"""Tests that each corpus pipeline stage applies its filter and preserves clean documents."""

from hashlib import sha256
from random import Random

import corpus_pipeline
from rollcall.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from rollcall.operators.frames import create_small_df
from rollcall.sources.scratch import materialize
from tests.llm.support import edge_case_rows, random_text


def write_corpus(spark, corpus_dir, texts=(), labels=(), benchmark_items=()) -> str:
    docs = [
        (doc_id, text, None, "made up", text and len(text) or 0)
        for doc_id, text in texts
    ]
    for table, rows in (
        (DOCUMENTS, docs),
        (LABELS, labels),
        (BENCHMARK, benchmark_items),
    ):
        create_small_df(spark, rows, table.ddl).write.parquet(
            f"{corpus_dir}/{table.name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_removes_expected_documents(spark, vocabulary, tmp_path):
    rng = Random(1)
    clean = {n: random_text(rng, rng.randint(100, 200)) for n in range(40)}
    low_quality = {
        n: random_text(rng, 100).upper().replace(" ", "!! ") for n in range(40, 60)
    }
    question = random_text(rng, 30)
    unique_line = random_text(rng, 80)
    injected = {
        101: clean[1],
        102: f"{clean[2]}\n{unique_line}",
        103: f"Kalomi suta rivo. {clean[3]}",
        104: f"{random_text(rng, 90)} {question} {random_text(rng, 90)}",
        105: clean[4].replace(". ", ".\n"),
    }
    labels = [(n, int(n in clean), 0) for n in [*clean, *low_quality]]
    texts = [*(clean | low_quality | injected).items(), *edge_case_rows()]
    corpus_dir = write_corpus(spark, tmp_path, texts, labels, [(1, question)])

    docs, stage_outputs = spark.read.parquet(f"{corpus_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(
            stage(spark, docs.selectExpr("*", "1 as score", "2 as row"), corpus_dir)
        )
        assert docs.columns == DOCUMENTS.columns
        stage_outputs.append(
            {
                row.doc_id: row
                for row in docs.filter("doc_id between 0 and 999").collect()
            }
        )
    assert [output.keys() ^ clean.keys() for output in stage_outputs] == [
        {101, 102, 103, 104, 105},
        {102, 104, 105},
        {102, 104},
        {102},
    ]
    assert (stage_outputs[-1][102].text, stage_outputs[-1][102].n_chars) == (
        unique_line,
        len(unique_line),
    )

    encoded_df = corpus_pipeline.tokenize(spark, docs, corpus_dir).filter(
        "doc_id between 0 and 999"
    )
    assert {
        row.doc_id: (row.token_ids, row.decoded_sha256) for row in encoded_df.collect()
    } == {
        doc_id: (list(vocabulary.encode(text)), sha256(text.encode()).hexdigest())
        for doc_id, text in (clean | {102: unique_line}).items()
    }


def test_removes_near_duplicate_lines_with_replaced_words(spark, vocabulary, tmp_path):
    rng = Random(2)
    lines = [random_text(rng, 120) for _ in range(3)]
    unique_line = random_text(rng, 80)

    def replace_words(line: str, count: int) -> str:
        words = line.split()
        for pos in rng.sample(range(len(words)), count):
            words[pos] = "changed"
        return " ".join(words)

    # Synthetic near-duplicate lines with one, two and three words replaced.
    edited_lines = [
        replace_words(line, count) for count, line in enumerate(lines, start=1)
    ]
    texts = [(1, "\n".join(lines)), (2, "\n".join([*edited_lines, unique_line]))]
    encoded_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts))
    assert {row.doc_id: row.token_ids for row in encoded_df.collect()} == {
        doc_id: list(vocabulary.encode(text))
        for doc_id, text in [texts[0], (2, unique_line)]
    }


def test_empty_corpus_returns_empty_result(spark, vocabulary, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()
