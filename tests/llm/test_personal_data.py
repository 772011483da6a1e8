"""Tests for PII detection: built-in formats against reference regexes, and bootstrapped patterns.

All addresses, phone numbers and card numbers here are synthetic.
"""

import re
from hashlib import sha256
from random import Random

from rollcall.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
    run_personal_data_spans,
)
from rollcall.llm.tables import read_documents
from rollcall.operators.frames import create_small_df
from tests.llm.support import documents, edge_case_rows, uses_python_workers
from tests.support import collect_rows


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_rule_based_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_learned_entities(spark, texts: list[str], **options) -> set[tuple[str, str]]:
    spans_df = find_personal_data(
        documents(spark, list(enumerate(texts))), ["text"], **options
    )
    return {
        (span.kind, text[span.start : span.end])
        for text, spans in spans_df.collect()
        for span in spans
        if span.learned
    }


def test_builtin_formats_match_reference_rules(spark):
    rng = Random(1)
    parts = "a@b.c|_|@|.|.| |-|+|😀|x|\n|7|256|0001|10.0.0.1|4111 1111 1111 1111|+1 (555) 010-9999"
    texts = ["".join(rng.choices(parts.split("|"), k=12)) for _ in range(1500)]
    rows = [*enumerate(texts), *edge_case_rows(), (0, "a@b.c_d@e.f 1.2.3.99999999999")]
    spans_df = find_personal_data(
        documents(spark, rows), ["text", "spans"], bootstrap=BootstrapConfig(0)
    )
    assert spans_df.columns == ["text", "spans"] and not uses_python_workers(spans_df)
    results = spans_df.collect()
    assert len(results) == len(rows)
    for text, spans in results:
        assert [
            span[:3] for span in spans if not span.learned
        ] == find_rule_based_spans(text), text


def test_handles_long_runs_and_many_matches_without_truncation(spark):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "x@y" + ".z" * 100_000,
    ]
    texts.append("é 10.0.0.1, " * 20_000)
    spans_df = find_personal_data(documents(spark, list(enumerate(texts))))
    span_stats = sorted(
        collect_rows(
            spans_df.selectExpr("doc_id", "size(spans)", "array_max(spans.end)")
        )
    )
    assert span_stats == [
        *((n, 0, None) for n in range(3)),
        (3, 1, 200_003),
        (4, 20_000, 239_998),
    ]


def test_bootstrap_learns_new_formats_each_round(spark):
    local_numbers = [f"555-01{n:02}" for n in range(4)]
    texts = [f"Please ring +1 555 010 99{n:02}" for n in range(6)]
    texts += [
        f"{prefix} {number}"
        for number in local_numbers
        for prefix in ("Please ring", "Pager:")
    ]
    texts += ["Pager: ZX/4471", "Please ring tomorrow", "Printed 2020-01-05"]
    first_round = {("phone", number) for number in local_numbers}
    assert (
        detect_learned_entities(spark, texts, bootstrap=BootstrapConfig(rounds=1))
        == first_round
    )
    assert detect_learned_entities(spark, texts) == first_round | {("phone", "ZX/4471")}


def test_bootstrap_follows_pattern_chain_to_convergence(spark):
    prefixes = ["Ring", "Pager", "Desk", "Fax", "Telex"]
    number_groups = [[f"+1 555 010 99{n:02}" for n in range(6)]]
    number_groups += [
        [f"555-01{step}{n}" for n in range(6)] for step in range(len(prefixes))
    ]
    texts = [
        f"Our {prefix} {number}"
        for step, prefix in enumerate(prefixes)
        for number in number_groups[step] + number_groups[step + 1]
    ]
    assert detect_learned_entities(spark, texts) == {
        ("phone", value) for group in number_groups[1:] for value in group
    }


def test_bootstrap_ignores_common_words_and_duplicates(spark):
    texts = [f"the user{n}@example.org" for n in range(6)] + [
        "the 2020-01-05",
        "the cat " * 60,
    ]
    texts += ["Write one@example.org"] * 9 + ["Write 1999-12-31"]
    assert detect_learned_entities(spark, texts) == set()


def test_bootstrap_learns_new_entity_type_from_custom_seeds(spark):
    texts = [f"Staff badge EMP-{n:05}" for n in range(6)]
    seeds = [(f"EMP-{n:05}", "badge") for n in range(3)] + [(None, "badge")]
    entities = detect_learned_entities(
        spark, texts, seeds=create_small_df(spark, seeds, "value string, kind string")
    )
    assert entities == {("badge", f"EMP-{n:05}") for n in range(6)}


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (1, "\ufeff😀 a@10.0.0.1 or +1 555 010 9999."),
        (2, None),
        (3, "Nothing, in 2020."),
    ]
    expected = [(1, "\ufeff😀 [EMAIL] or [PHONE]."), *rows[1:]]
    redacted_df = redact_personal_data(documents(spark, rows))
    assert sorted(collect_rows(redacted_df)) == collect_rows(documents(spark, expected))
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_sample_corpus_report_matches_reference_rules(spark, sample_dir):
    texts = dict(
        collect_rows(read_documents(spark, sample_dir).select("doc_id", "text"))
    )
    report = run_personal_data_spans(spark, sample_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        expected = find_rule_based_spans(texts[row.doc_id])
        entries = [f"{kind}:{start}:{end}" for kind, start, end in expected]
        assert row.base_sha256 == sha256(",".join(entries).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in expected) for kind in PII_RULES
        ]
        assert set(entries) <= set(row.spans.split(","))
