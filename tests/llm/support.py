"""Synthetic text and edge-case rows shared by the corpus tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators.frames import create_small_df

_SYLLABLES = "ka lo mi ne su ta ri vo pe da ün ço".split()

# Column names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "score offending token_ids decoded row whole tag digest size group shard slot spans mentions"
    " n_exact_lines component_id count hash words a.b"
).split()


def random_text(rng: Random, num_words: int) -> str:
    """Generate a single line of sentences from random pseudo-words."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, very long text, duplicates, ID collisions and extreme IDs."""
    rng = Random(99)
    duplicate_text = random_text(rng, 30)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\r\n"),
        (9004, "\n".join(random_text(rng, 50) for _ in range(600))),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, random_text(rng, 20)),
        (9006, random_text(rng, 20)),
        (None, random_text(rng, 25)),
        (None, None),
        (-(2**63), "Ünï 😀 çode\x00 and more"),
        (2**63 - 2, "x"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with all `CONFLICTING_COLUMNS` set to "extra"."""
    extra_ddl = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    padded_rows = [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]
    return create_small_df(spark, padded_rows, f"doc_id bigint, text string{extra_ddl}")


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
