"""Small synthetic corpora and shared helpers for the tests."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key row name value at draw size site count hashes lines kept score spans token_ids n_words "
    "fingerprint copies bucket host rule range blocks _salt col c0 odd.name"
).split()


def make_text(seed: int, num_words: int = 80) -> str:
    """Generate seeded random lowercase words, eight per line."""
    rng = random.Random(seed)
    letters = "ghijklmnopqrstuvw"
    words = [
        "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(num_words)
    ]
    return "\n".join(" ".join(words[i : i + 8]) for i in range(0, num_words, 8))


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls, empty and long texts, duplicate rows and IDs, and special characters."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "b"),
        (4, "one", "B"),
        (5, "Two\u00a0words\x1c\x85 and 😀 \x00 ÄÖ 要確認 İ", "é"),
        (6, make_text(6, 30_000), "a"),
        (7, "x" * 70_000, "a"),
        (8, make_text(8), "b"),
        (8, make_text(8), "b"),
        (8, make_text(9), None),
        (None, make_text(8), "b"),
        (None, make_text(10), "a"),
        (-11, "again " * 5_000, "a"),
    ]


def make_documents_df(
    spark: SparkSession, rows, schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to expose name collisions."""
    extra_columns = (f"7 AS `{name}`" for name in CLASHING_COLUMNS)
    return (
        make_dataframe(spark, schema, rows)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
