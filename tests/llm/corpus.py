"""Helpers for building small synthetic test corpora."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names the operators use for internal columns, plus some that need quoting.
CLASHING_NAMES = [
    "digest",
    "key",
    "group",
    "range",
    "found",
    "result",
    "_carried0",
    "a.b",
    "x y",
]


def make_documents(spark, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded = [(*row, None, None)[:4] for row in rows]
    records = [(*row, None if row[1] is None else len(row[1])) for row in padded]
    return spark.createDataFrame(records, DOCUMENT_SCHEMA).coalesce(3)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns set to "mine" whose names may collide with an operator's internal columns."""
    return df.select(
        "*", *[lit("mine").alias(name) for name in (*CLASHING_NAMES, *extra_names)]
    )


def assert_clashing_columns_survive(rows) -> None:
    assert {row[name] for row in rows for name in CLASHING_NAMES} == {"mine"}


def random_text(
    seed, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a reproducible sequence of random words that differs from seed to seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in `data_dir` as row tuples."""
    values = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*[values[name] for name in columns]))


def sorted_rows(rows) -> list:
    return sorted(map(tuple, rows), key=repr)
