"""Synthetic corpora and shared assertions for the tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Null and blank texts, unusual whitespace, control characters, non-ASCII text and punctuation.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    " two  words ",
    "tab\tform\x0cfeed\x0bvertical\r\nreturn",
    "no break space\u0085next \x1cseparator\x00zero",
    "Émile 𝔘 😀😀 中文没有空格 ÀB àb",
    "it's 1,234.5 -- isn't it?\n\n  I'll\n'd ",
]

# Column names the operators use for intermediate and output columns.
INTERNAL_COLUMN_NAMES = (
    "fields host template layout key KEY_ ranks rare row row_key copies size stratum id count "
    "word words fingerprint node content target weight digest"
).split()


def split_into_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, matching the tokenization used by every operator."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic text with a heavily skewed word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
    sources: Iterable[str | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame, with sequential IDs from 0 unless `ids` is given."""
    texts = list(texts)
    rows = [
        (doc_id, text, None, source, len(text) if text else None)
        for doc_id, text, source in zip(
            range(len(texts)) if ids is None else ids,
            texts,
            sources or ["web"] * len(texts),
        )
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), DOCUMENTS_SCHEMA
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each internal column name, with that name as its literal value."""
    return df.withColumns({name: lit(name) for name in INTERNAL_COLUMN_NAMES})


def assert_clashing_columns_survive(result_df: DataFrame) -> None:
    """Assert that the columns added by `with_clashing_columns` are unchanged."""
    assert {
        tuple(row) for row in result_df.select(INTERNAL_COLUMN_NAMES).collect()
    } == {tuple(INTERNAL_COLUMN_NAMES)}


def assert_documents_match_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result is non-empty and matches a DuckDB query, ignoring row order."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(query)
        assert result_df.columns == expected.columns
        assert (
            Counter(map(tuple, result_df.collect()))
            == Counter(expected.fetchall())
            != Counter()
        )
