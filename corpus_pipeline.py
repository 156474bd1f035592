"""A five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the source table directory.
All but the last preserve the document columns. No stage truncates long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, regexp_count, size, struct

from careloom.llm.line_dedup import remove_duplicate_lines
from careloom.llm.mixing import apply_mix
from careloom.llm.quality import QualityRules, with_quality
from careloom.llm.queries import (
    read_table,
    plan_standard_mix,
    load_standard_piece_model,
)
from careloom.llm.sentence_pieces import with_piece_ids
from careloom.llm.simhash import keep_one_per_group, near_duplicate_groups
from careloom.llm.texts import WORD_PATTERN
from careloom.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including all rows with null or empty text.

    Long texts are evaluated in full, and duplicate rows independently. All input columns are
    preserved regardless of name. Empty input produces empty output.
    """
    return with_quality(_pack_row_struct(docs)).filter("kept").select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop rows that become too short.

    A row is dropped if it lost lines and has fewer words than the quality rules require.
    ``n_chars`` is recomputed from the new text. Null and empty texts are kept, long texts are
    compared in full, and duplicate rows get identical results. Other columns are preserved.
    Empty input produces empty output.
    """
    is_unchanged = size("removed_lines") == 0
    has_min_words = regexp_count("text", lit(WORD_PATTERN)) >= QualityRules().min_words
    updated_row = col("row").withField("text", col("text")).alias("row")
    return (
        remove_duplicate_lines(_pack_row_struct(docs))
        .filter(is_unchanged | has_min_words)
        .select(updated_row)
        .select("row.*")
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group, preserving all columns.

    Duplicate rows form one group, as do all null and empty texts. A hash breaks ties between
    different texts with the same id. Long texts are fingerprinted in full. Empty input produces
    empty output.
    """
    return keep_one_per_group(
        docs, near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the standard mix. Copies keep their id.

    The null source has its own weight. Null and empty texts count as zero words, and long texts
    are never truncated. Duplicate rows are sampled individually, and hashes break ties. All
    columns are preserved. Empty input produces empty output.
    """
    return apply_mix(docs, plan_standard_mix(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, replacing ``text`` with ``piece_ids`` and ``n_pieces``.

    Null and empty texts yield no tokens. Long texts are encoded in full, and duplicate rows are
    kept. Other columns are preserved unless they share a name with one of the two output columns.
    Empty input produces empty output.
    """
    encoded = with_piece_ids(docs, load_standard_piece_model()).drop("text")
    return encoded.withColumn("n_pieces", size("piece_ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct so columns added by operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
