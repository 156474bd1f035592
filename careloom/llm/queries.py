"""Standard queries that run each operator over the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from careloom.llm.byte_bpe import get_tokenizer_path
from careloom.llm.collocations import mine_collocations
from careloom.llm.embedding_dedup import cluster_embeddings
from careloom.llm.fill_in_middle import (
    infill_sha256,
    render_infill_text,
    restored_sha256,
    with_infill_pieces,
)
from careloom.llm.html_templates import with_main_text
from careloom.llm.line_dedup import remove_duplicate_lines
from careloom.llm.mixing import assign_cyclic_weights, plan_mix
from careloom.llm.personal_data import CORE_RECOGNIZERS, detect_and_mask_pii
from careloom.llm.piece_lattice import PieceModel
from careloom.llm.quality import with_quality
from careloom.llm.sentence_pieces import with_piece_ids
from careloom.llm.simhash import near_duplicate_groups
from careloom.llm.texts import text_or_empty
from careloom.llm.token_counts import with_token_counts
from careloom.llm.token_files import read_token_documents, write_token_files
from careloom.llm.toxicity import fit_toxicity, with_toxicity
from careloom.sources.scratch import create_scratch_folder

# Model context window size, in tokens.
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the word count, with cyclic source weights 5, 2, 1 and up to 2 copies."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), volume=1.5, max_copies=2
    )


def load_standard_piece_model() -> PieceModel:
    """Load the SentencePiece model with a 32,000-token vocabulary."""
    return PieceModel.load(get_tokenizer_path("piece_bpe_32k.model"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest for the four core PII kinds."""
    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return detect_and_mask_pii(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
        col("pii_spans.score").alias("scores"),
    )


def repetition_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute repetition metrics per document and flag those that pass the quality filter."""
    return with_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_passage_words",
        "longest_repeat",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return plan_standard_mix(read_table(spark, sf_dir, "documents")).drop("row_key")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~is_held_out))
    return with_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "matched_clauses",
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return with_main_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def compressed_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each document's token ids to compressed shards, then read back and checksum them."""
    docs = read_table(spark, sf_dir, "documents")
    path = f"{create_scratch_folder(spark, 'ids')}/shards"
    write_token_files(docs, path, get_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return read_token_documents(spark, path, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def sentence_piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece and flag whether the text round-trips."""
    model = load_standard_piece_model()
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "digest", xxhash64(text_or_empty())
    )
    return with_piece_ids(docs, model, decode=True).select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("bigint").alias("n_pieces"),
        "decoded_text",
        (xxhash64("decoded_text") == col("digest")).alias("round_trips"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines with at least 80% word similarity to an earlier line."""
    return remove_duplicate_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "text",
        size("removed_lines").cast("bigint").alias("n_removed"),
        "removed_lines",
    )


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity threshold of 0.9 and count each one's neighbors."""
    return cluster_embeddings(read_table(spark, sf_dir, "embeddings"))


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents by linking SimHash fingerprints within a Hamming distance of 2."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint")).drop(
        "key"
    )


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the top 2,000 bigram and trigram collocations for each language."""
    return mine_collocations(read_table(spark, sf_dir, "documents"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    docs = read_table(spark, sf_dir, "documents")
    return with_token_counts(docs, get_tokenizer_path("word_bpe_49k.json")).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def fill_in_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to half of the documents and hash the output and restored texts."""
    return (
        with_infill_pieces(read_table(spark, sf_dir, "documents"))
        .withColumn("output", render_infill_text())
        .select(
            "doc_id",
            "n",
            "form",
            "prefix_chars",
            "middle_chars",
            infill_sha256().alias("output_sha256"),
            restored_sha256("output", "form").alias("restored_sha256"),
        )
    )
