"""SentencePiece encoding and decoding of whole texts.

Texts are split into words at boundaries that no piece can span, and the lattice segments each
distinct word once. A bounded number of common words are then broadcast as a prebuilt hash table,
along with their ids. The ids of all other words are joined back to their documents.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, floor, log2, octet_length

from careloom.llm.arrays import (
    from_binaries,
    from_list_array,
    from_varints,
    sizes_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    slice_by_size,
    to_binary_array,
    to_list_array,
    to_struct_array,
    to_varints,
)
from careloom.llm.columns import (
    RANKING_KEY_TYPE,
    ranking_key,
    unique_column_name,
    with_struct_fields,
)
from careloom.llm.long_words import segment_long_words
from careloom.llm.piece_lattice import (
    MAX_WORD_CHARS,
    SPACE_MARKER,
    PieceModel,
    segment_words,
)
from careloom.llm.repeats import partition_salted_join
from careloom.llm.texts import (
    MAX_SLICE_BYTES,
    free_memory,
    dictionary_encode,
    stream_texts,
    text_or_empty,
    slice_texts,
)
from careloom.llm.word_ranks import WordRanks
from careloom.operators.skew import HOT_KEY_FRACTION, SALT, salt_hot_keys
from careloom.sources.scratch import materialize

# Bytes of text over which word counts are pre-aggregated before the shuffle.
_COUNTED_BYTES = 8 << 20

# A word's ``commonness`` is its frequency bucket, floor(4 * log2(count)).
_SEEN_A_THOUSAND_TIMES = 40


@dataclass(frozen=True)
class WordCutter:
    """Pre-tokenizer that splits between bytes that are never adjacent within a piece.

    ``joined`` marks the byte pairs that must not be split.
    """

    joined: np.ndarray
    prefix: str

    @classmethod
    def for_model(cls, model: PieceModel) -> "WordCutter":
        """Build a pre-tokenizer that never splits inside a piece of ``model``."""
        joined = np.zeros((256, 256), bool)
        joined[:, 0x80:0xC0] = True
        for first, second in {
            pair for piece in model.pieces for pair in pairwise(piece.encode())
        }:
            joined[first, second] = True
        return cls(joined, model.prefix)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, returning a flat word array and each text's offset into it."""
        normalized = pc.replace_substring(texts, SPACE_MARKER, " ")
        prefixed = pc.binary_replace_slice(normalized, 0, 0, self.prefix)
        data, offsets = from_binaries(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_boundary = np.ones(len(data) + 1, bool)
        byte_pairs = np.ndarray(len(data[1:]), ">u2", data, strides=1)
        is_boundary[1:-1] = ~self.joined.take(byte_pairs)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
            boundaries, offsets
        )


def with_piece_ids(
    docs: DataFrame,
    model: PieceModel,
    common_words: int = 1 << 19,
    max_word_bytes: int = 256,
    decode: bool = False,
) -> DataFrame:
    """Add ``piece_ids``, the SentencePiece encoding of each row's full ``text``.

    At most ``common_words`` words are broadcast, which affects the query plan but never the ids.
    Segmentation is quadratic in word length, so a span longer than ``max_word_bytes`` with no safe
    split point is segmented in overlapping windows; this does not affect the ids either. ``text``
    is never shuffled unless it is selected downstream.

    With ``decode``, also add ``decoded_text``. It matches ``decode_pieces`` but is computed in the
    Python worker that assembles the ids, which avoids a second worker per task.

    Null or empty text produces no ids. Merge ties are resolved leftmost first. Duplicate rows and
    rows with a null or duplicate ``doc_id`` are preserved, and empty input gives empty output.
    Other columns pass through, including nulls, unless an output column of the same name replaces
    them.
    """
    cutter = WordCutter.for_model(model)
    texts = docs.select(
        ranking_key("doc_id", "text").alias("key"), text_or_empty().alias("text")
    )
    counts = (
        texts.mapInArrow(partial(_count_words, cutter), "word string, count bigint")
        .groupBy("word")
        .agg(floor(4 * log2(F.sum("count"))).alias("commonness"))
    )
    counts = materialize(counts, "words")
    is_short = octet_length("word") <= min(max_word_bytes, MAX_WORD_CHARS)
    words = segment_words(counts.filter(is_short), model)
    long_words = segment_long_words(counts.filter(~is_short), model)
    is_common = col("commonness") >= _find_frequency_threshold(words, common_words)
    common = words.filter(is_common).toArrow().sort_by([("commonness", "descending")])
    broadcast = docs.sparkSession.sparkContext.broadcast
    known = broadcast(WordRanks.of(common["word"].combine_chunks()))
    known_ids = broadcast(
        _ids_to_binary(*from_list_array(common["ids"].combine_chunks()))
    )

    key_col, ranks_col, rare_col = (
        unique_column_name(docs, name) for name in ("key", "ranks", "rare")
    )
    occurrence_schema = f"key {RANKING_KEY_TYPE}, place bigint, word string"
    occurrences = texts.mapInArrow(
        partial(_extract_rare_words, cutter, known), occurrence_schema
    )
    rare_ids = _join_word_ids(occurrences, words.filter(~is_common), long_words)
    varints = broadcast(to_varints(np.arange(len(common) + 1)))
    word_ranks = stream_texts(
        partial(_encode_word_ranks, cutter, known, varints), "binary"
    )
    keyed = docs.withColumn(key_col, ranking_key("doc_id", "text"))
    rare_ids = materialize(rare_ids.toDF(key_col, rare_col), "rare-words")
    joined = partition_salted_join(
        keyed.withColumn(ranks_col, word_ranks), rare_ids, key_col, "left", keyed
    )
    results = _assemble_piece_ids(
        ranks_col, rare_col, known_ids, _make_decoder(model) if decode else None
    )
    return with_struct_fields(joined, results).drop(key_col, ranks_col, rare_col)


def decode_pieces(ids: str | Column, model: PieceModel) -> Column:
    """Decode an array of piece ids to text.

    The original text is restored, except that U+2581 decodes to the space it represents. A null or
    empty array decodes to an empty string. Null, control and unknown ids are skipped, and invalid
    UTF-8 bytes become U+FFFD.
    """
    decode_slice = _make_decoder(model)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            yield from (
                decode_slice(id_lists[chunk]) for chunk in slice_by_size(sizes, 1 << 18)
            )

    return arrow_udf(decode, "string")(ids)


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    bytes_by_id = {
        piece_id: piece.encode() for piece, (piece_id, _) in model.pieces.items()
    }
    bytes_by_id |= {
        piece_id: bytes([byte]) for byte, piece_id in enumerate(model.byte_ids)
    }
    empty_id = max(bytes_by_id) + 1
    lookup = pa.array(
        [bytes_by_id.get(piece_id, b"") for piece_id in range(empty_id + 1)]
    )
    prefix = model.prefix

    def decode_slice(id_lists: pa.Array) -> pa.Array:
        piece_ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        is_known = (piece_ids >= 0) & (piece_ids < empty_id)
        data, ends = from_binaries(lookup.take(np.where(is_known, piece_ids, empty_id)))
        encoded = to_binary_array(data, ends[sizes_to_offsets(sizes)]).to_pylist()
        return pa.array(
            [text.decode(errors="replace").removeprefix(prefix) for text in encoded]
        )

    return decode_slice


def _join_word_ids(
    occurrences: DataFrame, rare_words: DataFrame, long_words: DataFrame
) -> DataFrame:
    """Join word occurrences to their piece ids and pack the ids by document key.

    Long words are never broadcast, so frequent ones are salted to avoid skew.
    """
    frequent = long_words.filter(col("commonness") >= _SEEN_A_THOUSAND_TIMES)
    occurrences, lookup = salt_hot_keys(
        occurrences,
        rare_words.unionByName(long_words).drop("commonness"),
        ["word"],
        row_id="key",
        counted_in=frequent.orderBy(desc("commonness")).limit(
            round(1 / HOT_KEY_FRACTION) - 1
        ),
    )
    return (
        occurrences.join(lookup, ["word", SALT])
        .select("key", "place", "ids")
        .repartition("key")
        .sortWithinPartitions("key.id", "key.digest", "place")
        .mapInArrow(_pack_by_key, f"key {RANKING_KEY_TYPE}, ids binary")
    )


def _pack_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sorted words into one row per key, as varints of ``2 * id``, plus 1 at a word start.

    Duplicate document rows can repeat a word position, so positions are deduplicated per key.
    """

    def pack(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        words = pa.concat_batches(chunks)
        words = words.filter(
            _key_start_mask(words) | run_start_mask(words["place"].to_numpy())
        )
        (ids, offsets), key_starts = from_list_array(words["ids"]), np.flatnonzero(
            _key_start_mask(words)
        )
        codes = ids << 1
        codes[offsets[:-1]] |= 1
        data, ends = from_binaries(to_varints(codes))
        packed_ids = to_binary_array(
            data, ends[offsets[np.append(key_starts, len(words))]]
        )
        return pa.record_batch(
            {"key": words["key"].take(key_starts), "ids": packed_ids}
        )

    pending = []
    for batch in batches:
        if last_key_start := np.flatnonzero(_key_start_mask(batch))[-1]:
            yield pack([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pack(pending)
    free_memory()


def _key_start_mask(rows: pa.RecordBatch) -> np.ndarray:
    ids, digests = (field.to_numpy() for field in rows["key"].flatten())
    return run_start_mask(ids) | run_start_mask(digests)


def _iter_document_slices(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about ``limit`` text bytes, dropping consecutive duplicate rows in each."""
    for batch in batches:
        for docs in (batch[chunk] for chunk in slice_texts(batch["text"], limit)):
            yield docs.filter(_key_start_mask(docs))
    free_memory()


def _count_words(
    cutter: WordCutter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_slice(texts: pa.Array) -> pa.Table:
        word_ids, words = dictionary_encode(cutter.cut(texts)[0])
        return pa.table({"word": words, "count": np.bincount(word_ids)})

    for texts in (
        docs["text"] for docs in _iter_document_slices(batches, _COUNTED_BYTES)
    ):
        counts = pa.concat_tables(
            count_slice(texts[chunk]) for chunk in slice_texts(texts)
        )
        totals = counts.group_by("word", use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from totals.rename_columns(counts.column_names).to_batches()


def _find_frequency_threshold(words: DataFrame, max_words: int) -> float:
    """Return the lowest frequency bucket with at most ``max_words`` words at or above it.

    There are at most 256 buckets, so their counts are safe to collect to the driver.
    """
    threshold, cumulative_count = float("inf"), 0
    for bucket, count in sorted(
        words.groupBy("commonness").count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count <= max_words:
            threshold = bucket
    return threshold


def _extract_rare_words(
    cutter: WordCutter, known: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a row per rare word occurrence, with its position among the document's rare words."""
    for docs in _iter_document_slices(batches, MAX_SLICE_BYTES):
        words, offsets = cutter.cut(docs["text"])
        rare_idx = np.flatnonzero(known.value.find(words) == 0)
        rare_offsets = np.searchsorted(rare_idx, offsets)
        doc_idx = offsets_to_row_indices(rare_offsets)
        keys = docs["key"].take(doc_idx)
        positions = np.arange(len(rare_idx)) - rare_offsets[doc_idx]
        yield pa.record_batch(
            {"key": keys, "place": positions, "word": words.take(rare_idx)}
        )


def _encode_word_ranks(
    cutter: WordCutter, known: Broadcast, varints: Broadcast, texts: pa.Array
) -> pa.Array:
    """Encode each text as varint word ranks, which reduces its shuffle size to a third."""
    text_idx, distinct_texts = dictionary_encode(texts)
    words, offsets = cutter.cut(distinct_texts)
    data, ends = from_binaries(varints.value.take(known.value.find(words)))
    return to_binary_array(data, ends[offsets]).take(text_idx)


def _ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each word's ids into a byte string, which Arrow gathers much faster than a list."""
    return to_binary_array(ids.view(np.uint8), offsets * ids.itemsize)


def _assemble_piece_ids(
    ranks_col: str, rare_col: str, known_ids: Broadcast, decoder: Callable | None
) -> Column:
    """Concatenate the piece ids of a text's words in order; rank 0 consumes the next rare word."""

    def assemble_slice(packed: pa.Array, rare_ids: pa.Array) -> pa.Array:
        (ranks, offsets), common_ids = from_varints(packed), known_ids.value
        codes, _ = from_varints(rare_ids.fill_null(b""))
        rare_ids = _ids_to_binary(
            codes >> 1, np.append(np.flatnonzero(codes & 1), len(codes))
        )
        ranks[ranks == 0] = len(common_ids) + 1 + np.arange(len(rare_ids))
        data, ends = from_binaries(
            pa.concat_arrays([common_ids, rare_ids]).take(ranks - 1)
        )
        ids = data.view(np.int32)
        id_lists = to_list_array(ids, ends[offsets] // ids.itemsize)
        return to_struct_array(
            piece_ids=id_lists,
            **({"decoded_text": decoder(id_lists)} if decoder else {}),
        )

    def assemble(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for packed, rare_ids in batches:
            yield from (
                assemble_slice(packed[chunk], rare_ids[chunk])
                for chunk in slice_texts(packed, 1 << 18)
            )
        free_memory()

    schema = "piece_ids array<int>" + (", decoded_text string" if decoder else "")
    return arrow_udf(assemble, schema).asNondeterministic()(ranks_col, rare_col)
