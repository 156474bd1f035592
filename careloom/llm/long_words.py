"""Segment words of any length into subword pieces, using the lattices of overlapping windows.

The aggregations in ``piece_lattice`` are quadratic, so long words are split into blocks. A piece
can extend into a block by any number of characters less than the maximum piece length. Each such
*entry offset* gets a window that extends past the block by a margin. The window's path determines
the next block's entry offset, and a final aggregation follows the offsets from the word's start.

A piece sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text. The result is therefore provably correct if each window continues with the first
piece of the next. Words that fail this check are retried with double the margin. For a unigram
model, the check shows that the windows' best paths agree, which is strong evidence but not a proof.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    flatten,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
)

from careloom.llm.columns import let
from careloom.llm.piece_lattice import MAX_WORD_CHARS, PieceModel, segment_words
from careloom.operators.reshape import stack
from careloom.operators.skew import salted_join
from careloom.sources.scratch import materialize


def segment_long_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Segment words like ``segment_words``, at any length. Identical windows are segmented once."""
    block_chars = 2 * max(map(len, model.pieces))
    pending = words.withColumn("key", unhex(sha2("word", 256)))
    segmented_dfs = []
    margin = 1
    while not pending.isEmpty():
        if (margin + 1) * block_chars > MAX_WORD_CHARS:
            raise ValueError(
                "the pieces of this model depend on text beyond the widest window"
            )
        paths = materialize(
            _stitch_windows(_segment_windows(pending, model, block_chars, margin)),
            "long-words",
        )
        segmented_dfs.append(pending.join(paths, "key").drop("key"))
        pending = pending.join(paths, "key", "left_anti")
        margin = 2 * margin
    return stack(
        [words.limit(0).withColumn("ids", array().cast("array<int>")), *segmented_dfs]
    )


def _segment_windows(
    words: DataFrame, model: PieceModel, block_chars: int, margin: int
) -> DataFrame:
    """Return the piece ``ids``, ``following`` id and ``next_entry`` per block and entry offset."""

    def with_margins(blocks: Column) -> Column:
        spans = transform(
            blocks, lambda _, index: F.slice(blocks, index + 1, margin + 1)
        )
        return transform(spans, lambda span: array_join(span, ""))

    blocks = regexp_extract_all("word", lit(f"(?s).{{1,{block_chars}}}"), 0)
    entry_offset = col("entry")
    window = col("word")
    windows = (
        words.select(
            "key", posexplode(let(blocks, with_margins)).alias("block", "text")
        )
        .withColumn("entry", explode(sequence(lit(0), lit(block_chars // 2 - 1))))
        .select("key", "block", "entry", substr("text", entry_offset + 1).alias("word"))
    )
    distinct_windows = materialize(
        windows.select("word").filter(window != "").distinct(), "windows"
    )
    block_bytes = octet_length(substring(window, 1, block_chars - entry_offset))
    covered_text = substring(window.cast("binary"), 1, col("reach.bytes")).cast(
        "string"
    )
    transitions = (
        salted_join(
            windows, segment_words(distinct_windows, model), ["word"], "block", "left"
        )
        .withColumn("ids", coalesce("ids", array()))
        .withColumn("reach", _count_covering_ids(col("ids"), block_bytes, model))
        .select(
            "key",
            "block",
            "entry",
            F.slice("ids", 1, col("reach.ids")).alias("ids"),
            get("ids", col("reach.ids")).alias("following"),
            (entry_offset + length(covered_text) - block_chars).alias("next_entry"),
        )
    )
    return materialize(transitions, "window-pieces")


def _count_covering_ids(ids: Column, target_bytes: Column, model: PieceModel) -> Column:
    """Return the number of ``ids`` needed to cover ``target_bytes``, and the ``bytes`` they cover."""
    sizes = {
        piece_id: len(piece.encode()) for piece, (piece_id, _) in model.pieces.items()
    }
    size_strings = (
        str(sizes.get(piece_id, 1))
        for piece_id in range(max(*sizes, model.byte_ids.stop) + 1)
    )
    size_by_id = split(lit(",".join(size_strings)), ",").cast("array<int>")
    acc_type = "struct<ids:int,bytes:int>"

    def add_piece(acc: Column, piece_id: Column) -> Column:
        updated = struct(acc["ids"] + 1, acc["bytes"] + size_by_id[piece_id]).cast(
            acc_type
        )
        return when(acc["bytes"] < target_bytes, updated).otherwise(acc)

    return aggregate(ids, struct(lit(0), lit(0)).cast(acc_type), add_piece)


def _stitch_windows(windows: DataFrame) -> DataFrame:
    """Return the piece ``ids`` of each word whose selected windows agree at every boundary."""

    def append_next_entry(entries: Column, next_entries: Column) -> Column:
        return array_append(entries, next_entries[element_at(entries, -1)])

    def matches_next_window(window: Column, index: Column) -> Column:
        return window["following"].eqNullSafe(get(get("path", index + 1)["ids"], 0))

    sorted_by_entry = sort_array(collect_list(struct("entry", "next_entry")))[
        "next_entry"
    ]
    sorted_by_block = sort_array(collect_list(struct("block", "next_entries")))[
        "next_entries"
    ]
    selected_entries = (
        windows.groupBy("key", "block")
        .agg(sorted_by_entry.alias("next_entries"))
        .groupBy("key")
        .agg(
            aggregate(sorted_by_block, array(lit(0)), append_next_entry).alias(
                "entries"
            )
        )
        .select("key", posexplode("entries").alias("block", "entry"))
    )
    return (
        windows.join(selected_entries, ["key", "block", "entry"])
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("block", "ids", "following"))).alias("path")
        )
        .filter(array_min(transform("path", matches_next_window)))
        .select("key", flatten("path.ids").alias("ids"))
    )
