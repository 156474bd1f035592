"""SentencePiece word segmentation using only joins and higher-order functions.

The substrings of a word that are vocabulary pieces form the edges of its lattice, and the Viterbi
algorithm finds the best path through them. That is sufficient for a unigram model. BPE scores are
merge priorities, which are not additive along a path, so a BPE lattice is first pruned of the edges
that the merges rule out, in a single pass if the vocabulary allows it. The resulting IDs match
those of the ``sentencepiece`` library.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    encode,
    explode,
    get,
    least,
    lit,
    octet_length,
    overlay,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from careloom.llm.columns import let
from careloom.llm.merge_order import single_pass_pieces
from careloom.session import session_defaults
from careloom.sources.scratch import materialize

SPACE_MARKER = "▁"

# Each edge is packed into one integer, which groups and sorts much faster than a struct. From high
# bits to low, the fields are cost, end position, start position and piece ID.
_COST, _END, _START = 40, 30, 20
_NO_PIECE = (1 << _START) - 1
MAX_WORD_CHARS = (1 << _END - _START) - 1

# Quantisation step for the cost of a unigram piece (its negative log-probability).
_COST_STEP = 2**-16

# Length of the prefix used to look up the maximum length of a matching piece.
_STEM_CHARS = 4

_CUT, _NO_CUT = b"\x00", b"\x01"

# Approximate bytes of words per task, small enough to group the edges in memory without sorting.
_WORD_BYTES_PER_TASK = 200_000
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
        _WORD_BYTES_PER_TASK
    )
}


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. ``pieces`` maps each piece, with plain spaces, to (ID, score).

    ``byte_ids`` are the byte fallback IDs for unknown characters. Scores are merge priorities if
    ``is_bpe`` is set, and log-probabilities otherwise. ``prefix`` is prepended to non-empty texts.
    """

    pieces: dict[str, tuple[int, float]]
    byte_ids: range
    is_bpe: bool
    prefix: str = " "

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model file, which must have byte fallback and must not normalise text."""
        model = SentencePieceProcessor(model_file=path)
        first_byte_id = model.piece_to_id("<0x00>")
        probe = " Aﬁ  Ｂ\t"
        if (
            not model.is_byte(first_byte_id)
            or model.decode(model.encode(probe)) != probe
        ):
            raise ValueError(f"{path} normalises text or lacks byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): (
                piece_id,
                model.get_score(piece_id),
            )
            for piece_id in range(len(model))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        return cls(
            pieces,
            range(first_byte_id, first_byte_id + 256),
            is_bpe=all(score.is_integer() for _, score in pieces.values()),
            prefix=(
                " "
                if model.encode("a", out_type=str)[0].startswith(SPACE_MARKER)
                else ""
            ),
        )

    @cached_property
    def in_merge_order(self) -> "PieceModel | None":
        """An equivalent BPE model whose merges apply in a single pass, or None if there is none."""
        scores = {piece: score for piece, (_, score) in self.pieces.items()}
        if not self.is_bpe or (retained_pieces := single_pass_pieces(scores)) is None:
            return None
        pieces = {piece: self.pieces[piece] for piece in retained_pieces}
        return PieceModel(pieces, self.byte_ids, self.is_bpe, self.prefix)


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add piece ``ids`` to a materialised table of words and materialise the result.

    Each ``word`` must be unique, non-empty and at most ``MAX_WORD_CHARS`` long. The piece table is
    bounded by the vocabulary size, so it is broadcast. Words are repartitioned before they are
    exploded, so grouping the edges needs no shuffle.
    """
    prune = (
        _apply_merges_single_pass if model.in_merge_order else _apply_merges_iteratively
    )
    model = model.in_merge_order or model
    codes, unknown_code = _encode_edges(model)
    pieces = pa.table({"piece": list(model.pieces), "code": codes})
    total_bytes = words.agg(F.sum(octet_length("word"))).first()[0] or 1
    start = col("start")
    end = col("end")
    length = F.length("word")
    max_piece_len = coalesce("longest", lit(_STEM_CHARS - 1))
    edge = (
        coalesce("code", lit(unknown_code))
        + end.cast("bigint") * 2**_END
        + start * 2**_START
    )
    lattices = (
        words.repartition(math.ceil(total_bytes / _WORD_BYTES_PER_TASK), "word")
        .withColumn("start", explode(sequence(lit(0), length - 1)))
        .withColumn("stem", substring("word", start + 1, _STEM_CHARS))
        .join(
            broadcast(words.sparkSession.createDataFrame(_build_stem_table(model))),
            "stem",
            "left",
        )
        .withColumn(
            "end", explode(sequence(start + 1, least(start + max_piece_len, length)))
        )
        .withColumn("piece", substring("word", start + 1, end - start))
        .join(broadcast(words.sparkSession.createDataFrame(pieces)), "piece", "left")
        .filter(col("code").isNotNull() | (end == start + 1))
        .withColumn("edge", edge)
        .groupBy(*words.columns)
        .agg(collect_list("edge").alias("edges"))
    )
    edges = prune(col("edges")) if model.is_bpe else col("edges")
    ids = let(edges, lambda valid_edges: _viterbi(valid_edges, model))
    with session_defaults(words.sparkSession, _HASH_AGGREGATE_CONF):
        return materialize(
            lattices.select(*words.columns, ids.alias("ids")), "word-pieces"
        )


def _build_stem_table(model: PieceModel) -> pa.Table:
    """Build a lookup from each ``stem`` to the length of the ``longest`` piece starting with it."""
    max_lengths = {
        piece[:_STEM_CHARS]: len(piece) for piece in sorted(model.pieces, key=len)
    }
    return pa.table(
        {
            "stem": list(max_lengths),
            "longest": pa.array(max_lengths.values(), pa.int32()),
        }
    )


def _encode_edges(model: PieceModel) -> tuple[np.ndarray, int]:
    """Return the packed cost and ID bits for each piece and for an unknown character.

    No merge produces a single character, so under BPE single characters sort after all merges.
    """
    piece_ids, scores = map(np.array, zip(*model.pieces.values()))
    scores = np.append(scores, scores.min() - 10)
    if model.is_bpe:
        scores[:-1][[len(piece) == 1 for piece in model.pieces]] = scores[-1]
    costs = (
        np.unique(-scores, return_inverse=True)[1]
        if model.is_bpe
        else -scores // _COST_STEP
    )
    codes = costs.astype(np.int64) << _COST | np.append(piece_ids, _NO_PIECE)
    return codes[:-1], int(codes[-1])


def _edge_position(edge: Column, shift: int) -> Column:
    return shiftright(edge, shift).bitwiseAND(MAX_WORD_CHARS).cast("int")


def _viterbi(edges: Column, model: PieceModel) -> Column:
    """Return the piece IDs along the lowest-cost path through the lattice.

    The accumulator holds one path per position so far, which is optimal wherever an edge ends.
    """
    first_byte_id = model.byte_ids.start

    def encode_byte_fallback(end: Column) -> Column:
        char = encode(substring("word", end, 1), "UTF-8")
        hex_bytes = regexp_extract_all(F.hex(char), lit(".."), 0)
        return transform(
            hex_bytes, lambda byte: conv(byte, 16, 10).cast("int") + first_byte_id
        )

    def extend_paths(best_paths: Column, end: Column) -> Column:
        def build_path(edge: Column) -> Column:
            prev_path = best_paths[_edge_position(edge, _START)]
            piece_id = edge.bitwiseAND(_NO_PIECE).cast("int")
            edge_ids = when(piece_id == _NO_PIECE, encode_byte_fallback(end)).otherwise(
                array(piece_id)
            )
            cost = prev_path["cost"] + shiftright(edge, _COST)
            return struct(
                cost.alias("cost"), concat(prev_path["ids"], edge_ids).alias("ids")
            )

        incoming_edges = F.filter(edges, lambda edge: _edge_position(edge, _END) == end)
        path = array_min(transform(incoming_edges, build_path))
        return concat(best_paths, array_repeat(path, end + 1 - size(best_paths)))

    initial = array(struct(lit(0), array())).cast(
        "array<struct<cost:bigint,ids:array<int>>>"
    )
    ends = sort_array(
        array_distinct(transform(edges, lambda edge: _edge_position(edge, _END)))
    )
    return element_at(aggregate(ends, initial, extend_paths), -1)["ids"]


def _sorted_merge_candidates(edges: Column) -> Column:
    """Return the multi-character edges, ordered by merge priority and then left to right."""
    return F.slice(sort_array(edges), 1, size(edges) - F.length("word"))


def _apply_merges_single_pass(edges: Column) -> Column:
    """Prune edges like ``_apply_merges_iteratively``, in one pass, for an ``in_merge_order`` model.

    The accumulator has one byte per position in the word, which is zero at token boundaries.
    """

    def is_aligned(boundaries: Column, edge: Column) -> Column:
        start, end = (
            substring(boundaries, _edge_position(edge, shift) + 1, 1)
            for shift in (_START, _END)
        )
        return (start == _CUT) & (end == _CUT)

    def apply_merge(boundaries: Column, edge: Column) -> Column:
        start = _edge_position(edge, _START)
        interior = substring(
            lit(_NO_CUT * MAX_WORD_CHARS), 1, _edge_position(edge, _END) - start - 1
        )
        return when(
            is_aligned(boundaries, edge), overlay(boundaries, interior, start + 2)
        ).otherwise(boundaries)

    initial_boundaries = substring(
        lit(_CUT * (MAX_WORD_CHARS + 1)), 1, F.length("word") + 1
    )
    return aggregate(
        _sorted_merge_candidates(edges),
        initial_boundaries,
        apply_merge,
        lambda boundaries: F.filter(edges, lambda edge: is_aligned(boundaries, edge)),
    )


def _apply_merges_iteratively(edges: Column) -> Column:
    """Return the edges left after repeatedly merging the best adjacent pair, leftmost on ties.

    The accumulator holds the end position of the symbol starting at each character, or -1 inside a
    symbol. A sentinel after the last character signals that no merges remain.
    """

    def apply_merge(ends: Column, merge: Column) -> Column:
        def update_end(end: Column, start: Column) -> Column:
            is_left = start == merge["start"]
            is_right = end == merge["end"]
            return when(is_left, merge["end"]).when(is_right, -1).otherwise(end)

        final_ends = concat(ends, lit([-1]))
        return when(merge.isNull(), final_ends).otherwise(transform(ends, update_end))

    def apply_all_merges(merges: Column) -> Column:
        def merge_once(ends: Column, length: Column) -> Column:
            applicable = F.filter(
                merges, lambda span: get(ends, ends[span["start"]]) == span["end"]
            )
            next_ends = let(
                get(applicable, 0), lambda best_merge: apply_merge(ends, best_merge)
            )
            return when(size(ends) > length, ends).otherwise(next_ends)

        num_chars = F.length("word")
        return aggregate(
            array_repeat(num_chars, num_chars), sequence(lit(1), num_chars), merge_once
        )

    def to_span(edge: Column) -> Column:
        return struct(
            _edge_position(edge, _START).alias("start"),
            _edge_position(edge, _END).alias("end"),
        )

    return let(
        let(transform(_sorted_merge_candidates(edges), to_span), apply_all_merges),
        lambda ends: F.filter(
            edges,
            lambda edge: ends[_edge_position(edge, _START)]
            == _edge_position(edge, _END),
        ),
    )
