"""Read and write token ids as shards, each compressed into a Re-Pair grammar.

The files are Parquet with one row per shard, so Spark can read them from any store and skip
unneeded shards. ``part`` identifies a range partition and ``offset`` is the shard's token offset
within it. ``doc_ids`` and ``doc_tokens`` list the shard's documents. The four grammar arrays are
stored as byte-shuffled 32-bit integers (all low bytes first), compressed with Zstandard.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, greatest, least, lit, xxhash64

from careloom.llm.arrays import (
    sizes_to_offsets,
    compress_array,
    to_binary_array,
    to_list_array,
    decompress_array,
)
from careloom.llm.byte_bpe import BroadcastEncoder
from careloom.llm.re_pair import PairGrammar, compress
from careloom.llm.texts import MAX_SLICE_BYTES, text_or_empty, slice_texts

SHARD_SCHEMA = """
    part bigint, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>,
    terminals bigint, left binary, right binary, lengths binary, sequence binary"""

_GRAMMAR_ARRAYS = ("left", "right", "lengths", "sequence")

# Rows are large, so the Parquet writer must check its buffer sizes after every row.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = MAX_SLICE_BYTES,
) -> None:
    """Encode each ``text`` in full, append ``end_id``, and write the token ids in ``doc_id`` order.

    A shard holds whole documents totalling about ``shard_bytes`` of text; a longer document gets
    its own shard. ``path`` must not exist. Null or empty text encodes to just ``end_id``. Null ids
    sort first, ties on id are broken by a hash of the text, and duplicate rows are kept. Other
    columns are ignored, and empty input produces files with no shards.
    """
    encoder = BroadcastEncoder(docs.sparkSession, tokenizer_path)
    sort_keys = ["doc_id", xxhash64("text")]
    shards = (
        docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(partial(_encode_shards, encoder, end_id, shard_bytes), SHARD_SCHEMA)
    )
    shards.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path, compression="none")


def read_token_documents(
    spark: SparkSession, path: str, packed: bool = False
) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or with ``packed`` a binary of little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_grammars(batches):
            ids = grammar.expand(0, shard["n_tokens"])
            offsets = sizes_to_offsets(shard["doc_tokens"])
            id_bytes = ids.astype("<u4").view(np.uint8)
            documents = {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": (
                    to_binary_array(id_bytes, 4 * offsets)
                    if packed
                    else to_list_array(ids, offsets)
                ),
            }
            yield pa.record_batch(documents)

    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    return _read_shards(spark, path).mapInArrow(decode, schema)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Decode only the token range ``[start, stop)``, returning ``start`` and ``ids`` per shard."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_grammars(batches):
            offset = max(start - shard["start"], 0)
            ids = grammar.expand(offset, min(stop - shard["start"], shard["n_tokens"]))
            record = {
                "start": [shard["start"] + offset],
                "ids": to_list_array(ids, [0, len(ids)]),
            }
            yield pa.record_batch(record)

    end = least(col("start") + col("n_tokens"), lit(stop))
    overlaps = greatest("start", lit(start)) < end
    shards = _read_shards(spark, path, range(start, stop)).filter(overlaps)
    return shards.mapInArrow(decode, "start bigint, ids array<int>")


def _encode_shards(
    encoder: BroadcastEncoder,
    end_id: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in batches:
        for chunk in slice_texts(batch["text"], shard_bytes):
            ids, offsets = encoder.encode(batch["text"][chunk])
            ids = np.insert(ids, offsets[1:], end_id)
            list_offsets = [0, len(offsets) - 1]
            grammar = compress(ids)
            shard = {
                "part": [TaskContext.get().partitionId()],
                "offset": [tokens_written],
                "n_tokens": [len(ids)],
                "doc_ids": to_list_array(batch["doc_id"][chunk], list_offsets),
                "doc_tokens": to_list_array(np.diff(offsets) + 1, list_offsets),
                "terminals": [grammar.terminals],
            }
            arrays = {
                name: [compress_array(getattr(grammar, name))]
                for name in _GRAMMAR_ARRAYS
            }
            yield pa.record_batch(shard | arrays)
            tokens_written += len(ids)


def _read_shards(
    spark: SparkSession, path: str, token_range: range | None = None
) -> DataFrame:
    """Read shards from the partitions overlapping ``token_range`` and add their global ``start``.

    Only one number per partition (that is, per file) is collected and broadcast.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    part_sizes = shards.groupBy("part").sum("n_tokens").toArrow().sort_by("part")
    part_ids = part_sizes[0].to_numpy()
    starts = sizes_to_offsets(part_sizes[1].to_numpy())
    if token_range is not None:
        overlaps = (starts[:-1] < token_range.stop) & (token_range.start < starts[1:])
        shards = shards.filter(col("part").isin(part_ids[overlaps].tolist()))
    part_starts = spark.createDataFrame(
        pa.table({"part": part_ids, "start": starts[:-1]})
    )
    joined = shards.join(broadcast(part_starts), "part")
    return joined.withColumn("start", col("start") + col("offset"))


def _deserialize_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, PairGrammar]]:
    for batch in batches:
        for row in range(len(batch)):
            (shard,) = batch[row : row + 1].to_pylist()
            arrays = (decompress_array(shard[name], "<i4") for name in _GRAMMAR_ARRAYS)
            yield shard, PairGrammar(shard["terminals"], *arrays)
