"""Candidate generation for line deduplication: build postings and link them into groups."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from careloom.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    compress_array,
    concat_ranges,
    run_start_mask,
    sorted_distinct,
    decompress_array,
)
from careloom.llm.set_filters import (
    POSTING_DTYPE,
    Jaccard,
    get_size_band,
    link_candidates,
)
from careloom.llm.texts import dictionary_encode, split_words, slice_texts

# Each row holds one of: a block of postings for one band and bucket, an exact duplicate line
# (identified by document key), or a line in a candidate group (identified by document id).
_POSTINGS_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(
        ["band", "bucket", "slice", "count", "id", "line_no", "circle"], pa.int64()
    )
    | dict.fromkeys(["postings", "bitmaps"], pa.binary())
    | {"key": pa.struct({"id": pa.int64(), "digest": pa.int64()})}
)
POSTINGS_SCHEMA = from_arrow_schema(_POSTINGS_ARROW_SCHEMA)

# Shape of the word count table (segments, counters per segment), independent of corpus size.
_SEGMENTS, _CELLS = 256, 8192

_SLICE_BYTES = 8 << 20
_POSTINGS_PER_ROW = 1024


def count_words(docs: DataFrame) -> np.ndarray:
    """Return approximate word counts as a fixed-size array of counters indexed by word hash.

    Hash collisions overestimate word frequencies. This affects performance but never loses a match,
    since the filters only require that all lines use the same word order.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_SEGMENTS, _CELLS), np.int64)
        for batch in batches:
            for chunk in slice_texts(batch["text"], _SLICE_BYTES):
                word_ids, words = dictionary_encode(
                    split_words(batch["text"][chunk])[0]
                )
                np.add.at(
                    counts.ravel(), _hashes(words) % counts.size, np.bincount(word_ids)
                )
        if counts.any():
            yield pa.record_batch(
                {"segment": np.arange(_SEGMENTS), "cells": list(counts)}
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = batch["cells"].flatten().to_numpy().reshape(-1, _CELLS)
            for segment, counts in zip(batch["segment"].to_pylist(), rows):
                totals[segment] = totals.get(segment, 0) + counts
        if totals:
            yield pa.record_batch(
                {"segment": list(totals), "cells": list(totals.values())}
            )

    schema = "segment bigint, cells array<bigint>"
    partial_counts = docs.select("text").mapInArrow(count_partition, schema)
    totals = (
        partial_counts.repartition("segment")
        .mapInArrow(merge_counts, schema)
        .toArrow()
        .sort_by("segment")
    )
    return (
        pc.list_flatten(totals["cells"]).to_numpy()
        if len(totals)
        else np.zeros(1, np.int64)
    )


@dataclass(frozen=True)
class PostingsBuilder:
    """Builds line postings bucketed by word. ``commonness`` has one log-frequency byte per counter."""

    jaccard: Jaccard
    commonness: Broadcast
    buckets: int

    def post(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map distinct documents to ``POSTINGS_SCHEMA``, indexing identical lines once per chunk."""
        for batch in batches:
            for chunk in slice_texts(batch["text"], _SLICE_BYTES):
                docs = _sort_documents(batch[chunk])
                lines = pc.split_pattern(docs["text"], "\n")
                row_indices = offsets_to_row_indices(lines.offsets.to_numpy())
                line_nos = (
                    np.arange(len(row_indices)) - lines.offsets.to_numpy()[row_indices]
                )
                line_ids, distinct_lines = dictionary_encode(lines.flatten())
                is_first = run_start_mask(np.maximum.accumulate(line_ids))
                hashes, sizes = self._ordered_sets(distinct_lines)

                duplicates = np.flatnonzero(~is_first & (sizes[line_ids] > 0))
                yield _build_postings_batch(
                    key=docs["key"].take(row_indices[duplicates]),
                    line_no=line_nos[duplicates],
                )
                headers = np.zeros(len(distinct_lines), POSTING_DTYPE)
                headers["id"] = docs["id"].to_numpy()[row_indices[is_first]]
                headers["line_no"], headers["size"] = line_nos[is_first], sizes
                for band in range(get_size_band(sizes).max() + 2):
                    yield from self._post_band(headers, hashes, sizes, band)

    def _ordered_sets(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's distinct word hashes, rarest first, and its distinct word count."""
        words, offsets = split_words(lines)
        word_ids, words = dictionary_encode(words)
        hashes = _hashes(words)
        log_frequencies = self.commonness.value
        frequency_order = np.lexsort(
            (hashes, log_frequencies[hashes % len(log_frequencies)])
        )
        pairs = sorted_distinct(
            offsets_to_row_indices(offsets) << 32
            | np.argsort(frequency_order)[word_ids]
        )
        sizes = np.bincount(pairs >> 32, minlength=len(lines))
        return hashes[frequency_order][pairs & 0xFFFFFFFF], sizes

    def _post_band(
        self, headers: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, band: int
    ) -> Iterator[pa.RecordBatch]:
        prefix_lengths = self.jaccard.prefix_lengths(sizes, band)
        lines = np.flatnonzero(prefix_lengths)
        if not len(lines):
            return
        starts = sizes_to_offsets(sizes)[lines]
        sizes = sizes[lines]
        prefix_lengths = prefix_lengths[lines]
        bitmaps = np.zeros((len(lines), self.jaccard.bitmap_words(band)), np.int64)
        bits = (hashes[concat_ranges(starts, sizes)] >> 24) % (64 * bitmaps.shape[1])
        bitmap_indices = offsets_to_row_indices(
            sizes_to_offsets(sizes)
        ) * bitmaps.shape[1] + (bits >> 6)
        np.bitwise_xor.at(bitmaps.ravel(), bitmap_indices, 1 << (bits & 63))

        prefix_indices = concat_ranges(starts, prefix_lengths)
        buckets = hashes[prefix_indices] % self.buckets
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order]
        prefix_indices = prefix_indices[order]
        row_indices = offsets_to_row_indices(sizes_to_offsets(prefix_lengths))[order]
        postings = headers[lines[row_indices]]
        postings["word"], postings["place"] = (
            hashes[prefix_indices] >> 31,
            prefix_indices - starts[row_indices],
        )
        bounds = np.append(np.flatnonzero(run_start_mask(buckets)), len(buckets))
        bucket_slices = list(map(slice, bounds, bounds[1:]))
        yield _build_postings_batch(
            band=np.full(len(bucket_slices), band),
            bucket=buckets[bounds[:-1]],
            count=np.diff(bounds),
            postings=[
                compress_array(postings[bucket_slice]) for bucket_slice in bucket_slices
            ],
            bitmaps=[
                bitmaps[row_indices[bucket_slice]].tobytes()
                for bucket_slice in bucket_slices
            ],
        )


def find_circles(
    jaccard: Jaccard, passes_on: bool, batch: pa.RecordBatch, groups: list[slice]
) -> Iterator[pa.RecordBatch]:
    """Link each group's postings into candidate groups, each with an id derived from one member.

    In a bucket split into several ``slices``, a dense cluster uses its word hash as the id instead.
    This merges it with that word's dense clusters in other slices, so only the remaining postings
    need cross-slice comparison. Those postings are emitted when ``passes_on`` is set.
    """
    for group in groups:
        columns = batch[group].to_pydict()
        postings = np.concatenate(
            [decompress_array(blob, POSTING_DTYPE) for blob in columns["postings"]]
        )
        bitmaps = np.frombuffer(b"".join(columns["bitmaps"]), "<u8").reshape(
            len(postings), -1
        )
        labels, in_dense_cluster = link_candidates(
            postings, bitmaps, columns["band"][0], jaccard
        )
        id_by_label = np.full(len(labels), np.iinfo(np.int64).max)
        np.minimum.at(
            id_by_label, labels, postings["id"] * 1_000_003 + postings["line_no"]
        )
        group_ids = id_by_label[labels]
        if is_split := columns["slices"][0] != 1:
            group_ids[in_dense_cluster] = postings["word"][in_dense_cluster]
        if is_split and passes_on:
            slice_keys = {
                name: columns[name][:1] for name in ("band", "bucket", "slice")
            }
            for indices in batched(
                np.flatnonzero(~in_dense_cluster), _POSTINGS_PER_ROW
            ):
                compressed = compress_array(postings[list(indices)])
                bitmap_bytes = bitmaps[list(indices)].tobytes()
                yield _build_postings_batch(
                    **slice_keys,
                    count=[len(indices)],
                    postings=[compressed],
                    bitmaps=[bitmap_bytes],
                )

        is_linked = np.bincount(labels)[labels] > 1
        lines = {name: postings[name][is_linked] for name in ("id", "line_no")}
        members = pa.table(lines | {"circle": group_ids[is_linked]})
        members = members.group_by(members.column_names).aggregate([])
        yield _build_postings_batch(
            **{name: members[name].combine_chunks() for name in members.column_names}
        )


def _hashes(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(words))
    return (hashes >> np.uint64(1)).astype(np.int64)


def _sort_documents(docs: pa.RecordBatch) -> pa.RecordBatch:
    ids, digests = (field.to_numpy() for field in docs["key"].flatten())
    return docs.take(np.lexsort((digests, ids)))


def _build_postings_batch(**columns: object) -> pa.RecordBatch:
    """Build a ``POSTINGS_SCHEMA`` batch, filling missing columns with nulls."""
    nulls = pa.nulls(len(next(iter(columns.values()))))
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in _POSTINGS_ARROW_SCHEMA.names}
    ).cast(_POSTINGS_ARROW_SCHEMA)
