"""Remove lines that are near-duplicates of an earlier line, using an exact set-similarity join.

Each line is indexed by its rarest words, and the filters in ``set_filters`` link postings that may
belong to similar lines. Linked lines form *candidate groups* (the ``circle`` column) instead of
candidate pairs, so the row count is linear in the size of a near-duplicate cluster. Only candidate
lines are fetched, and their Jaccard similarity is verified on the actual words.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from careloom.llm.columns import RANKING_KEY_TYPE, let, ranking_key, unique_column_name
from careloom.llm.line_postings import (
    POSTINGS_SCHEMA,
    PostingsBuilder,
    count_words,
    find_circles,
)
from careloom.llm.repeats import partition_salted_join
from careloom.llm.set_filters import Jaccard
from careloom.llm.texts import text_or_empty
from careloom.llm.tiles import TILE_KEYS, Tiling, map_groups, with_roles
from careloom.operators.reshape import stack
from careloom.sources.scratch import materialize, temporary_table

_LINE_KEYS = ["key", "line_no"]


def remove_duplicate_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    postings_per_bucket: int = 200_000,
    lines_per_group: int = 256,
) -> DataFrame:
    """Remove lines that match an earlier line from ``text``, and add a ``removed_lines`` column.

    Lines are split on ``\\n`` and numbered from 0. Two lines match if the Jaccard similarity of their
    word sets is at least ``similarity``. Lines are ordered by ``doc_id``, then line number, and a
    removed line still counts as an earlier match. ``postings_per_bucket`` and ``lines_per_group``
    control the work per task; larger groups are split without affecting the result.

    Lines with no words are always kept, so null or empty text is unchanged. Line length is
    unlimited. Null ids sort last, and different texts with the same id are ordered by hash. Rows
    with the same id and text count as one document and all get the same result. Empty input
    produces empty output. Other columns pass through unchanged, including nulls, but an existing
    ``removed_lines`` column is overwritten.
    """
    jaccard = Jaccard.at_least(similarity)
    unique_docs = _deduplicate_documents(docs)
    with temporary_table(
        _build_postings(unique_docs, jaccard, postings_per_bucket), "postings"
    ) as postings:
        exact_duplicates = materialize(
            postings.filter("key is not null").select(_LINE_KEYS), "copies"
        )
        candidate_groups = _build_candidate_groups(
            postings, jaccard, 2 * postings_per_bucket
        )
    with temporary_table(
        _fetch_lines(unique_docs, candidate_groups), "circle-lines"
    ) as candidates:
        duplicates = _find_duplicate_lines(candidates, jaccard, lines_per_group).union(
            exact_duplicates
        )
        removed_by_doc = materialize(
            duplicates.groupBy("key")
            .agg(sort_array(collect_set("line_no")))
            .toDF("key", "lines"),
            "removed-lines",
        )

    join_key = unique_column_name(docs, "key")
    removed_lines = col("removed_lines")
    keyed_docs = docs.drop("removed_lines").withColumn(
        join_key, ranking_key("doc_id", "text")
    )
    return (
        partition_salted_join(
            keyed_docs, removed_by_doc.toDF(join_key, "removed_lines"), join_key, "left"
        )
        .withColumn(
            "text",
            when(removed_lines.isNull(), col("text")).otherwise(
                _remove_lines(removed_lines)
            ),
        )
        .withColumn("removed_lines", coalesce(removed_lines, array()))
        .drop(join_key)
    )


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per document, with its ``key``, ``text`` and the ``id`` used in its postings.

    The ``id`` is the original document id, which compresses well, or a hash of the key if several
    rows share that id. Only rows with a shared id are shuffled for deduplication.
    """
    key = ranking_key("doc_id", "text")
    keyed_docs = docs.select(
        key["id"].alias("id"), key.alias("key"), text_or_empty().alias("text")
    )
    duplicate_ids = materialize(
        keyed_docs.groupBy("id").count().filter("count > 1"), "shared-ids"
    )
    rekeyed_docs = (
        keyed_docs.join(duplicate_ids, "id", "left_semi")
        .distinct()
        .withColumn("id", xxhash64("key"))
    )
    return stack(
        [
            keyed_docs.join(duplicate_ids, "id", "left_anti"),
            materialize(rekeyed_docs, "namesakes"),
        ]
    )


def _build_postings(
    docs: DataFrame, jaccard: Jaccard, postings_per_bucket: int
) -> DataFrame:
    counts = count_words(docs)
    log_frequencies = (4 * np.log2(counts + 1)).astype(np.uint8)
    prefix_fraction = 1.03 - jaccard.shared / jaccard.whole
    num_buckets = math.ceil((counts.sum() + 1) * prefix_fraction / postings_per_bucket)
    builder = PostingsBuilder(
        jaccard, docs.sparkSession.sparkContext.broadcast(log_frequencies), num_buckets
    )
    return docs.mapInArrow(builder.post, POSTINGS_SCHEMA)


def _build_candidate_groups(
    postings: DataFrame, jaccard: Jaccard, limit: int
) -> DataFrame:
    """Materialize the candidate lines of each ``id``, with their groups, in the ``wanted`` column.

    Large buckets are first linked within each slice. Postings outside dense clusters are then
    compared against the other slices.
    """
    tiling = Tiling(["band", "bucket"], ["postings"], limit, weight="count")

    def link_postings(
        df: DataFrame, *extra_keys: str, passes_on: bool = False
    ) -> DataFrame:
        find_groups = partial(find_circles, jaccard, passes_on)
        return map_groups(df, [*tiling.keys, *extra_keys], find_groups, POSTINGS_SCHEMA)

    sliced = tiling.in_slices(postings.filter("count > 0"))
    with temporary_table(
        link_postings(sliced, "slice", passes_on=True), "linked-postings"
    ) as within_slice:
        cross_slice = link_postings(
            tiling.visits(sliced, within_slice.filter("count > 0")), *TILE_KEYS
        )
        members = within_slice.union(cross_slice).filter("circle is not null")
        candidate_lines = collect_set(struct("line_no", "circle")).alias("wanted")
        return materialize(members.groupBy("id").agg(candidate_lines), "circles")


def _fetch_lines(docs: DataFrame, candidate_groups: DataFrame) -> DataFrame:
    def attach_line_text(lines: Column) -> Column:
        return transform(
            "wanted", lambda ref: ref.withField("line", get(lines, ref["line_no"]))
        )

    return (
        docs.join(candidate_groups, "id")
        .select("key", inline(let(split("text", "\n"), attach_line_text)))
        .filter("line is not null")
    )


def _find_duplicate_lines(
    candidates: DataFrame, jaccard: Jaccard, limit: int
) -> DataFrame:
    """Return the lines that match an earlier line in their candidate group.

    Large groups are split into slices, and nearly all near-duplicates match within their slice.
    Unmatched lines are re-sliced and compared with each other as long as each round resolves most
    of them. Only the remaining lines are compared against every slice.
    """
    tiling = Tiling(["circle"], _LINE_KEYS, limit)

    def verify(lines: DataFrame, *extra_keys: str) -> DataFrame:
        find_matches = partial(_find_matches, jaccard)
        schema = f"key {RANKING_KEY_TYPE}, line_no bigint"
        return map_groups(
            lines, ["circle", *extra_keys], find_matches, schema, order=_LINE_KEYS
        )

    sliced = current_slices = tiling.in_slices(candidates)
    matched_dfs = []
    unmatched = sliced.filter("slices > 1")
    max_unmatched = math.inf
    while True:
        matched_dfs.append(
            materialize(verify(with_roles(current_slices), "slice"), "matched-lines")
        )
        unmatched = materialize(
            unmatched.join(matched_dfs[-1], _LINE_KEYS, "left_anti"), "open-lines"
        )
        prev_max_unmatched = max_unmatched
        max_unmatched = _max_group_size(unmatched)
        if max_unmatched**2 <= limit or 2 * max_unmatched > prev_max_unmatched:
            return stack(
                [*matched_dfs, verify(tiling.visits(sliced, unmatched), *TILE_KEYS)]
            )
        current_slices = tiling.in_slices(unmatched)


def _max_group_size(lines: DataFrame) -> int:
    return lines.groupBy("circle").count().agg(F.max("count")).first()[0] or 0


def _find_matches(
    jaccard: Jaccard, batch: pa.RecordBatch, groups: list[slice]
) -> Iterator[pa.RecordBatch]:
    lines = batch["line"].cast(pa.large_binary()).to_pylist()
    is_probe_side = batch["is_guest"].to_pylist()
    is_build_side = batch["is_host"].to_pylist()
    matched_rows = []
    for group in groups:
        seen: set[frozenset] = set()
        for row in range(group.start, group.stop):
            words = frozenset(lines[row].split())
            if not words:
                continue
            if is_probe_side[row] and (
                words in seen or any(jaccard.holds(words, s) for s in seen)
            ):
                matched_rows.append(row)
            if is_build_side[row]:
                seen.add(words)
    yield batch.select(_LINE_KEYS).take(pa.array(matched_rows, pa.int64()))


def _remove_lines(line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(
            sequence(lit(0), size(lines) - 1), line_nos.cast("array<int>")
        )
        return array_join(transform(remaining, lambda line_no: lines[line_no]), "\n")

    return let(split("text", "\n"), join_remaining_lines)
