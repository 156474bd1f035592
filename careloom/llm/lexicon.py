"""Map text to clause grammar symbols, and extend the lexicon from labeled examples.

The lexicon has no size limit: a word is learned if and only if it passes a statistical test.
"""

from collections.abc import Collection, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    lit,
    log,
    sqrt,
    struct,
)

from careloom.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    sorted_distinct,
)
from careloom.llm.texts import dictionary_encode, split_words, slice_texts
from careloom.llm.transducers import Symbol
from careloom.sources.scratch import materialize, temporary_table

# The English words and punctuation that map to each grammar symbol.
SEED_LEXICON = {
    Symbol.INSULT: "asshole bastard cretin dumbass idiot idiots imbecile moron morons stupid",
    Symbol.INTENSIFIER: "absolute bloody complete damn fucking total utter",
    Symbol.VIOLENCE: "beat choke destroy hurt kill murder punch shoot stab strangle",
    Symbol.INTENT: "going gonna i'll shall should we'll will",
    Symbol.TARGET: "you you're your yourself yourselves",
    Symbol.THIRD_PARTY: (
        "he he's her him she she's them they they're "
        "everybody everyone foreigners immigrants men people refugees women"
    ),
    Symbol.NEGATION: "ain't aren't can't don't isn't never nobody not wasn't won't wouldn't",
    Symbol.REPORT: "alleged called claimed quoted reported said says shouted told wrote yelled",
    Symbol.QUOTE: '" « » “ ” „',
    Symbol.PAUSE: ", : but however",
    Symbol.END: "! . ; ?",
}

# A learned pattern is either a whole word or a stem of one of these lengths followed by "*".
STEM_LENGTHS = (4, 5, 6, 7)

# A pattern needs this many toxic examples, and few enough clean ones to reach this reliability.
MIN_EXAMPLES = 3
MIN_RELIABILITY = 0.35

# A word is a target if insults follow it at no less than this multiple of the base rate.
MIN_LIFT = 5


class Tokens(NamedTuple):
    """Lowercased words and punctuation marks, as token ids, per-text offsets and a vocabulary."""

    numbers: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize an array of texts, treating each newline as a period."""
    words, word_offsets = split_words(pc.replace_substring(texts, "\n", " . "))
    word_ids, distinct_words = dictionary_encode(words)
    normalized = pc.replace_substring(pc.utf8_lower(distinct_words), "’", "'")
    padded = pc.replace_substring_regex(
        pc.utf8_trim(normalized, "'"), r"[^\pL\pM\pN']", r" \0 "
    )
    parts, part_offsets = split_words(padded)
    part_ids, vocabulary = dictionary_encode(pc.utf8_trim(parts, "'"))
    sizes = np.diff(part_offsets)[word_ids]
    token_ids = part_ids[concat_ranges(part_offsets[word_ids], sizes)]
    return Tokens(token_ids, sizes_to_offsets(sizes)[word_offsets], vocabulary)


def classify_tokens(
    vocabulary: pa.Array, insults: Mapping[str, float], targets: Collection[str] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's symbol and weight. A learned insult takes its highest pattern weight."""
    patterns = pa.array(list(insults), pa.string())
    pattern_weights = np.array([*insults.values(), 0.0])
    matches = (
        pc.index_in(forms, patterns).fill_null(-1).to_numpy()
        for forms in _generate_patterns(vocabulary)
    )
    weights = np.max([pattern_weights[indices] for indices in matches], axis=0)
    symbols = np.where(weights > 0, Symbol.INSULT, Symbol.OTHER).astype(np.int8)
    seeds = ((symbol, words.split()) for symbol, words in SEED_LEXICON.items())
    for symbol, words in [(Symbol.TARGET, list(targets)), *seeds]:
        in_lexicon = np.asarray(pc.is_in(vocabulary, pa.array(words, pa.string())))
        symbols[in_lexicon], weights[in_lexicon] = symbol, 1.0
    return symbols, weights


def learn_insults(examples: DataFrame) -> dict[str, float]:
    """Return the patterns that predict ``toxic`` in materialized ``examples``, with their reliability.

    Toxic examples are deduplicated by the pattern's neighboring tokens, so duplicates of a toxic
    text do not inflate the scores of its harmless words. A reliable pattern is kept if it is
    significant after multiple-testing correction, or is the most reliable one in some toxic example.
    """
    base_rate = examples.agg(avg(col("toxic").cast("int"))).first()[0]
    toxic = col("toxic")
    total = toxic + col("clean")
    reliability = (_wilson_lower_bound(toxic, total) - base_rate) / (1 - base_rate)
    is_candidate = (toxic >= MIN_EXAMPLES) & (reliability >= MIN_RELIABILITY)
    pattern_counts = (
        examples.mapInArrow(
            _count_patterns, "pattern string, toxic bigint, clean bigint"
        )
        .groupBy("pattern")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((col("pattern") != "") & (total >= MIN_EXAMPLES))
    )
    with temporary_table(pattern_counts, "patterns") as patterns:
        candidates = materialize(
            patterns.filter(is_candidate).drop("toxic"), "suspects"
        )
        is_significant = _is_significant(toxic, total, base_rate, patterns.count())
    contexts = examples.filter(toxic).mapInArrow(
        _extract_pattern_contexts, "doc_id bigint, pattern string, context string"
    )
    contexts = materialize(contexts.join(candidates, "pattern"), "uses")
    reliable = (
        contexts.groupBy("pattern", "clean")
        .agg(count_distinct("context").alias("toxic"))
        .filter(is_candidate)
        .select(
            "pattern",
            reliability.alias("reliability"),
            is_significant.alias("is_significant"),
        )
    )
    most_reliable = F.max(struct("reliability", "pattern"))["pattern"].alias("pattern")
    top_patterns = (
        contexts.join(reliable, "pattern")
        .groupBy("doc_id")
        .agg(most_reliable)
        .select("pattern")
        .distinct()
    )
    learned = reliable.filter("is_significant").union(
        reliable.join(top_patterns, "pattern")
    )
    return dict(sorted(learned.select("pattern", "reliability").collect()))


def learn_targets(examples: DataFrame, insults: Mapping[str, float]) -> frozenset[str]:
    """Learn words that address a person, in any language, from how often insults follow them.

    A word must precede several distinct insults, so duplicate examples alone cannot qualify it.
    """
    distinct_insults = count_distinct("insult").alias("insults")
    word_counts = (
        examples.mapInArrow(
            partial(_count_words_before_insults, insults),
            "word string, insult string, n bigint",
        )
        .groupBy("word")
        .agg(
            distinct_insults, F.sum("n").alias("seen"), F.count("insult").alias("hits")
        )
    )
    with temporary_table(word_counts, "leads") as words:
        hits, total, num_tests = words.agg(
            F.sum("hits"), F.sum("seen"), F.count("*")
        ).first()
        if not hits or MIN_LIFT * hits >= total:
            return frozenset()
        is_significant = _is_significant(
            col("hits"), col("seen"), MIN_LIFT * hits / total, num_tests
        )
        learned = words.filter((col("insults") >= MIN_EXAMPLES) & is_significant)
        return frozenset(row.word for row in learned.collect())


def _wilson_lower_bound(hits: Column, trials: Column, z: float = 1.645) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    margin = z * sqrt(hits * (trials - hits) / trials + z * z / 4)
    return (hits + z * z / 2 - margin) / (trials + z * z)


def _is_significant(
    hits: Column, trials: Column, expected_rate: float, num_tests: int
) -> Column:
    """Check whether the Chernoff bound on the upper-tail probability is below ``1 / num_tests``."""
    hit_rate, misses = hits / trials, trials - hits
    miss_term = coalesce(misses * log((1 - hit_rate) / (1 - expected_rate)), lit(0.0))
    return (hit_rate > expected_rate) & (
        hits * log(hit_rate / expected_rate) + miss_term > log(lit(num_tests))
    )


def _generate_patterns(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield one array per pattern type, with each token's pattern or an empty string if none."""
    is_word = pc.utf8_is_alnum(pc.utf8_slice_codeunits(vocabulary, 0, 1))
    yield pc.if_else(is_word, vocabulary, "")
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(vocabulary, length, np.iinfo(np.int32).max, "*")
        yield pc.if_else(
            pc.greater_equal(pc.utf8_length(vocabulary), length), stems, ""
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    for batch in batches:
        for chunk in slice_texts(batch["text"], 8 << 20):
            yield batch[chunk], tokenize(batch["text"][chunk])


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk counts of the toxic and clean examples that contain each pattern."""
    for batch, (tokens, offsets, vocabulary) in _tokenize_batches(batches):
        row_indices = offsets_to_row_indices(offsets)
        for forms in _generate_patterns(vocabulary):
            pattern_ids, patterns = dictionary_encode(forms)
            pairs = sorted_distinct(row_indices << 32 | pattern_ids[tokens])
            is_toxic = np.asarray(batch["toxic"])[pairs >> 32]
            matched_ids = pairs & 0xFFFFFFFF
            count = partial(np.bincount, minlength=len(patterns))
            counts = {
                "toxic": count(matched_ids[is_toxic]),
                "clean": count(matched_ids[~is_toxic]),
            }
            yield pa.record_batch({"pattern": patterns, **counts})


def _extract_pattern_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each pattern in each example, with the tokens around its first occurrence."""
    for batch, (tokens, offsets, vocabulary) in _tokenize_batches(batches):
        row_indices = offsets_to_row_indices(offsets)
        for forms in _generate_patterns(vocabulary):
            pattern_ids, _ = dictionary_encode(forms)
            positions = np.unique(
                row_indices << 32 | pattern_ids[tokens], return_index=True
            )[1]
            prev_tokens = vocabulary.take(
                tokens[np.maximum(positions - 1, offsets[row_indices[positions]])]
            )
            next_tokens = vocabulary.take(
                tokens[
                    np.minimum(positions + 1, offsets[row_indices[positions] + 1] - 1)
                ]
            )
            context = pc.binary_join_element_wise(prev_tokens, next_tokens, " ")
            columns = {
                "doc_id": batch["doc_id"].take(row_indices[positions]),
                "pattern": forms.take(tokens[positions]),
            }
            yield pa.record_batch({**columns, "context": context})


def _count_words_before_insults(
    insults: Mapping[str, float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a count for each ``OTHER`` word, plus a row per insult following one in a toxic example."""
    for batch, (tokens, offsets, vocabulary) in _tokenize_batches(batches):
        symbols = classify_tokens(vocabulary, insults)[0]
        row_indices = offsets_to_row_indices(offsets)
        is_other = symbols == Symbol.OTHER
        counts = [
            vocabulary,
            pa.nulls(len(vocabulary), pa.string()),
            np.bincount(tokens),
        ]
        yield pa.record_batch(counts, ["word", "insult", "n"]).filter(is_other)
        starts = np.flatnonzero(
            is_other[tokens[:-1]] & (symbols[tokens[1:]] == Symbol.INSULT)
        )
        starts = starts[
            (row_indices[starts] == row_indices[starts + 1])
            & np.asarray(batch["toxic"])[row_indices[starts]]
        ]
        bigrams = [
            vocabulary.take(tokens[starts]),
            vocabulary.take(tokens[starts + 1]),
            np.zeros_like(starts),
        ]
        yield pa.record_batch(bigrams, ["word", "insult", "n"])
