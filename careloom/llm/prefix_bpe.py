"""Token counts for every prefix of a string, for a BPE tokenizer with end-of-word suffixes.

The BPE encoding of a prefix is the encoding of a shorter prefix plus one last token. A table of the
last token and token count at each byte therefore represents every prefix's encoding, and can be
filled by dynamic programming: each new byte merges with the symbols to its left while a merge
applies. Every prefix ends a word, so each entry is computed both with and without the suffix.

Normalisation sorts the combining marks after a character by combining class, so a new mark may be
inserted into text that was already processed. It always goes at the end of its own class, so the
table resumes from the last state for each class, and long runs of marks still take linear time.
"""

import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby

from tokenizers import Tokenizer

# Pre-tokenizer pattern that splits normalised text into words. Whitespace is dropped.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_SPLIT_PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(code): byte
    for code, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 256)
}

# Marks with the lowest and highest combining class.
_FIRST_MARK, _LAST_MARK = "\u0334", "\u0345"

_NO_TOKEN = -1
_LETTER, _MARK, _ALONE = "letter", "mark", "alone"

# Scan state at a text position: table index, token count so far, current word type, the partial
# word if it may still become a contraction, and the token count before that word.
type _Place = tuple[int, int, str, str, int]

# The tail of the table: each entry's last token, and its count relative to a base count.
type _Ending = tuple[tuple[int, ...], tuple[int, ...]]


@dataclass
class _CombiningMarkRun:
    """The marks of one combining class that follow a base character.

    ``progress`` is a cache keyed by the table's tail after the leading marks. Each value holds the
    total marks processed, the number of tokens added by the later marks, and the resulting tail.
    """

    marks: list[str] = field(default_factory=list)
    progress: dict[_Ending, tuple[int, int, _Ending]] = field(default_factory=dict)


def get_special_tokens(definition: str) -> list[str]:
    """Return the strings always encoded as one token. Raise ValueError for unsupported tokenizers."""
    config = json.loads(definition)
    model = config["model"]
    added_tokens = config["added_tokens"]
    normalizers = (config["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    steps = [step["type"] for step in (*normalizers, *pre_tokenizers, model)]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("lstrip", "rstrip", "single_word", "normalized")
    if (
        steps != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel", "BPE"]
        or pre_tokenizers[0]["pattern"] != {"Regex": WORD_SPLIT_PATTERN}
        or any(map(model.get, model_options))
        or any(token[option] for token in added_tokens for option in token_options)
    ):
        raise ValueError(
            "prefix counts need a lower-casing BPE over the bytes of words"
        )
    return [token["content"] for token in added_tokens]


class PrefixCounter:
    """Counts the tokens in each prefix, matching ``tokenizers`` without surrounding special tokens.

    The library is only used to normalise and classify characters.
    """

    def __init__(self, definition: str) -> None:
        special_tokens = sorted(get_special_tokens(definition), key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        self._normalize = lru_cache(1 << 12)(tokenizer.normalizer.normalize_str)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._byte_tokens = {
            char: (vocab[char + suffix], vocab[char]) for char in _CHAR_TO_BYTE
        }
        self._sizes = {
            token: 1 for pair in self._byte_tokens.values() for token in pair
        }
        self._merges, self._origins = {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            token, left, right = vocab[left + right], vocab[left], vocab[right]
            if token in self._sizes or not {left, right} <= self._sizes.keys():
                raise ValueError(
                    "every merge must make a new token out of earlier ones"
                )
            self._sizes[token] = self._sizes[left] + self._sizes[right]
            self._merges[left, right], self._origins[token] = (rank, token), (
                rank,
                right,
            )
        self._taken_in = lru_cache(1 << 18)(self._taken_in)
        self._describe = lru_cache(1 << 16)(self._describe)
        self._is_mark = lru_cache(1 << 16)(self._is_mark)

        # A token may also contain a partial mark at either end, and a mark is two to four bytes.
        # Up to three marks can be composed into the preceding character.
        max_token_marks = (
            max(_longest_combining_run(token) for token in vocab if not token.isascii())
            + 2
        )
        self._reach_bytes = 4 * max_token_marks
        self._first_marks = 2 * max_token_marks + 3

    def counts(self, text: str) -> list[int]:
        """Return the token count of ``text[:i]`` for each ``i`` from 0 to ``len(text)``."""
        counts, start = [0], 0
        for match in self._specials.finditer(text):
            counts += self._plain_counts(text[start : match.end() - 1], counts[-1])
            counts.append(counts[match.start()] + 1)
            start = match.end()
        return counts + self._plain_counts(text[start:], counts[-1])

    def _plain_counts(self, text: str, base_count: int) -> list[int]:
        """Return prefix counts for text with no special tokens, offset by ``base_count``.

        A combining mark may change the preceding characters, so its cluster is reprocessed. The
        cluster holds only the leading marks of each class; the rest are in ``runs``.
        """
        self._last, self._counts, counts = [], [], []
        state = checkpoint = (0, base_count, _ALONE, "", 0)
        if text.isascii():
            return self._read(state, text.lower())[1]
        cluster = ""
        normalized = ""
        runs = defaultdict(_CombiningMarkRun)
        for char in text:
            normalized_char = self._normalize(char)
            if self._is_mark(normalized_char[0]):
                for mark in normalized_char:
                    (marks := runs[unicodedata.combining(mark)].marks).append(mark)
                    if len(marks) <= self._first_marks:
                        cluster += mark
                normalized = self._normalize(cluster)
            elif (
                char.isascii()
                or normalized_char == " "
                or self._normalize(cluster + char) == normalized + normalized_char
            ):
                checkpoint = state
                cluster = char
                normalized = normalized_char
                runs.clear()
            else:
                cluster += char
                normalized = self._normalize(cluster)
            state = self._read_cluster(checkpoint, normalized, runs)
            counts.append(state[1])
        return counts

    def _read_cluster(
        self, state: _Place, normalized: str, runs: dict[int, _CombiningMarkRun]
    ) -> _Place:
        """Process a normalised cluster, adding each class's remaining marks after its leading ones."""
        start = 0
        if runs:
            ends = {
                unicodedata.combining(char): end
                for end, char in enumerate(normalized, 1)
            }
            for mark_class in sorted(runs):
                if len(runs[mark_class].marks) > self._first_marks:
                    state, _ = self._read(state, normalized[start : ends[mark_class]])
                    state = self._read_run(state, runs[mark_class])
                    start = ends[mark_class]
        return self._read(state, normalized[start:])[0]

    def _read_run(self, state: _Place, run: _CombiningMarkRun) -> _Place:
        """Process a run's remaining marks, skipping those already cached for the same table tail.

        None of their tokens extends back past that tail, so nothing else can affect the result.
        """

        def get_tail() -> _Ending:
            last_tokens = self._last[-self._reach_bytes :]
            counts = self._counts[-self._reach_bytes :]
            return tuple(last_tokens), tuple(count - base_count for count in counts)

        _, base_count, *word_state = state
        cache_key = get_tail()
        num_read, added_count, (last_tokens, counts) = run.progress.get(
            cache_key, (self._first_marks, 0, ((), ()))
        )
        self._last += last_tokens
        self._counts += (count + base_count for count in counts)
        state, _ = self._read(
            (len(self._last), base_count + added_count, *word_state),
            run.marks[num_read:],
        )
        run.progress[cache_key] = len(run.marks), state[1] - base_count, get_tail()
        return state

    def _read(self, state: _Place, chars: Iterable[str]) -> tuple[_Place, list[int]]:
        """Rewind to ``state`` and process ``chars``; return the new state and running token counts."""
        num_entries, total, word_type, contraction_prefix, base_count = state
        last_tokens = self._last
        counts = self._counts
        totals = []
        sizes, merge_left = self._sizes, self._taken_in
        del last_tokens[num_entries:], counts[num_entries:]
        for char in chars:
            char_type, symbols = self._describe(char)
            starts_word = char_type is not word_type or char_type is _ALONE
            if contraction_prefix and contraction_prefix + char in CONTRACTIONS:
                symbols = [
                    self._byte_tokens[letter] for letter in contraction_prefix + char
                ]
                char_type = _ALONE
                starts_word = True
                total = base_count
            if starts_word:
                last_tokens.append(_NO_TOKEN)
                counts.append(total)
            if starts_word and char == "'":
                contraction_prefix, base_count = char, total
            elif contraction_prefix:
                contraction_prefix = (
                    contraction_prefix + char
                    if contraction_prefix == "'" and char_type is _LETTER
                    else ""
                )
            for final_token, inner_token in symbols:
                final_size = inner_size = 1
                while (
                    final_token := merge_left(last_tokens[-final_size], final_token)
                ) != _NO_TOKEN:
                    final_size = sizes[final_token]
                while (
                    merged := merge_left(last_tokens[-inner_size], inner_token)
                ) != _NO_TOKEN:
                    inner_token, inner_size = merged, sizes[merged]
                total = counts[-final_size] + 1
                counts.append(counts[-inner_size] + 1)
                last_tokens.append(inner_token)
            word_type = char_type
            totals.append(total)
        return (
            len(last_tokens),
            total,
            word_type,
            contraction_prefix,
            base_count,
        ), totals

    def _taken_in(self, left_token: int, token: int) -> int:
        """Return what ``token`` merges into after a prefix ending in ``left_token``, or ``_NO_TOKEN``.

        As ``left_token`` was built, each node on the right spine of its merge tree was adjacent to
        ``token`` for a range of merge ranks. The earliest merge within such a range is chosen.
        """
        result, rank_limit = _NO_TOKEN, len(self._merges)
        while left_token != _NO_TOKEN:
            rank, merged = self._merges.get(
                (left_token, token), (rank_limit, _NO_TOKEN)
            )
            result = merged if rank < rank_limit else result
            rank_limit, left_token = self._origins.get(left_token, (0, _NO_TOKEN))
        return result

    def _describe(self, char: str) -> tuple[str, list[tuple[int, int]]]:
        """Return a character's word type and each byte's word-final and word-internal token."""
        symbols = [
            self._byte_tokens[byte] for word, _ in self._split(char) for byte in word
        ]
        for word_type, probe in (_LETTER, "a"), (_MARK, "!"):
            if symbols and len(self._split(probe + char)) == 1:
                return word_type, symbols
        return _ALONE, symbols

    def _is_mark(self, char: str) -> bool:
        """Check whether ``tokenizers`` reorders a character. It may know fewer marks than Python."""
        pairs = char + _FIRST_MARK, _LAST_MARK + char
        return any(self._normalize(pair) != pair for pair in pairs)


def _longest_combining_run(token: str) -> int:
    """Return the length of the longest run of complete combining marks in a vocabulary token."""
    text = bytes(map(_CHAR_TO_BYTE.__getitem__, token)).decode(errors="ignore")
    runs = groupby(text, lambda char: unicodedata.combining(char) > 0)
    return max(
        (len(list(run)) for is_combining, run in runs if is_combining), default=0
    )
