"""Rearranging documents so that a model learns to fill in a missing middle.

The forms are those of Bavarian and others: a document is cut into prefix, middle and suffix, each
part gets a sentinel in front, and the middle moves to the end. All of that happens to a piece table
over two buffers, the row's text and the sentinels, within the row and without a shuffle.
"""

from dataclasses import dataclass
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    conv,
    explode,
    flatten,
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from careloom.llm.columns import let, with_struct_fields
from careloom.llm.piece_table import (
    descriptor,
    invert_permutation,
    permute,
    render,
    split_piece,
    stream_sha256,
)
from careloom.llm.texts import text_or_empty

# What a cut never divides. Each pattern covers any text when it is matched from left to right.
WORD_UNIT_PATTERN = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"
LINE_UNIT_PATTERN = r"[^\n]*+\n|[^\n]++"
CHAR_UNIT_PATTERN = r"(?s)."

PLAIN = "plain"

# A cut document is prefix, middle and suffix, each after its sentinel. A form lists those six
# descriptors in its own order.
PIECE_ORDERS = {"psm": (0, 1, 4, 5, 2, 3), "spm": (4, 5, 0, 1, 2, 3)}

_TEXT, _SENTINELS = 0, 1
_TEXT_PIECE_INDICES = (1, 3, 5)


@dataclass(frozen=True)
class InfillSettings:
    """How documents are cut and arranged.

    Attributes:
        seed: Decides, with a document's id, where it is cut and which form it takes.
        infill_percent: The share of documents that are rearranged.
        spm_percent: The share of those in which the suffix comes first.
        unit_pattern: ``WORDS``, ``LINES``, ``CHARACTERS`` or a pattern like them.
        sentinels: What stands before the prefix, the middle and the suffix.
    """

    seed: int = 42
    infill_percent: int = 50
    spm_percent: int = 80
    unit_pattern: str = WORD_UNIT_PATTERN
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        """Sentinels that can overlap might appear where parts meet, and mislead restoring."""
        for (place, one), (other_place, other) in product(
            enumerate(self.sentinels), repeat=2
        ):
            runs_into = any(
                other.startswith(one[start:]) for start in range(1, len(one))
            )
            if runs_into or (place != other_place and one in other):
                raise ValueError(f"the sentinels {one!r} and {other!r} can overlap")


def with_infill_pieces(
    docs: DataFrame, settings: InfillSettings = InfillSettings()
) -> DataFrame:
    """Add each document's ``form`` and the ``pieces`` of its output, for ``infill_text``.

    Four numbers are drawn from the SHA-256 of the seed and ``doc_id``. Two choose the cuts among
    the text's ``n`` units, and equal cuts leave the middle empty. The others choose the form:
    ``psm``, ``spm`` or ``plain``. ``prefix_chars`` and ``middle_chars`` are null if it is plain.

    A text that is null, empty or holds a sentinel stays plain, and a null one reads as empty. A
    null id draws as an empty one, and repeated rows get equal results. Time is linear in a text of
    any length, and an empty table stays empty. Other columns pass through, null or not, but any
    named like the five results are replaced.
    """
    text = text_or_empty()
    name = concat_ws("", lit(f"{settings.seed}:"), col("doc_id").cast("string"))
    groups = (substring(sha2(name, 256), start, 8) for start in (1, 9, 17, 25))
    draws = [conv(digits, 16, 10).cast("bigint") for digits in groups]
    is_unfit = greatest(text == "", *map(text.contains, settings.sentinels))
    form = (
        when(is_unfit | (draws[2] % 100 >= settings.infill_percent), PLAIN)
        .when(draws[3] % 100 < settings.spm_percent, "spm")
        .otherwise("psm")
    )

    def described(units: Column, form: Column) -> Column:
        n = size(units).cast("bigint")
        cuts = sort_array(array(*(draw % (n + 1) for draw in draws[:2])))
        heads = transform(cuts, lambda cut: array_join(F.slice(units, 1, cut), ""))
        return let(
            when(form != PLAIN, heads),
            lambda cut: _build_infill_struct(n, form, cut, settings),
        )

    all_units = regexp_extract_all(text, lit(settings.unit_pattern), 0)
    description = let(
        all_units, lambda units: let(form, lambda chosen: described(units, chosen))
    )
    # The output of a generator is computed once, however often later steps use it.
    return with_struct_fields(docs, explode(array(description)))


def render_infill_text(settings: InfillSettings = InfillSettings()) -> Column:
    """The output that a row's ``pieces`` describe."""
    return render(col("pieces"), _build_buffers(settings))


def infill_sha256(settings: InfillSettings = InfillSettings()) -> Column:
    """The SHA-256 of ``infill_text``, which is not put together for it."""
    return stream_sha256(col("pieces"), _build_buffers(settings))


def restore_text(
    output: str, form: str, settings: InfillSettings = InfillSettings()
) -> Column:
    """The original text, from nothing but the columns of an output and its form."""
    return render(_recover_original_pieces(output, form, settings), [col(output)])


def restored_sha256(
    output: str, form: str, settings: InfillSettings = InfillSettings()
) -> Column:
    """The SHA-256 of ``restored_text``, which is not put together for it."""
    return stream_sha256(
        _recover_original_pieces(output, form, settings), [col(output)]
    )


def _build_buffers(settings: InfillSettings) -> list[Column]:
    return [text_or_empty(), lit("".join(settings.sentinels))]


def _single_piece_table(text: Column) -> Column:
    return array(descriptor(_TEXT, 0, octet_length(text)))


def _select_by_form(form: Column, plain: Column, arranged: dict[str, Column]) -> Column:
    chosen = when(form == PLAIN, plain)
    for name, pieces in arranged.items():
        chosen = chosen.when(form == name, pieces)
    return chosen


def _build_infill_struct(
    n: Column, form: Column, heads: Column, settings: InfillSettings
) -> Column:
    """The result columns. ``heads`` holds the text up to each of the two cuts."""
    whole = _single_piece_table(text_or_empty())
    with_suffix_apart = split_piece(whole, 0, octet_length(heads[1]))
    parts = split_piece(with_suffix_apart, 0, octet_length(heads[0]))
    sizes = [len(sentinel.encode()) for sentinel in settings.sentinels]
    marks = map(descriptor, [_SENTINELS] * 3, accumulate(sizes, initial=0), sizes)
    marked = flatten(
        zip_with(array(*marks), parts, lambda mark, part: array(mark, part))
    )
    arranged = {name: permute(marked, order) for name, order in PIECE_ORDERS.items()}
    return struct(
        n.alias("n"),
        form.alias("form"),
        length(heads[0]).cast("bigint").alias("prefix_chars"),
        (length(heads[1]) - length(heads[0])).cast("bigint").alias("middle_chars"),
        _select_by_form(form, whole, arranged).alias("pieces"),
    )


def _recover_original_pieces(
    output: str, form: str, settings: InfillSettings
) -> Column:
    """Cut an output at its sentinels, undo its arrangement, and keep the three parts."""
    whole = _single_piece_table(col(output))
    restored = {}
    for name, order in PIECE_ORDERS.items():
        borders = []
        for sentinel in (settings.sentinels[place // 2] for place in order[::2]):
            start = octet_length(substring_index(output, sentinel, 1))
            borders += [start, start + len(sentinel.encode())]
        pieces = whole
        for border in reversed(borders[1:]):
            pieces = split_piece(pieces, 0, border)
        restored[name] = permute(
            permute(pieces, invert_permutation(order)), _TEXT_PIECE_INDICES
        )
    return _select_by_form(col(form), whole, restored)
