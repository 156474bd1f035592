"""Check whether all of a BPE vocabulary's merges can be applied in one pass over a word's lattice.

BPE always merges the highest-scoring adjacent pair, leftmost first. Until a merge crosses its
boundaries, a substring goes through the same merges as it would in isolation. So if no piece scores
higher than the merges that build it in isolation, the merges in any word are ordered by descending
score, then by ascending end offset. A piece is then built if and only if both of its ends are still
token boundaries when it is considered.
"""

from collections.abc import Iterator, Mapping


def single_pass_pieces(scores: Mapping[str, float]) -> list[str] | None:
    """Return the pieces reachable by merges, or None if any outscores a merge leading up to it."""
    reachable_pieces = []
    for piece in scores:
        merge_scores = [
            scores[piece[start:end]] for start, end in _iter_merge_spans(piece, scores)
        ]
        if len(merge_scores) == len(piece) - 1:
            if merge_scores != sorted(merge_scores, reverse=True):
                return None
            reachable_pieces.append(piece)
    return reachable_pieces


def _iter_merge_spans(
    text: str, scores: Mapping[str, float]
) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each merge that BPE applies to a short text."""
    bounds = list(range(len(text) + 1))
    while candidates := [
        span for span in zip(bounds, bounds[2:]) if text[slice(*span)] in scores
    ]:
        start, end = max(candidates, key=lambda span: scores[text[slice(*span)]])
        del bounds[bounds.index(start) + 1]
        yield start, end
