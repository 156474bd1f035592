"""Represent a page for template inference, and extract its article using the inferred template."""

import math
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

from careloom.llm.markup import HEADINGS, Block, Element, read_page

PAGE_TYPE = """struct<
    tokens:array<struct<role:bigint, parent:bigint, slot:bigint, is_text:boolean,
                        alike:int, occurrences:int, fill:bigint>>,
    regions:array<struct<token:int, parent:int, slot:int, article:int, leader:int, tag:string,
                         is_named:boolean, is_furniture:boolean, first:int, end:int>>,
    lines:array<struct<token:int, region:int, prose:int>>,
    texts:array<string>>"""

# Weight of fixed template text when scoring a slot as the main content.
FIXED_WEIGHT = 0.1

# Score multiplier for a slot inside <article> or <main>, applied again if it is under the title.
HINT_WEIGHT = 10

# Minimum text ratio for a slot to be merged with the main one, or an article to be a non-duplicate.
COMPARABLE = 0.25


class Region(NamedTuple):
    """An element spanning the lines from ``first`` to ``end`` (exclusive).

    Other regions are referenced by index: ``slot`` is the nearest container, ``article`` is the
    enclosing article, if any, and ``leader`` is the first of its similar siblings.
    """

    token: int
    parent: int
    slot: int
    article: int | None
    leader: int
    tag: str
    is_named: bool
    is_furniture: bool
    first: int
    end: int


class Line(NamedTuple):
    """A text block. ``prose`` is its length excluding link text."""

    token: int
    region: int
    prose: int


class TemplateToken(NamedTuple):
    """A page token that belongs to the host's template; see ``infer_templates``."""

    token: int
    data: float | None
    fixed: float | None
    stands_alone: bool | None


def parse_page(html: str) -> tuple[list[tuple], list[Region], list[Line], list[str]]:
    """Parse a page into ``PAGE_TYPE``. Tokens are its distinct tags and texts, in document order.

    A token's ``parent`` is the role of its enclosing element and ``slot`` is the role of the
    nearest container. ``alike`` counts an element and its similar siblings, and ``fill`` is the
    length of non-link text across all of the token's occurrences.
    """
    elements, blocks = read_page(html)
    _propagate_boilerplate(elements, blocks)
    tokens = _build_tokens(elements, blocks)
    token_index = {token[0]: i for i, token in enumerate(tokens)}
    element_index = {id(element): i for i, element in enumerate(elements)}
    regions = [
        Region(
            token_index.get(e.role, -1),
            element_index.get(id(e.parent), 0),
            element_index[id(e.container)],
            element_index.get(id(e.article)),
            element_index[id(e.alike[0])] if e.alike else 0,
            *(e.tag, e.is_named, e.is_furniture, e.first, e.end),
        )
        for e in elements
    ]
    lines = [
        Line(token_index[b.role], element_index[id(b.element)], b.prose) for b in blocks
    ]
    return tokens, regions, lines, [block.text for block in blocks]


def _build_tokens(elements: list[Element], blocks: list[Block]) -> list[tuple]:
    raw_tokens = [
        (e.first, False, e.role, e.parent, e, len(e.alike)) for e in elements[1:]
    ]
    raw_tokens += [
        (i, True, b.role, b.element, b.element, 1) for i, b in enumerate(blocks)
    ]
    raw_tokens.sort(key=lambda token: token[:2])
    occurrences = Counter(token[2] for token in raw_tokens)
    prose_chars = Counter()
    for block in blocks:
        prose_chars[block.role] += block.prose
        prose_chars[block.element.container.role] += block.prose
    tokens = {
        role: (parent.role, element.container.role, is_text, sibling_count)
        for _, is_text, role, parent, element, sibling_count in raw_tokens
    }
    return [
        (role, *token, occurrences[role], prose_chars[role])
        for role, token in tokens.items()
    ]


def _propagate_boilerplate(elements: list[Element], blocks: list[Block]) -> None:
    """Flag nested articles (reader comments) as boilerplate and propagate the flag to descendants.

    An element containing a title or the ``<main>`` element, plus most of the non-link text, is
    treated as a wrapper regardless of its name, such as a form around the whole page.
    """
    prose_sums = list(accumulate((block.prose for block in blocks), initial=0))
    title_counts = list(
        accumulate((block.element.tag == "h1" for block in blocks), initial=0)
    )
    main = next((e for e in elements if e.tag == "main"), None)
    for element in elements[1:]:
        first = element.first
        end = element.end
        outer = element.parent.article
        has_hint = title_counts[end] > title_counts[first] or (
            main and first <= main.first and main.end <= end
        )
        is_wrapper = element.tag in ("body", "html") or (
            has_hint and 2 * (prose_sums[end] - prose_sums[first]) > prose_sums[-1]
        )
        is_comment = (
            element.tag == "article" and outer is not None and outer.tag == "article"
        )
        is_boilerplate = (element.is_furniture or is_comment) and not is_wrapper
        element.is_furniture = is_boilerplate or element.parent.is_furniture


class MatchedPage:
    """A page matched against its host's template. A token matches only if its parent does too."""

    def __init__(
        self, regions: list[Region], lines: list[Line], tokens: list[TemplateToken]
    ):
        self.regions, self.lines = regions, lines
        template = {token.token: token for token in tokens}
        self.matches: list[TemplateToken | None] = [None]
        for region in regions[1:]:
            parent_matches = region.parent == 0 or self.matches[region.parent]
            self.matches.append(template.get(region.token) if parent_matches else None)
        self.is_fixed = [
            bool(self.matches[x.region]) and x.token in template for x in lines
        ]
        self.own = [0] * len(regions)
        for line in lines:
            if not regions[line.region].is_furniture:
                self.own[regions[line.region].slot] += line.prose
        title_indices = (
            i if self._is_title(line) else -1 for i, line in enumerate(lines)
        )
        self.last_title = list(accumulate(title_indices, max, initial=-1))

    def article(self) -> list[int]:
        """Return the indices of the lines that make up the main content."""
        slots = (
            i for i, r in enumerate(self.regions) if r.slot == i and not r.is_furniture
        )
        main_slot = max(slots, key=self._weight)
        first, end = self._span_of(main_slot)
        title = self.last_title[end]
        parent = self.regions[self.regions[main_slot].parent]
        is_duplicate = self._is_copy(first, end)
        if title < 0 or title >= first or (self.is_fixed[title] and not is_duplicate):
            line_indices = range(first, end)
        elif title >= parent.first and parent.tag not in ("", "html", "body"):
            line_indices = range(title, end)
        else:
            line_indices = [title, *range(first, end)]
        is_notice = (
            [False] * len(self.regions) if is_duplicate else self._fixed_regions()
        )
        return [
            i
            for i, line in zip(line_indices, map(self.lines.__getitem__, line_indices))
            if self._is_title(line)
            or not (self.regions[line.region].is_furniture or is_notice[line.region])
        ]

    def _is_title(self, line: Line) -> bool:
        """Return whether a line is a title. An article's ``<h1>`` counts even inside its header."""
        region = self.regions[line.region]
        return (
            region.tag == "h1"
            and not self.regions[region.article or line.region].is_furniture
        )

    def _expected(self, slot: int) -> float:
        """Estimate a slot's non-link text length from the template, or this page if unmatched."""
        match = self.matches[slot]
        return match.data + FIXED_WEIGHT * match.fixed if match else self.own[slot]

    def _weight(self, slot: int) -> float:
        article = self.regions[slot].article
        region = self.regions[article or slot]
        num_hints = bool(article) + (self.last_title[region.end] >= region.first)
        return (
            self._expected(slot) * math.log(self.own[slot] + 2) * HINT_WEIGHT**num_hints
        )

    def _span_of(self, slot: int) -> tuple[int, int]:
        """Return the line range of the slot's enclosing ``<article>`` or ``<main>``.

        If there is none, span the slot and its similar siblings, ignoring layout-only ones.
        """
        region = self.regions[slot]
        group = [
            i for i, other in enumerate(self.regions) if other.leader == region.leader
        ]
        leader = self.matches[region.leader]
        if region.article:
            group = [region.article]
        elif (
            leader
            and leader.stands_alone
            and not region.is_named
            and region.tag != "section"
        ):
            group = [
                i
                for i in group
                if self._expected(i) >= COMPARABLE * self._expected(slot)
            ]
        return self.regions[group[0]].first, self.regions[group[-1]].end

    def _is_copy(self, first: int, end: int) -> bool:
        """Return whether a line range varies so little that the pages are near-duplicates.

        In that case the repeated text is page content rather than template text.
        """
        slots = {self.regions[line.region].slot for line in self.lines[first:end]}
        data_chars = sum(
            self.matches[i].data if self.matches[i] else self.own[i] for i in slots
        )
        fixed_chars = sum(
            self.lines[i].prose for i in range(first, end) if self.is_fixed[i]
        )
        return data_chars < COMPARABLE * fixed_chars

    def _fixed_regions(self) -> list[bool]:
        """Flag the regions within a ``<div>`` that contains only template text.

        The ``<div>`` must have no similar siblings and contain more than just headings.
        """
        is_body = (self.regions[line.region].tag not in HEADINGS for line in self.lines)
        body_counts, fixed_counts = (
            list(accumulate(flags, initial=0)) for flags in (is_body, self.is_fixed)
        )
        fixed_mask = [False]
        sibling_counts = Counter(region.leader for region in self.regions)
        for region in self.regions[1:]:
            first, end = region.first, region.end
            is_unique_div = region.tag == "div" and sibling_counts[region.leader] == 1
            is_fixed = (
                fixed_counts[end] - fixed_counts[first] == end - first
                and body_counts[end] > body_counts[first]
            )
            fixed_mask.append(fixed_mask[region.parent] or (is_unique_div and is_fixed))
        return fixed_mask
