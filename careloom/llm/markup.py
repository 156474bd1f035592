"""Parse a page's HTML, even if malformed, into text blocks inside nested elements.

A token's *role* is a hash of its path from the root, so identical tags or texts at different paths
are distinct tokens. Similar sibling containers are also distinguished by their sibling index.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Containers (which hold a slot's blocks), block-level elements, and void elements (no end tag).
CONTAINERS = frozenset(
    "article aside body center dialog div footer form head header html main menu nav section "
    "td".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = CONTAINERS | HEADINGS.union(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr li ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
ENDED_BY = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate (page furniture) is identified by its tag, or by a class, id or role made up only of
# boilerplate words and optional neutral words. So "comment-list" matches but "share-price" does not.
FURNITURE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
NEUTRAL_WORDS = frozenset(
    "area articles bar block bottom box button buttons container form icons inline item left links "
    "list main page posts primary reader right section signup site slot top unit user wrap "
    "wrapper".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAMES = re.compile(r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""")
_WORD = re.compile("[a-z]+")
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_SERIAL_NUMBER = re.compile(r"[-_][0-9]{3,}")
_HIDDEN = re.compile(r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden\b|display\s*:\s*none""")


@dataclass(slots=True)
class Element:
    """A block-level element spanning the page's blocks from ``first`` to ``end`` (exclusive).

    ``alike`` lists this element and its siblings with the same tag, class, id and role attributes.
    """

    tag: str
    role: int
    parent: "Element | None"
    first: int
    end: int = 0
    is_furniture: bool = False
    is_named: bool = False
    container: "Element | None" = None
    article: "Element | None" = None
    alike: list["Element"] = field(default_factory=list)


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags. ``prose`` is its length excluding link text."""

    text: str
    role: int
    element: Element
    prose: int


def read_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements and text blocks in document order. The first element is the root."""
    parser = _BlockParser()
    parts = _MARKUP.split(html)
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.add_text(text)
        if slash:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes.lower())
    parser.add_text(parts[-1])
    parser.close("")
    return parser.elements, parser.blocks


def _hash_tag_path(parent: int, name: str) -> int:
    return xxh3_64_intdigest(name.encode(), parent) >> 1


def _has_boilerplate_name(names: str) -> bool:
    word_sets = (set(_WORD.findall(name)) - NEUTRAL_WORDS for name in names.split())
    return any(words and words <= FURNITURE_WORDS for words in word_sets)


def _decode_entities(text: str) -> str:
    """Decode HTML entities.

    Decimal references are truncated to eight digits, which already exceeds any valid code point.
    """
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class _BlockParser:
    """Parser that tracks open tags on a stack and drops inline boilerplate as it reads a block."""

    def __init__(self) -> None:
        self.current = Element("", role=0, parent=None, first=0)
        self.current.container = self.current
        self.elements, self.blocks = [self.current], []
        self.stack: list[tuple[str, Element | None, bool]] = [("", self.current, False)]
        self.open_tags = Counter([""])
        self.siblings: dict[tuple[int, str], list[Element]] = {}
        self.pending: list[str] = []
        self.link_chars, self.line_is_empty = 0, True

    def add_text(self, text: str) -> None:
        if not self.stack[-1][2]:
            self.pending.append(_decode_entities(text))
            self.line_is_empty &= text.isspace()
            self.link_chars += (
                len(self.pending[-1].strip()) if self.open_tags["a"] else 0
            )

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._end_block()
            while self.current.tag in ("head", "p", *ENDED_BY.get(tag, ())):
                self.close(self.current.tag)
        if tag == "br":
            self._break_line()
        if tag in VOID or (
            attributes.endswith("/") and tag not in BLOCKS and tag != "a"
        ):
            return
        names = " ".join(_NAMES.findall(attributes))
        is_boilerplate = tag in FURNITURE_TAGS or _has_boilerplate_name(names)
        skip_text = self.stack[-1][2] or bool(attributes and _HIDDEN.search(attributes))
        if tag in BLOCKS:
            self.stack.append((tag, self._open(tag, names, is_boilerplate), skip_text))
        else:
            self.stack.append((tag, None, skip_text or is_boilerplate))
        self.open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        if self.open_tags[tag]:
            self.close(tag)
        elif tag == "p":
            self._end_block()

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, element, _ = self.stack.pop()
            self.open_tags[closed_tag] -= 1
            if element:
                self._end_block()
                element.end, self.current = len(self.blocks), element.parent

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and an empty line as the end of the block."""
        if self.line_is_empty:
            self._end_block()
        self.pending.append(" ")
        self.line_is_empty = True

    def _open(self, tag: str, names: str, is_boilerplate: bool) -> Element:
        parent = self.current
        signature = (
            tag if tag in ("body", "html") else f"{tag} {_SERIAL_NUMBER.sub('', names)}"
        )
        siblings = self.siblings.setdefault((id(parent), signature), [])
        role = _hash_tag_path(
            parent.role, f"<{signature} {len(siblings) if tag in CONTAINERS else 0}>"
        )
        element = Element(
            tag, role, parent, len(self.blocks), 0, is_boilerplate, alike=siblings
        )
        element.is_named = bool(names)
        siblings.append(element)
        element.container = element if tag in CONTAINERS else parent.container
        element.article = element if tag in ("article", "main") else parent.article
        self.elements.append(element)
        self.current = element
        return element

    def _end_block(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                role = _hash_tag_path(self.current.role, text)
                prose_chars = max(len(text) - self.link_chars, 0)
                self.blocks.append(Block(text, role, self.current, prose_chars))
            self.pending, self.link_chars = [], 0
