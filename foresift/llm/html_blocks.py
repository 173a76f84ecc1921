"""Parse an HTML page into visible text blocks, each with its position in the DOM tree."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by layout and closing behaviour.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADINGS | frozenset("blockquote dd dl dt li ol p pre ul".split())
CONTAINER_TAGS = frozenset(
    """address article aside body caption center details dialog div fieldset figcaption figure
    footer form header hgroup hr legend main menu nav section summary table tbody td tfoot th thead
    tr""".split()
)
BLOCK_TAGS = TEXT_TAGS | CONTAINER_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
TABLE_TAGS = frozenset("caption tbody td tfoot th thead tr".split())
PAGE_TAGS = frozenset("head html".split())
STYLE_TAGS = frozenset("b big em font i s small strike strong sub sup tt u".split())
NON_RENDERED_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg template
    textarea title video""".split()
)
# Start tag -> (open tags it implicitly closes, containers that prevent this if nested in between).
IMPLIED_END_TAG_RULES = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# Tags and class, id or role keywords that identify page sections.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising promo sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS.union(
    """alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookies copyright dialog disqus foot footer gdpr login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup recommended related replies reply
    respond responses search share sharing side sidebar signup social sponsor subscribe toolbar
    topbar widget""".split()
)
HEADER_WORDS = frozenset("header head".split())
ARTICLE_WORDS = frozenset("article entry post story".split())
MAIN_WORDS = frozenset("main content".split())
BODY_WORDS = frozenset("body content text".split())
# A heading that ends in one of these words, such as "Related posts", labels a page section.
PAGE_SECTION_WORDS = BOILERPLATE_WORDS.union(
    ARTICLE_WORDS,
    MAIN_WORDS,
    "area articles box form links list media news posts reading section stories this you".split(),
)
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
DESCRIPTIVE_CLASS = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SUBHEADING = re.compile(r"<h[2-6]\b[^<>]*>([^<]+)", re.IGNORECASE)
OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node that contains the blocks from index ``first`` up to, but excluding, ``end``.

    ``marks`` holds the labels that the element and its ancestors apply to its text. Among the
    elements enclosing that text, ``container`` is the nearest that groups paragraphs, ``article``
    is the nearest article, and ``named`` is the nearest whose class, id or role indicates
    boilerplate such as a menu or advert.
    """

    tag: str
    depth: int
    marks: frozenset[str]
    first: int
    end: int = 0
    container: "Element | None" = None
    article: "Element | None" = None
    named: "Element | None" = None
    outer: "Element | None" = None

    def holds(self, block_index: int) -> bool:
        """Return whether this element contains the block at ``block_index``."""
        return self.first <= block_index < self.end

    def containers(self) -> Iterator["Element"]:
        """Yield the containers enclosing this element's text, from the innermost to the root."""
        element = self
        while element:
            yield element.container
            element = element.container.outer


@dataclass(slots=True)
class Block:
    """Text between two block boundaries. ``steps`` is the tree distance from the previous block."""

    text: str
    link_share: float
    element: Element
    steps: int


def _tokenize_name(name: str) -> tuple[str, ...]:
    return tuple(map(str.lower, NAME_WORD.findall(name)))


def _subjects(html: str) -> set[tuple[str, ...]]:
    """Return the tokens of each subheading that describes a topic rather than a page section."""
    headings = map(_tokenize_name, SUBHEADING.findall(html))
    return {
        words for words in headings if words and words[-1] not in PAGE_SECTION_WORDS
    }


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _extract_hint_words(
    tag: str, attributes: dict[str, str | None], in_sentence: bool
) -> set[str]:
    """Return the class, id, role and itemprop tokens that could identify a page section."""
    raw_names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    names = [
        set(_tokenize_name(name))
        for name in DESCRIPTIVE_CLASS.sub("", raw_names).split()
    ]
    words = set().union(*names)
    if in_sentence:
        return words & ADVERT_WORDS
    if tag in TABLE_TAGS:
        return words - HEADER_WORDS - {"foot"}
    # A name like "article-body" takes precedence; the others only describe attached features.
    body_names = [name for name in names if name & ARTICLE_WORDS and name & BODY_WORDS]
    return body_names[0] | (words & ADVERT_WORDS) if body_names else words


def _classify_element(
    tag: str,
    attributes: dict[str, str | None],
    inherited: frozenset[str],
    in_sentence: bool,
) -> tuple[frozenset[str], set[str]]:
    """Return the inherited marks that still apply inside an element, and the marks it adds.

    "furniture" marks boilerplate declared by the tag, while "named" marks boilerplate that is only
    suggested by a class, id or role.
    """
    words, added = set(), set()
    if attributes and tag != "body" and "code" not in inherited:
        words = _extract_hint_words(tag, attributes, in_sentence)
        if _is_hidden(attributes) or attributes.get("aria-hidden") == "true":
            added.add("unseen")

    if tag == "main" or attributes.get("role") == "main":
        inherited = inherited - {"furniture", "named", "form", "header"}
        added = added | {"main"}
    elif tag in BOILERPLATE_TAGS or (
        tag == "header" and not inherited & {"article", "main"}
    ):
        added.add("furniture")
    elif words & BOILERPLATE_WORDS:
        added.add("named")
    elif tag == "header" or words & HEADER_WORDS:
        added.add("header" if inherited & {"article", "main"} else "named")
    elif tag == "form":
        added.add("form")
    elif tag == "article" or words & ARTICLE_WORDS:
        # Some frameworks wrap the whole page in one form.
        inherited = inherited - {"form"}
        added = added | {"article"}
    elif words & MAIN_WORDS:
        inherited = inherited - {"form"}
        added = added | {"main"}

    if tag in NON_RENDERED_TAGS:
        added.add("unseen")
    elif tag == "a" and "href" in attributes:
        added.add("link")
    elif tag in ("pre", "code"):
        added.add("code")
    elif tag in HEADINGS:
        added.add("headline" if tag == "h1" else "heading")
    elif tag == "p":
        added.add("paragraph")
    return inherited, added


class _BlockParser(HTMLParser):
    def __init__(self, topic_headings: set[tuple[str, ...]]) -> None:
        super().__init__()
        self._subjects = topic_headings
        self.blocks: list[Block] = []
        root = Element("", 0, frozenset(), 0)
        root.container, self._open = root, [root]
        self._places = defaultdict(lambda: [0])
        self._parts: list[tuple[str, Element]] = []
        self._last_depth = self._lowest_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and "unseen" not in self._open[-1].marks - self._around(
            "p"
        ):
            self._end_block()
            self._close_from(self._places["p"][-1])
        if tag in IMPLIED_END_TAG_RULES:
            sibling, container = (
                self._innermost(tags) for tags in IMPLIED_END_TAG_RULES[tag]
            )
            self._close_from(sibling if sibling > container else 0)
        if tag == "br":
            self.handle_data(" ")
        attributes = dict(attrs)
        is_style_only = tag in STYLE_TAGS and not _is_hidden(attributes)
        if tag in VOID_TAGS or tag in PAGE_TAGS or is_style_only:
            return
        # An id that matches a heading, like "side-effects", is a link anchor, not a section hint.
        is_anchor = tag == "section" or tag in HEADINGS
        if is_anchor and _tokenize_name(attributes.get("id") or "") in self._subjects:
            del attributes["id"]
        parent = self._open[-1]
        follows_text = bool(self._parts) and not self._parts[-1][0].isspace()
        in_sentence = tag not in BLOCK_TAGS and (
            follows_text or "paragraph" in parent.marks
        )
        inherited, added = _classify_element(tag, attributes, parent.marks, in_sentence)
        if "named" in added:
            self._end_block()
        depth = parent.depth + (tag in BLOCK_TAGS)
        element = Element(tag, depth, inherited | added, len(self.blocks), outer=parent)
        element.container = element if tag in CONTAINER_TAGS else parent.container
        element.article = element if tag == "article" else parent.article
        element.named = element if "named" in added else parent.named
        self._places[tag].append(len(self._open))
        self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("p", "br"):
            self.handle_data(" ")
        self._close_from(self._innermost(HEADINGS if tag in HEADINGS else [tag]))

    def handle_data(self, data: str) -> None:
        if "unseen" not in self._open[-1].marks:
            self._parts.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, since the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def finish(self) -> list[Block]:
        self._end_block()
        for element in self._open:
            element.end = len(self.blocks)
        return self.blocks

    def _end_block(self) -> None:
        parts, self._parts = self._parts, []
        if text := " ".join("".join(data for data, _ in parts).split()):
            sizes = [(len(data.strip()), element) for data, element in parts]
            link_chars = sum(size for size, element in sizes if "link" in element.marks)
            _, dominant = max(sizes, key=lambda part: part[0])
            distance = (
                self._last_depth
                + dominant.depth
                - 2 * min(self._lowest_depth, dominant.depth)
            )
            link_density = link_chars / sum(size for size, _ in sizes)
            self.blocks.append(Block(text, link_density, dominant, distance))
            self._last_depth = self._lowest_depth = dominant.depth

    def _innermost(self, tags: Iterable[str]) -> int:
        return max((self._places[tag][-1] for tag in tags), default=0)

    def _around(self, tag: str) -> frozenset[str]:
        return self._open[self._places[tag][-1]].marks

    def _close_from(self, stack_index: int) -> None:
        """Close the open element at ``stack_index`` and its descendants. Index 0 is a no-op."""
        while 0 < stack_index < len(self._open):
            element, parent = self._open.pop(), self._open[-1]
            self._places[element.tag].pop()
            is_boundary = element.tag in BLOCK_TAGS or element.named is element
            if is_boundary and "unseen" not in element.marks:
                self._end_block()
            element.end, self._lowest_depth = len(self.blocks), min(
                self._lowest_depth, parent.depth
            )


def parse_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, with character references decoded and whitespace collapsed.

    Unclosed elements are closed where a browser would close them. Unmatched end tags are ignored.
    """
    parser = _BlockParser(_subjects(html))
    html = OVERLONG_CHAR_REFERENCE.sub(
        "\N{REPLACEMENT CHARACTER}", html.lstrip("\N{BYTE ORDER MARK}")
    )
    # The newline flushes any buffered text. Calling close() would emit a truncated tag as text.
    parser.feed(html + "\n")
    return parser.finish()
