"""Parse HTML into a tree of block-level elements, each holding its own runs of visible text."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import IntEnum, auto
from functools import lru_cache
from html.parser import HTMLParser

# HTML tags, grouped by layout behavior.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside center details dialog div fieldset footer form header hgroup legend main"
    " menu nav search section summary table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
# Maps a start tag to (tags it implicitly closes, scope tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags, ARIA roles and class name keywords that identify boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies copyright dialog foot footer masthead menu modal nav navbar navigation newsletter"
    " notice pager pagination popup related replies reply search share sharing sidebar signup"
    " social subscribe toolbar topbar widget".split()
)
# Modifier and taxonomy classes, such as "has-sidebar", which don't indicate the element's role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_PART = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
_TRUNCATED_TAG = re.compile("<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Text in deeper elements is attached to the ancestor at this depth, as in browsers.
_MAX_DEPTH = 100


class Role(IntEnum):
    """An element's semantic role, inferred from its markup."""

    PLAIN = auto()
    LANDMARK = auto()
    HEADER = auto()
    FURNITURE = auto()


@dataclass(slots=True, order=True)
class Block:
    """A run of text, with its position in the page and its link character count."""

    position: int
    text: str
    linked: int


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. `label` is its class and id without digits, which vary across pages."""

    tag: str
    label: str = ""
    role: Role = Role.PLAIN
    children: list["Element"] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def walk(self) -> Iterator["Element"]:
        """Yield this element and its descendants, skipping boilerplate subtrees."""
        yield self
        for child in self.children:
            if child.role is not Role.FURNITURE:
                yield from child.walk()


def parse(html: str) -> Element:
    """Parse HTML into an element tree, tolerating unclosed, doubly closed and truncated tags."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\ufeff"))
    builder.close()
    _clear_wrapper_roles(builder.root, builder.characters)
    return builder.root


def _clear_wrapper_roles(element: Element, page_chars: int) -> tuple[int, bool]:
    """Reset the role of form and div wrappers that enclose the headline and most of the page.

    Return the element's non-link character count and whether it contains a headline.
    """
    num_chars = sum(len(block.text) - block.linked for block in element.blocks)
    has_headline = element.tag in ("h1", "main")
    for child in element.children:
        child_chars, child_has_headline = _clear_wrapper_roles(child, page_chars)
        num_chars = num_chars + child_chars
        has_headline = has_headline or child_has_headline
    is_wrapper = (
        has_headline and num_chars > page_chars / 2 and element.tag in ("div", "form")
    )
    if is_wrapper and element.role is not Role.LANDMARK:
        element.role = Role.PLAIN
    return num_chars, has_headline


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Element("body")
        self.characters = 0
        # Stack of (open tag, element that owns its text). The element is None for hidden content.
        self._open: list[tuple[str, Element | None]] = [("", self.root)]
        self._open_tags: Counter[str] = Counter()
        self._depth = self._position = self._linked = 0
        self._pending: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._end_block()
            return
        if tag in _BLOCK_TAGS and self._open[-1][1]:
            self._end_block()
            self._end_implied(tag)
        owner = self._open[-1][1]
        label, role, is_hidden = _classify_element(
            tag, tuple(a for a in attrs if a[0] != "href")
        )
        if is_hidden:
            owner = None
        elif owner and tag in _BLOCK_TAGS and self._depth < _MAX_DEPTH:
            owner.children.append(Element(tag, label, role))
            owner = owner.children[-1]
        self._open.append((tag, owner))
        self._open_tags[tag] += 1
        self._depth += tag in _BLOCK_TAGS

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        for index in range(len(self._open) - 1, 0, -1):
            name, owner = self._open[index]
            if name == tag:
                self._close_from(index)
                return
            if name in _BLOCK_TAGS and tag not in _BLOCK_TAGS and owner:
                # An inline element that ends inside a later block leaves that block open.
                del self._open[
                    next(i for i in range(index, 0, -1) if self._open[i][0] == tag)
                ]
                self._open_tags[tag] -= 1
                return

    def handle_data(self, data: str) -> None:
        if self._open[-1][1]:
            self._pending.append(data)
            if self._open_tags["a"]:
                self._linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Treat marked sections as comments, like browsers. The base class raises on unknown keywords.
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        if not _TRUNCATED_TAG.match(self.rawdata):
            super().close()
        self._close_from(1)
        self._end_block()

    def _end_implied(self, tag: str) -> None:
        self.handle_endtag("p")
        if tag in PROSE_TAGS and self._open[-1][0] in HEADING_TAGS:
            self._close_from(len(self._open) - 1)
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            ancestors = (
                name
                for name, _ in reversed(self._open)
                if name in tags_to_close or name in scope_tags
            )
            if (name := next(ancestors, "")) in tags_to_close:
                self.handle_endtag(name)

    def _close_from(self, index: int) -> None:
        while len(self._open) > index:
            if self._open[-1][0] in _BLOCK_TAGS:
                self._end_block()
                self._depth -= 1
            self._open_tags[self._open.pop()[0]] -= 1

    def _end_block(self) -> None:
        owner = self._open[-1][1]
        if self._pending and owner:
            if text := " ".join("".join(self._pending).split()):
                owner.blocks.append(
                    Block(self._position, text, min(self._linked, len(text)))
                )
                self._position += 1
                self.characters += len(text) - owner.blocks[-1].linked
            self._pending, self._linked = [], 0


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, attrs: tuple[tuple[str, str | None], ...]
) -> tuple[str, Role, bool]:
    """Return an element's label, its role and whether its content is hidden."""
    attr_map = {name: value or "" for name, value in attrs}
    names = _DESCRIPTIVE_CLASS.sub("", attr_map.get("class", ""))
    # Heading and section ids usually repeat the title, so they could match any keyword.
    if tag not in PROSE_TAGS and (
        tag != "section" or attr_map.get("id", "").startswith("comment")
    ):
        names += f" {attr_map.get('id', '')}"
    words = {
        word.lower()
        for word in _NAME_PART.findall(f"{names} {attr_map.get('role', '')}")
    }

    role = Role.PLAIN
    if tag == "main" or attr_map.get("role") == "main":
        role = Role.LANDMARK
    elif tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        role = Role.FURNITURE
    elif tag == "article":
        role = Role.LANDMARK
    elif tag == "header" or "header" in words:
        role = Role.HEADER
    is_hidden = (
        tag in _NON_CONTENT_TAGS
        or "hidden" in attr_map
        or bool(_HIDDEN_STYLE.search(attr_map.get("style", "")))
        or (tag not in _BLOCK_TAGS and bool(words & _ADVERT_WORDS))
    )
    return " ".join(re.sub(r"\d+", "", names).split()), role, is_hidden
