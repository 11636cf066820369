"""Lenient HTML parsing into a tree of block elements and their text, plus tree alignment."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby, pairwise, takewhile
from operator import eq

# (label, child shapes). Consecutive identical siblings are collapsed, so a list's shape is independent of its length.
Shape = tuple[str, tuple]

# Elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
# Void elements, and inline elements whose content is excluded from the page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Tags and class, id or role keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = frozenset("ad ads advert advertisement promo sponsor sponsored".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies footer header
    masthead menu modal nav navbar navigation newsletter notice pagination popup related replies share sharing sidebar
    social subscribe""".split()
)
_BOILERPLATE_ROLES = frozenset("alert alertdialog dialog search".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Classes with these prefixes, such as `has-sidebar`, describe what an element has rather than what it is.
_QUALIFIERS = frozenset("category has no tag with without".split())

# As in browsers, deeper elements are flattened into their ancestor at this depth. Their text is preserved.
_MAX_DEPTH = 128

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. `role` defaults to the tag unless the ARIA role is `article` or `main`."""

    tag: str
    label: str
    parent: "Element | None"
    role: str = ""
    is_furniture: bool = False
    in_article: bool = False
    children: list["Element"] = field(default_factory=list)
    shape: Shape = ()
    place: int = 0

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(eq=False, slots=True)
class Block:
    element: Element
    text: str
    is_link: bool


def parse(html: str) -> tuple[Shape, list[Block]]:
    """Parse a page into its shape and ordered text blocks. An element's `place` is its preorder index in the shape."""
    builder, offset = _DomBuilder(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > offset:
            builder.add_text(html[offset : markup.start()])
        offset, (_, closing_slash, tag, raw_attrs) = markup.end(), markup.groups()
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), raw_attrs)
    builder.add_text(html[offset:])
    builder.end_block()
    _compute_shape(builder.root)
    _assign_preorder_positions(builder.root, 0)
    return builder.root.shape, builder.blocks


def align_slot_paths(shape: Shape, exemplar: Shape) -> list[str]:
    """Return the aligned exemplar path for each node of `shape`, in preorder, using simple tree matching (Yang, 1991).

    An unmatched node's path is its parent's path followed by its own label.
    """
    cache: dict[tuple[Shape, Shape], tuple[int, dict[int, int]]] = {}

    def match_trees(left: Shape, right: Shape) -> tuple[int, dict[int, int]]:
        """Return the size and child index pairs of the maximum matching that preserves order and ancestry."""
        if left[0] != right[0]:
            return 0, {}
        if (left, right) not in cache:
            cache[left, right] = align_children(left[1], right[1])
        return cache[left, right]

    def align_children(
        children: tuple, exemplar_children: tuple
    ) -> tuple[int, dict[int, int]]:
        """Match the common prefix directly, which is optimal, then align the rest with dynamic programming."""
        prefix_len = sum(
            1 for _ in takewhile(bool, map(eq, children, exemplar_children))
        )
        row = [(sum(map(_node_count, children[:prefix_len])), None)] * (
            len(exemplar_children) - prefix_len + 1
        )
        for i in range(prefix_len, len(children)):
            prev_row, row = row, [row[0]]
            for j, (diagonal, upper) in enumerate(pairwise(prev_row), prefix_len):
                best_skip = upper if upper[0] > row[-1][0] else row[-1]
                match_score = (
                    diagonal[0] + match_trees(children[i], exemplar_children[j])[0]
                )
                row.append(
                    (match_score, (i, j, diagonal[1]))
                    if match_score > best_skip[0]
                    else best_skip
                )
        (size, backpointer), pairs = row[-1], dict(enumerate(range(prefix_len)))
        while backpointer:
            pairs[backpointer[0]], backpointer = backpointer[1:]
        return size + 1, pairs

    def iter_paths(node: Shape, matched: Shape | None, path: str) -> Iterator[str]:
        yield path
        pairs = match_trees(node, matched)[1] if matched and node[1] else {}
        for i, child in enumerate(node[1]):
            yield from iter_paths(
                child,
                matched[1][pairs[i]] if i in pairs else None,
                f"{path}/{pairs.get(i, child[0])}",
            )

    return list(iter_paths(shape, exemplar, ""))


def _node_count(shape: Shape) -> int:
    return 1 + sum(map(_node_count, shape[1]))


def _compute_shape(element: Element) -> Shape:
    element.shape = element.label, tuple(
        shape for shape, _ in groupby(map(_compute_shape, element.children))
    )
    return element.shape


def _assign_preorder_positions(element: Element, position: int) -> int:
    """Number a subtree in preorder and return the next position. Adjacent siblings of equal shape share positions."""
    element.place, next_pos, prev = position, position + 1, None
    for child in element.children:
        next_pos = _assign_preorder_positions(
            child, prev.place if prev and prev.shape == child.shape else next_pos
        )
        prev = child
    return next_pos


def _extract_attribute_words(attrs: dict[str, str]) -> set[str]:
    """Split class, id and role names in any case style into lowercase words, skipping names with a qualifier prefix."""
    names = (
        name
        for key in ("class", "id", "role")
        if key in attrs
        for name in attrs[key].split()
    )
    tokenized_names = (
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    )
    return {
        word
        for words in tokenized_names
        for word in words
        if words[0] not in _QUALIFIERS
    }


class _DomBuilder:
    """Builds the block tree. Open inline elements are tracked only if they are links or their text is suppressed."""

    def __init__(self):
        self.root = self.element = Element("", "", None)
        self.blocks: list[Block] = []
        self.open_blocks: list[str] = []
        self.texts: list[str] = []
        self.silent: list[str] = []
        self.in_link = self.has_plain_text = False

    def add_text(self, text: str) -> None:
        if not self.silent:
            self.texts.append(
                unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self.has_plain_text = (
                self.has_plain_text
                or not self.in_link
                and any(map(str.isalnum, self.texts[-1]))
            )

    def end_block(self) -> None:
        if self.texts:
            if text := " ".join("".join(self.texts).split()):
                self.blocks.append(
                    Block(
                        self.element,
                        text,
                        not self.has_plain_text and any(map(str.isalnum, text)),
                    )
                )
            self.texts, self.has_plain_text = [], False

    def open(self, tag: str, raw_attrs: str) -> None:
        is_empty = (
            tag in _VOID_TAGS
            or raw_attrs.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag != "a"
        )
        if self.silent:
            self.silent += [tag] * (tag == self.silent[0] and not is_empty)
            return
        attrs = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self.element.tag == "p" or self.element.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
            if not is_empty and len(self.open_blocks) < _MAX_DEPTH:
                self._enter(tag, attrs, is_hidden)
        elif tag == "br":
            self.texts.append(" ")
        elif is_empty or tag in ("html", "body"):
            return
        elif (
            tag in _NON_TEXT_TAGS
            or is_hidden
            or attrs
            and _ADVERT_WORDS & _extract_attribute_words(attrs)
        ):
            self.silent.append(tag)
        elif tag == "a":
            self.in_link = "href" in attrs

    def close(self, tag: str) -> None:
        if self.silent and tag == self.silent[0]:
            self.silent.pop()
        elif tag in self.open_blocks and not (self.silent and tag == "div"):
            self.end_block()
            self.silent = []
            while self._leave() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self.end_block()
        elif tag == "a":
            self.in_link = False

    def _enter(self, tag: str, attrs: dict[str, str], is_hidden: bool) -> None:
        names = (
            " ".join(
                attrs[name] for name in ("class", "id", "role") if name in attrs
            ).lower()
            if attrs
            else ""
        )
        words = _extract_attribute_words(attrs) if names else set()
        parent = self.element
        role = (
            attrs["role"]
            if attrs.get("role") in ("article", "main") and tag != "article"
            else tag
        )
        hints = (
            _BOILERPLATE_TAGS & {tag}
            | _BOILERPLATE_WORDS & words
            | _BOILERPLATE_ROLES & {attrs.get("role")}
        )
        # Keep an article's header because it contains the headline. Treat nested articles as reader comments.
        if "header" in hints and (_ARTICLE_WORDS & words or parent.in_article):
            hints -= {"header"}
        is_boilerplate = (
            bool(hints) or is_hidden or tag == "article" and tag in self.open_blocks
        )
        in_article = (
            parent.in_article
            or role in ("article", "main")
            or not _ARTICLE_WORDS.isdisjoint(names.split())
        )
        label = (
            f"{tag}.{re.sub('[0-9]+', '', names.split()[0])}" if names.strip() else tag
        )
        self.element = Element(tag, label, parent, role, is_boilerplate, in_article)
        parent.children.append(self.element)
        self.open_blocks.append(tag)

    def _leave(self) -> str:
        self.element = self.element.parent
        return self.open_blocks.pop()
