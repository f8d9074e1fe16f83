"""Parse an HTML page into a block-level tree that can be merged with other pages of the same site.

Only block elements become nodes. An element's id is derived from its path of tags and class names, so the same position
in two pages has the same id. Sibling paragraphs, headings and list items collapse into one node, since their count says
nothing about the site's template. Malformed markup is handled much as in a browser, in linear time.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

from xxhash import xxh3_64_intdigest

_TEXT_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
)
_CONTAINER_TAGS = frozenset(
    "address article center details div dl fieldset figure form header hgroup main ol section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_INLINE_TAGS = frozenset("a b em i ins small span strong".split())
# Tags, roles, and class name or id tokens that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments "
    "consent cookie cookies copyright crumbs disqus foot footer gdpr mainmenu masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply respond share sharing side "
    "sidebar signup social sponsor sponsored subscribe topbar topnav".split()
)
# A name with one of these before its last token describes an element's context or topic, as in "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())

# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr")} | {
    f"h{n}": ("h1", "h2", "h3", "h4", "h5", "h6") for n in range(1, 7)
}

# Matches a comment, an element whose content is never rendered as text, a tag, or a declaration. Any may be truncated.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(iframe|noframes|noscript|script|style|textarea|title)(?=[\s>])(?![^>]*/>).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|[!?/][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|hidden|role|style", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def hash_text(text: str, seed: int = 0) -> int:
    """Return a hash of ``text`` that fits in a signed 64-bit column."""
    return xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


class Element:
    """A node in a page's tree. ``style`` hashes its sequence of children; ``chars`` is the length of its own text."""

    def __init__(
        self,
        node_id: int,
        parent: Element | None,
        tag: str,
        label: str,
        boilerplate: str | None = None,
    ):
        self.node = node_id
        self.parent = parent
        self.tag = tag
        self.label = label
        self.furniture = boilerplate
        self.style = self.chars = self.link_chars = 0
        self.child_labels: dict[str, int] = {}

    def lineage(self) -> list[Element]:
        """Return this element followed by its ancestors, up to the root."""
        elements = [self]
        while elements[-1].parent:
            elements.append(elements[-1].parent)
        return elements


class Page:
    """A parsed page: ``elements`` by id, parents first, and ``blocks`` of (element, text) in document order."""

    def __init__(self, html: str):
        self.root = Element(0, None, "body", "body")
        self.elements = {0: self.root}
        self.blocks: list[tuple[Element, str]] = []
        self._current = self.root
        self._open_tags = Counter()
        self._pending = []
        self._skipped: list[str] = []

        parts = _MARKUP_PATTERN.split(html)
        self._pending.append(unescape(parts[0]))
        in_link = False
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            tag = tag and tag.lower()
            if tag in _TEXT_TAGS or tag in _CONTAINER_TAGS or tag in _BOILERPLATE_TAGS:
                self._end_block()
                if closing:
                    self._close(tag)
                    in_link = False
                else:
                    self._open(tag, attributes)
            elif tag in ("br", "hr"):
                self._pending.append(" ")
            elif tag in _INLINE_TAGS:
                self._pass_inline(tag, closing, attributes)
                if tag == "a":
                    in_link = not closing and "href" in attributes.lower()
            if text and not self._skipped:
                self._pending.append(unescape(text))
                if in_link:
                    self._current.link_chars += len(self._pending[-1].strip())
        self._end_block()

    def _pass_inline(self, tag: str, closing: str, attributes: str) -> None:
        """Skip inline boilerplate text until its closing tag or the end of its block.

        Does not apply inside ``<pre>``, where a class such as "comment" marks code rather than boilerplate.
        """
        if self._skipped:
            if tag == self._skipped[0] and closing:
                self._skipped.pop()
            elif tag == self._skipped[0]:
                self._skipped.append(tag)
        elif (
            not closing
            and not self._open_tags["pre"]
            and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
        ):
            if _classify_element(tag, attributes)[1] in ("certain", "likely"):
                self._skipped.append(tag)

    def _end_block(self) -> None:
        self._skipped.clear()
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append((self._current, text))
                self._current.chars += len(text)
            self._pending = []

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed, self._current = self._current, self._current.parent
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break

    def _open(self, tag: str, attributes: str) -> None:
        is_inline = tag in (
            "audio",
            "button",
            "canvas",
            "object",
            "select",
            "svg",
            "video",
        )
        if is_inline and attributes.endswith("/"):
            return
        while (
            self._current.tag == "p" and not is_inline
        ) or self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._current.tag)

        parent = self._current
        label, boilerplate = _classify_element(tag, attributes)
        sibling_index = 0 if tag in _TEXT_TAGS else parent.child_labels.get(label, 0)
        parent.child_labels[label] = sibling_index + 1
        node_id = hash_text(label, parent.node + sibling_index)
        parent.style = hash_text(label, parent.style)
        if node_id not in self.elements:
            self.elements[node_id] = Element(node_id, parent, tag, label, boilerplate)
        self._current = self.elements[node_id]
        self._current.child_labels.clear()
        self._open_tags[tag] += 1


def _classify_element(tag: str, attributes: str) -> tuple[str, str | None]:
    """Return an element's label and its boilerplate category: ``certain``, ``likely``, ``header`` or None."""
    tag_category = (
        "certain"
        if tag in _BOILERPLATE_TAGS
        else {"form": "likely", "header": "header"}.get(tag)
    )
    if not attributes:
        return tag, tag_category
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = values.get("role", "").lower()
    tokenized_names = [
        [token.lower() for token in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)]
        for name in f"{values.get('id', '')} {values.get('class', '')}".split()
    ]
    tokens = [
        token
        for name in tokenized_names
        if _QUALIFIERS.isdisjoint(name[:-1])
        for token in name
    ]
    label = " ".join([role if role in ("article", "main") else tag, *tokens])

    if (
        role in _BOILERPLATE_ROLES
        or "hidden" in values
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", "").lower())
    ):
        return f"{label} !", "certain"
    if (
        tag_category != "certain"
        and tag != "main"
        and not _BOILERPLATE_NAMES.isdisjoint(tokens)
    ):
        return label, "likely"
    return label, tag_category or ("header" if "header" in tokens else None)
