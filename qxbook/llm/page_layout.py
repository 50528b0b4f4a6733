"""Single-page layout analysis: hash subtrees and detect articles and boilerplate from markup."""

import re
from collections.abc import Container
from enum import IntEnum

from xxhash import xxh3_64_intdigest

from qxbook.llm.markup import BLOCK_TAGS, Element, parse, extract_visible_text

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup "
    "promo related share sidebar social sponsor sponsored subscribe".split()
)
# Modifier classes like "has-sidebar" or "tag-social" describe a feature or topic, not a role.
_MODIFIER_CLASS_RE = re.compile(r"(?<!\S)(?:category|has|no|tag|with)-\S*")
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Zone(IntEnum):
    """A subtree's location relative to the article, stored in the lowest two bits of its hash."""

    AROUND_ARTICLE = 1
    IN_ARTICLE = 2
    UNMARKED_PAGE = 3


class Page:
    """A parsed HTML page with a hash of each block element's subtree.

    Hashes cover tags and text but exclude attributes, which often vary between pages.
    """

    def __init__(self, html: str) -> None:
        elements = parse(html)
        self._root = elements[0]
        self._digest: dict[Element, int] = {}
        self._size: dict[Element, int] = {}
        self._holds_content: set[Element] = set()
        for element in reversed(elements):
            self._summarise(element)
        self._articles, self._furniture = self._survey(deleted=())

    def subtrees(self) -> dict[Element, int]:
        """Return a positive 63-bit subtree hash for every block element that contains text."""
        hashes, articles = {}, set(self._articles)
        stack = [(self._root, Zone.AROUND_ARTICLE if articles else Zone.UNMARKED_PAGE)]
        while stack:
            element, zone = stack.pop()
            zone = Zone.IN_ARTICLE if element in articles else zone
            if element.tag in BLOCK_TAGS:
                hashes[element] = self._digest[element] >> 3 << 2 | zone
            stack += [(child, zone) for child in self._with_text(element)]
        return hashes

    def main_text(self, template_hashes: Container[int] = ()) -> tuple[str, int]:
        """Return the main text and the number of subtrees removed for matching ``template_hashes``.

        Elements marked as boilerplate are also removed, as is everything outside a marked article.
        """
        template_elements = {
            element
            for element, subtree_hash in self.subtrees().items()
            if subtree_hash in template_hashes
        }
        articles, boilerplate = self._survey(deleted=template_elements)
        return extract_visible_text(
            articles or [self._root], template_elements | boilerplate
        ), len(template_elements)

    def content_hash(self) -> int:
        """Return a 63-bit hash of the article content, independent of the surrounding page."""
        if not self._articles:
            return (
                xxh3_64_intdigest(
                    extract_visible_text([self._root], self._furniture).encode()
                )
                >> 1
            )
        return sum(self._digest[article] for article in self._articles) % (1 << 63)

    def _summarise(self, element: Element) -> None:
        parts, text_length = [element.tag], 0
        for child in element.children:
            if isinstance(child, str):
                parts.append(text := child.strip())
                text_length += len(text)
            else:
                parts.append(f"<{self._digest[child]}>")
                text_length += self._size[child]
                if child in self._holds_content or child.tag in ("h1", "main"):
                    self._holds_content.add(element)
        self._digest[element] = xxh3_64_intdigest("".join(parts).encode())
        self._size[element] = text_length

    def _with_text(self, element: Element) -> list[Element]:
        return [
            c
            for c in reversed(element.children)
            if not isinstance(c, str) and self._size[c]
        ]

    def _survey(
        self, deleted: Container[Element]
    ) -> tuple[list[Element], set[Element]]:
        """Return the outermost articles (or main regions, if none) and the boilerplate elements."""
        regions: dict[str, list[Element]] = {"article": [], "main": []}
        boilerplate, stack = set(), [(self._root, None)]
        while stack:
            element, enclosing_role = stack.pop()
            # Skip code: syntax highlighters use classes like "comment" that are not boilerplate.
            if element in deleted or element.tag in ("code", "pre"):
                continue
            attributes = element.attributes() if element.source else {}
            role = attributes.get("role", element.tag)
            if self._is_furniture(element, attributes, enclosing_role):
                boilerplate.add(element)
                continue
            if role in regions and enclosing_role not in (role, "article"):
                regions[enclosing_role := role].append(element)
            stack += [(child, enclosing_role) for child in self._with_text(element)]
        return regions["article"] or regions["main"], boilerplate

    def _is_furniture(
        self, element: Element, attributes: dict[str, str], enclosing_role: str | None
    ) -> bool:
        is_boilerplate = (
            element.tag in _BOILERPLATE_TAGS
            or element.tag == "header"
            and not enclosing_role
        )
        if attributes and element.tag not in ("html", "body", "main"):
            if "hidden" in attributes or _HIDDEN_STYLE_RE.search(
                attributes.get("style", "")
            ):
                return True
            class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
            words = {
                word.lower()
                for word in _NAME_WORD_RE.findall(
                    _MODIFIER_CLASS_RE.sub("", class_and_id)
                )
            }
            is_boilerplate |= attributes.get("role") in _BOILERPLATE_ROLES or bool(
                words & _BOILERPLATE_WORDS
            )
            is_boilerplate |= "header" in words and not enclosing_role
        # Keep a form or a wrapper such as "sidebar-layout" when it encloses the main content.
        contains_most_text = 2 * self._size[element] > self._size[self._root]
        return is_boilerplate and not (
            contains_most_text and element in self._holds_content
        )
