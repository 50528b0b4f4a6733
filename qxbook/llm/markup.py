"""Lenient HTML parsing and visible text extraction.

There is no recursion or backtracking, so runtime is linear even on malformed or deeply nested HTML.
"""

import re
from collections import Counter
from collections.abc import Container, Iterable
from html import unescape

# Tag categories from the HTML standard: block-level elements, void elements (no end tag), raw text
# elements (content is not markup), and elements that browsers do not render as page text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes script style textarea title".split()
_INVISIBLE_TAGS = frozenset(
    [*_RAW_TEXT_TAGS, *"audio canvas noscript object select svg template video".split()]
)

# Open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_ATTRIBUTES_PATTERN = r"""((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:(?<=--)>|\Z)|[!?][^>]*>?"
    rf"|((?i:{'|'.join(_RAW_TEXT_TAGS)}))(?![^\s/>]){_ATTRIBUTES_PATTERN}(.*?)(?:</(?i:\1)\s*>|\Z)"
    rf"|(/?[a-zA-Z][^\s/>]*){_ATTRIBUTES_PATTERN})",
    re.DOTALL,
)
_NUMERIC_REFERENCE_RE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


def decode_references(text: str) -> str:
    """Decode HTML character references, including numeric ones too long for ``int`` to parse."""
    if "&#" in text:
        text = _NUMERIC_REFERENCE_RE.sub(r"&#\1", text)
    return unescape(text)


class Element:
    """An HTML element with its tag, unparsed attributes, and children (elements and raw text)."""

    __slots__ = ("tag", "source", "children")

    def __init__(self, tag: str, source: str) -> None:
        self.tag, self.source = tag, source
        self.children: list[Element | str] = []

    def attributes(self) -> dict[str, str]:
        """Return decoded attribute values by lower-case name, keeping the first of duplicates."""
        matches = reversed(_ATTRIBUTE_RE.findall(self.source))
        return {
            name.lower(): decode_references(double_quoted or single_quoted or unquoted)
            for name, double_quoted, single_quoted, unquoted in matches
        }


def parse(html: str) -> list[Element]:
    """Return an unnamed root, then all elements in document order. Ignores unmatched end tags."""
    root = Element("", "")
    elements = [root]
    stack = [root]
    block_stack = [root]
    open_tag_counts = Counter()

    def close_tag(tag: str) -> None:
        while True:
            element = stack.pop()
            open_tag_counts[element.tag] -= 1
            if element is block_stack[-1]:
                block_stack.pop()
            if element.tag == tag:
                return

    parts = iter(_MARKUP_RE.split(html))
    root.children.append(next(parts))
    for raw_tag, raw_attrs, raw_text, tag, attrs, text in zip(*[parts] * 6):
        if raw_tag:
            elements.append(Element(raw_tag.lower(), raw_attrs))
            elements[-1].children.append(raw_text)
        elif tag and (tag := tag.lower())[0] == "/":
            if open_tag_counts[tag[1:]]:
                close_tag(tag[1:])
        elif tag:
            if tag in BLOCK_TAGS and tag != "br":
                while block_stack[-1].tag == "p" or block_stack[
                    -1
                ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                    close_tag(block_stack[-1].tag)
            elements.append(element := Element(tag, attrs))
            if tag not in _INVISIBLE_TAGS:
                stack[-1].children.append(element)
            if (
                tag not in _VOID_TAGS
                and not attrs.endswith(('"/', "'/", " /"))
                and attrs != "/"
            ):
                stack.append(element)
                open_tag_counts[tag] += 1
                if tag in BLOCK_TAGS:
                    block_stack.append(element)
        if text:
            stack[-1].children.append(text)
    return elements


def extract_visible_text(
    roots: Iterable[Element], excluded: Container[Element] = ()
) -> str:
    """Return one line of text per block, with references decoded and whitespace collapsed."""
    lines: list[list[str]] = []
    for root in roots:
        stack: list[Element | str | None] = [root, None]
        while stack:
            node = stack.pop()
            if node is None:
                lines.append([])
            elif isinstance(node, str):
                lines[-1].append(decode_references(node))
            else:
                children = () if node in excluded else reversed(node.children)
                stack += (None, *children, None) if node.tag in BLOCK_TAGS else children
    return "\n".join(
        filter(None, (" ".join("".join(line).split()) for line in lines if line))
    )
