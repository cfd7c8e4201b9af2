"""A lenient HTML tree builder that infers omitted tags."""

import re
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape

# As in browsers, elements beyond this depth become siblings. Their text is kept.
MAX_DEPTH = 128

# Element categories from the HTML standard, grouped by parsing behaviour.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS) | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li main nav p pre search section summary table xmp".split()
)
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"tbody", "tfoot", "thead"})

_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small span strike strong tt u".split()
)
_HEAD_CONTENT_TAGS = frozenset(
    "base link meta noframes noscript script style template title".split()
)
_TABLE_SCOPE = frozenset({"table", "template"})
_DEFAULT_SCOPE = _TABLE_SCOPE | CELL_TAGS | {"button", "caption", "object"}

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _DEFAULT_SCOPE | BLOCK_TAGS),
    "li": ({"li"}, _DEFAULT_SCOPE | LIST_TAGS),
    "option": ({"option"}, _DEFAULT_SCOPE | {"select"}),
    "optgroup": ({"optgroup", "option"}, _DEFAULT_SCOPE | {"select"}),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _DEFAULT_SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _DEFAULT_SCOPE | {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUP_TAGS, (_TABLE_PART_TAGS, _TABLE_SCOPE)),
}

# Matches a tag, comment or declaration. Unterminated markup matches to the end of the input to avoid rescanning.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{32,};?")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse(html: str) -> Element:
    """Parse any string into an element tree, dropping truncated trailing markup and ignoring unmatched end tags."""
    stack, pos = [Element("html")], 0
    while markup := _MARKUP.search(html, pos):
        _add_text(stack, html[pos : markup.start()])
        pos = markup.end()
        closing, name, attributes = markup.groups()
        if name is None:
            continue
        tag = name.lower()
        if closing:
            _handle_end_tag(stack, tag)
            continue
        element = _handle_start_tag(stack, tag, attributes)
        if tag in RAW_TEXT_TAGS:
            end_tag = re.compile(
                rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE
            ).search(html, pos)
            content = html[pos : end_tag.start()]
            element.children.append(
                _decode_entities(content) if tag in ("textarea", "title") else content
            )
            pos = end_tag.end()
    _add_text(stack, html[pos:])
    return stack[0]


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _add_text(stack: list[Element], text: str) -> None:
    if text:
        if stack[-1].tag == "head" and not text.isspace():
            stack.pop()
        stack[-1].children.append(_decode_entities(text))


def _handle_start_tag(stack: list[Element], tag: str, attributes: str) -> Element:
    if stack[-1].tag == "head" and tag not in _HEAD_CONTENT_TAGS:
        stack.pop()
    if tag in BLOCK_TAGS:
        _close_element(stack, ("p",), _DEFAULT_SCOPE)
    while tag in _IMPLIED_END_TAGS and _close_element(stack, *_IMPLIED_END_TAGS[tag]):
        pass
    if (tag in CELL_TAGS or tag == "tr") and stack[-1].tag == "table":
        _handle_start_tag(stack, "tbody", "")
    if tag in CELL_TAGS and stack[-1].tag in ROW_GROUP_TAGS:
        _handle_start_tag(stack, "tr", "")

    pairs = reversed(_ATTRIBUTE.findall(attributes)) if attributes else ()
    element = Element(
        tag, {name.lower(): _decode_entities("".join(value)) for name, *value in pairs}
    )
    self_closing = attributes.endswith("/") and any(
        node.tag in ("math", "svg") for node in (*stack, element)
    )
    stays_open = not (tag in VOID_TAGS or tag in RAW_TEXT_TAGS or self_closing)
    if stays_open:
        del stack[MAX_DEPTH:]
    stack[-1].children.append(element)
    if stays_open:
        stack.append(element)
    return element


def _handle_end_tag(stack: list[Element], tag: str) -> None:
    if tag in _TABLE_PART_TAGS or tag == "table":
        _close_element(stack, (tag,), _TABLE_SCOPE)
    elif (
        tag == "br" or tag == "p" and not _close_element(stack, ("p",), _DEFAULT_SCOPE)
    ):
        stack[-1].children.append(Element(tag))
    elif tag in _FORMATTING_TAGS:
        # A misnested formatting element may close inside a descendant block, which must stay open.
        depth = _find_open_depth(stack, (tag,), _DEFAULT_SCOPE)
        if depth:
            stack[depth:] = [
                element for element in stack[depth:] if element.tag in BLOCK_TAGS
            ]
    elif tag not in ("body", "html", "p"):
        _close_element(
            stack,
            HEADING_TAGS if tag in HEADING_TAGS else (tag,),
            () if tag == "template" else _DEFAULT_SCOPE,
        )


def _close_element(
    stack: list[Element], tags: Container[str], scope: Container[str]
) -> bool:
    """Close the element found by ``_find_open_depth`` and its open descendants. Return whether one was found."""
    depth = _find_open_depth(stack, tags, scope)
    if depth:
        del stack[depth:]
    return depth > 0


def _find_open_depth(
    stack: list[Element], tags: Container[str], scope: Container[str]
) -> int:
    """Return the depth of the innermost open element in ``tags``, or 0 if none is found before a ``scope`` tag."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            return depth
        if stack[depth].tag in scope:
            break
    return 0
