"""Inline the embedded CSS rules that affect text visibility and layout.

Tag, id and class selectors are supported. Rules that depend on media queries or on other elements cannot be
evaluated, so they may unhide an element but never hide one.
"""

import re
from collections.abc import Iterator

from laytime.llm.html_tree import Element

DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*:\s*([a-z-]+)\s*(!?)"
)

_HIDDEN_VALUES = ("none", "hidden", "collapse")
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_COMBINATOR = re.compile(r"[\s>+~]+")
_SIMPLE_SELECTOR = re.compile(r"([\w-]*+)((?:[.#][\w-]++){0,8})")
_CLASS_OR_ID = re.compile(r"[.#][\w-]+")

# Maps a selector's sorted components, and each prefix of them, to the highest-priority declaration per property.
StyleRules = dict[tuple[str, ...], dict[str, tuple[bool, tuple[int, ...], str]]]


def inline_style_sheets(root: Element) -> None:
    """Merge matching CSS declarations into each element's ``style``, where later entries take precedence."""
    rules = _rules(root)
    for element in _iter_elements(root) if rules else ():
        attributes, matched = element.attributes, [()]
        classes = (f".{name}" for name in attributes.get("class", "").split())
        for name in sorted({element.tag, f"#{attributes.get('id', '')}", *classes}):
            matched += [
                (*prefix, name) for prefix in matched if (*prefix, name) in rules
            ]
        if declarations := sorted(
            entry for rule_key in matched[1:] for entry in rules[rule_key].values()
        ):
            normal, important = (
                [
                    text
                    for is_important, _, text in declarations
                    if is_important == importance
                ]
                for importance in (False, True)
            )
            attributes["style"] = ";".join(
                [*normal, attributes.get("style", ""), *important]
            )


def _iter_elements(root: Element) -> Iterator[Element]:
    stack = [root]
    while stack:
        yield (element := stack.pop())
        if element.tag != "template":
            stack += [
                child
                for child in reversed(element.children)
                if isinstance(child, Element)
            ]


def _rules(root: Element) -> StyleRules:
    rules: StyleRules = {}
    declarations = (
        declaration
        for sheet in _iter_elements(root)
        if sheet.tag == "style"
        for declaration in _parse_declarations(sheet)
    )
    for order, (selector, conditional, name, value, important) in enumerate(
        declarations
    ):
        *context, subject = _COMBINATOR.split(selector)
        subject_match = _SIMPLE_SELECTOR.fullmatch(subject)
        indeterminate = conditional or context
        if (
            not subject
            or not subject_match
            or indeterminate
            and (value in _HIDDEN_VALUES or name == "white-space")
        ):
            continue
        rule_key = tuple(
            sorted(
                {subject_match[1].lower(), *_CLASS_OR_ID.findall(subject_match[2])}
                - {""}
            )
        )
        for i in range(len(rule_key)):
            rules.setdefault(rule_key[: i + 1], {})
        specificity = (
            selector.count("#"),
            selector.count("."),
            len(context) + bool(subject_match[1]),
            order,
        )
        entry = important, specificity, f"{name}:{'revert' if indeterminate else value}"
        rules[rule_key][name] = max(entry, rules[rule_key].get(name, entry))
    return rules


def _parse_declarations(sheet: Element) -> Iterator[tuple[str, bool, str, str, bool]]:
    """Yield ``(selector, conditional, property, value, important)`` for each supported declaration."""
    has_media_condition = sheet.attributes.get("media", "").strip().lower() not in (
        "",
        "all",
        "screen",
    )
    preludes = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", sheet.children[0])):
        if brace == "{":
            preludes.append(text.rpartition(";")[2])
        elif preludes:
            declarations = {
                name: (value, bool(flag))
                for name, value, flag in DECLARATION.findall(text.lower())
            }
            for selector in preludes.pop().split(","):
                for name, (value, important) in declarations.items():
                    yield selector.strip(), has_media_condition or bool(
                        preludes
                    ), name, value, important
