"""Lenient single-pass HTML scanner that extracts values without building a DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape
from html.entities import html5
from typing import NamedTuple

# Special values for Selector.take: extract the element's text, or only record that the element exists.
TEXT = "#text"
PRESENCE = "#presence"

_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_ATTRIBUTES = rf"[^>=/]*+(?:(?:=\s*+{_VALUE}|/(?!>))[^>=/]*+)*+"

# Patterns that can follow a "<", in order of precedence. Each also terminates at end of input to avoid backtracking.
_MARKUP = "|".join(
    [
        *(
            rf"{name}{_NAME_END}{_ATTRIBUTES}>(?:[^<]++|<(?!/{name}{_NAME_END}))*+"
            for name in ("script", "style")
        ),
        rf"/?[a-z]{_ATTRIBUTES}/?>?",
        r"!--(?:-?>|.*?(?:--!?>|\Z))",
        r"[!?][^>]*+>?",
        r"/?\Z",
    ]
)
_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE

_ANY_MARKUP = re.compile(f"<(?:{_MARKUP})", _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(?:#\d+;?|#x[\da-f]+;?|[a-z][a-z\d]*[;=]?)", _FLAGS)
_TAG_NAME = re.compile(r"<(/?)([a-z][^\s/>]*+)", _FLAGS)
# Eight significant digits already exceed the Unicode range, so any further digits can be dropped.
_NUMERIC_ENTITY_DIGITS = re.compile(r"(?<=&#)0*(\d{1,8})\d*")


class Selector(NamedTuple):
    """Matches elements named ``element``, optionally filtered by ``where = (attribute, exact value)``.

    ``take`` is what to extract: an attribute name, :data:`TEXT` or :data:`PRESENCE`. With ``in_body``, only
    elements inside the page's first body container match. Element and attribute names must be lowercase.
    """

    element: str
    where: tuple[str, str] | None = None
    take: str = PRESENCE
    in_body: bool = False

    def accepts(self, attributes: str) -> bool:
        """Return whether a tag's raw attributes match ``where``. A substring check rejects most without parsing."""
        if self.where is None:
            return True
        name, value = self.where
        return (value in attributes or "&" in attributes) and _get_attribute(
            attributes, name
        ) == value


class HtmlScanner:
    """Callable that returns the values each selector matches in a page, in document order.

    The contents of comments, scripts and styles are ignored. An unclosed body extends to the end of the page.
    The text of any other unclosed element extends to the end of its parent or the next element with the same name.
    """

    def __init__(self, selectors: Sequence[Selector], body: Selector):
        self.width = len(selectors)
        self.body = body
        self.by_element: dict[str, list[tuple[int, Selector]]] = {}
        for index, selector in enumerate(selectors):
            self.by_element.setdefault(selector.element, []).append((index, selector))
            if selector.in_body:
                self.by_element.setdefault(body.element, [])
        names = "|".join(map(re.escape, self.by_element))
        skip_pattern = rf"[^<]*+(?:<(?!/?(?:{names}){_NAME_END})(?:{_MARKUP}|)[^<]*+)*+"
        self.next_tag = re.compile(
            rf"{skip_pattern}(?:<(/?)({names}){_NAME_END}({_ATTRIBUTES})(/?)>|.*)",
            _FLAGS,
        )

    def __call__(self, page: str) -> tuple[list[str | None], ...]:
        results: tuple[list[str | None], ...] = tuple([] for _ in range(self.width))
        open_captures: dict[str, list[tuple[int, int]]] = {}
        body_depth, body_seen = 0, False
        for tag in self.next_tag.finditer(page):
            closing, name, attributes, self_closing = tag.groups()
            if name is None:
                break
            name = name.lower()
            for index, start in open_captures.pop(name, ()):
                content = page[start : tag.start(1) - 1]
                results[index][-1] = _extract_text(
                    content if closing else _truncate_at_parent_end(content)
                )
            if closing:
                if body_depth and name == self.body.element:
                    body_depth -= 1
                continue

            for index, selector in self.by_element[name]:
                if (body_depth or not selector.in_body) and selector.accepts(
                    attributes
                ):
                    target = selector.take
                    results[index].append(
                        ""
                        if target in (TEXT, PRESENCE)
                        else _get_attribute(attributes, target)
                    )
                    if target == TEXT and not self_closing:
                        open_captures.setdefault(name, []).append((index, tag.end()))
            if name == self.body.element and (
                body_depth or not body_seen and self.body.accepts(attributes)
            ):
                body_seen = True
                body_depth += not self_closing

        for unclosed in open_captures.values():
            for index, start in unclosed:
                results[index][-1] = _extract_text(
                    _truncate_at_parent_end(page[start:])
                )
        return results


def _get_attribute(attributes: str, attribute_name: str) -> str | None:
    """Return the decoded value of the first attribute named ``attribute_name``, or None if there is none."""
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(attributes):
        if name.lower() == attribute_name:
            value = double_quoted or single_quoted or unquoted
            return (
                _ENTITY.sub(_decode_attribute_entity, value) if "&" in value else value
            )
    return None


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute value. As in browsers, ``&copy`` in a URL like ``?a=1&copy=2`` is left as is."""
    text = entity[0]
    return _decode_entity(entity) if text[1] == "#" or text[1:] in html5 else text


def _decode_entity(entity: re.Match) -> str:
    return unescape(_NUMERIC_ENTITY_DIGITS.sub(r"\1", entity[0]))


def _truncate_at_parent_end(fragment: str) -> str:
    """Truncate the fragment at the first closing tag that has no matching opening tag in it."""
    open_counts: Counter[str] = Counter()
    for markup in _ANY_MARKUP.finditer(fragment):
        if tag := _TAG_NAME.match(markup[0]):
            name = tag[2].lower()
            open_counts[name] += -1 if tag[1] else 1
            if open_counts[name] < 0:
                return fragment[: markup.start()]
    return fragment


def _extract_text(fragment: str) -> str:
    text_nodes = _ANY_MARKUP.split(fragment)
    if "&" in fragment:
        text_nodes = [_ENTITY.sub(_decode_entity, node) for node in text_nodes]
    return "".join(text_nodes)
