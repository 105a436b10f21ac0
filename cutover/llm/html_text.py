"""Extract the visible text, title and links from an HTML page."""

import html
import re
from typing import NamedTuple

from cutover.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Elements whose content is not rendered, and elements that start a new line.
HIDDEN_TAGS = "script style noscript template title".split()
BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th tr ul".split()
)

# Unterminated markup extends to the end of the page, as in a browser, so no input is rescanned.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({'|'.join(HIDDEN_TAGS)})(?=[\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|/?([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)|'([^']*)|([^\s>]+))""", re.IGNORECASE)


class ParsedPage(NamedTuple):
    """``text`` has one whitespace-normalised line per block. ``links`` are unresolved hrefs."""

    text: str
    title: str | None
    links: list[str]


def parse_html(markup: str) -> ParsedPage:
    """Parse a page in a single pass, in linear time even for malformed HTML."""
    leading_text, *tokens = _MARKUP.split(markup.replace("\0", ""))
    fragments, title, links = [leading_text], None, []
    for hidden_tag, content, tag, attributes, trailing_text in zip(*[iter(tokens)] * 5):
        tag_name = (tag or hidden_tag or "").lower()
        if tag_name in BLOCK_TAGS:
            fragments.append("\0")
        elif tag_name == "a" and (href := _HREF.search(attributes)):
            links.append(_safe_unescape(href[href.lastindex]))
        elif tag_name == "title" and hidden_tag and title is None:
            title = _plain(content)
        fragments.append(trailing_text)
    lines = map(_plain, filter(None, "".join(fragments).split("\0")))
    return ParsedPage("\n".join(filter(None, lines)), title, links)


def _plain(text: str) -> str:
    return " ".join(_safe_unescape(text).split())


def _safe_unescape(text: str) -> str:
    """Unescape HTML entities, returning the text unchanged on failure.

    Python raises ``ValueError`` for numeric character references with thousands of digits.
    """
    try:
        return html.unescape(text)
    except ValueError:
        return text
