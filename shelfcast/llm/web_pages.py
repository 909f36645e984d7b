"""A lenient single-pass HTML parser that extracts visible text, the title, links and meta tags."""

from __future__ import annotations

import codecs
import re
from html import unescape
from typing import NamedTuple

# Elements that start a new line of text, and the URL attribute of each linking element.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption dd div dl dt figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th tr ul".split()
)
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "script": "src",
}

# Unclosed tags, quotes and comments match to the end of the input, which keeps the scan linear.
_INSIDE_TAG = r"""((?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|template|title)(?=[\s/>]){_INSIDE_TAG}(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*){_INSIDE_TAG}"
    r"|[!?][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


class Page(NamedTuple):
    text: str
    title: str | None
    links: list[dict[str, str]]
    metas: list[dict[str, str]]


def decode(content: bytes, content_type: str) -> str:
    """Decode using the BOM, Content-Type charset or in-page charset, falling back to UTF-8."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    declared_charsets = _CHARSET.findall(content_type) or _CHARSET.findall(
        content[:1024].decode("latin-1")
    )
    for charset in [*bom_charsets, *declared_charsets]:
        try:
            return content.decode(charset, "replace")
        except (LookupError, UnicodeError):
            continue
    return content.decode(errors="replace")


def parse_page(html: str) -> Page:
    """Parse HTML, putting the title and each block on its own line with whitespace collapsed."""
    title = None
    links = []
    metas = []
    lines = [[]]
    position = 0
    for match in _MARKUP.finditer(html):
        lines[-1].append(html[position : match.start()])
        position = match.end()
        raw_text_tag, raw_text_attrs, raw_text, tag, attrs = match.groups("")
        name = (raw_text_tag or tag).lower()
        if name.lstrip("/") in _BLOCK_TAGS:
            lines.append([])
        elif name in _LINK_ATTRIBUTES:
            if url := _parse_attributes(raw_text_attrs or attrs).get(
                _LINK_ATTRIBUTES[name]
            ):
                links.append({"element": name, "url": url})
        elif name == "meta":
            metas.append(_parse_attributes(attrs))
        elif name == "title" and title is None:
            title = _normalise_text(raw_text)
            lines += [[raw_text], []]
    lines[-1].append(html[position:])
    joined_lines = filter(None, map("".join, lines))
    return Page(
        "\n".join(filter(None, map(_normalise_text, joined_lines))), title, links, metas
    )


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(source)
    }


def _normalise_text(source: str) -> str:
    return " ".join(unescape(source).split())
