"""Extract visible text, titles and links from HTML pages, including malformed ones.

Tags, comments and hidden elements are matched in a single left-to-right pass, so markup-like text
inside any of them, or inside a quoted attribute, is never parsed as markup. Every pattern runs in
linear time: an unclosed element extends to the end of the page.
"""

import re
from html import unescape

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.expressions import ColumnOrName

# Block-level elements, which browsers render on separate lines.
_BLOCKS = (
    "address article aside blockquote br dd div dl dt figcaption figure footer form h[1-6] header"
    " hr li main nav ol option p pre section table td th title tr ul"
).split()

# These patterns behave the same in the Python and Java regex engines.
_NAME_END = r"(?![^\s/>])"
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+>?+"""
_HIDDEN = (
    rf"(?i:(script|style|template){_NAME_END}{_TAG_REST}"
    rf"(?:(?<=/>)|.*?(?:</\1{_NAME_END}{_TAG_REST}|$)))"
)
_MARKUP = rf"(?s)<(?:!--(?:-?>|.*?(?:--!?>|$))|{_HIDDEN}|([a-zA-Z/!?]{_TAG_REST}))"

_MARKUP_PARTS = re.compile(_MARKUP, re.ASCII)
_BLOCK_TAG = re.compile(rf"(?i)/?(?:{'|'.join(_BLOCKS)}){_NAME_END}")
_TITLE_TAG = re.compile(rf"(?i)title{_NAME_END}")
_LINK_TAG = re.compile(r"(?i)(a|link|img|iframe)\s")
_LINK_TARGET = re.compile(
    r"""(?i)\s(?:href|src)\s*+=\s*+(?:"([^"]*)|'([^']*)|([^\s>]+))"""
)
_LONG_NUMERIC_ENTITY = re.compile(r"&#([0-9]{9,})")


def _unescape(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight significant digits.

    Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
    """
    return unescape(
        _LONG_NUMERIC_ENTITY.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def visible_text_column(html: ColumnOrName) -> Column:
    """Strip scripts, styles, comments, tags and entities from an HTML column in the JVM."""
    return F.regexp_replace(html, rf"{_MARKUP}|&#?\w++;", " ")


class Page:
    """An HTML page tokenized into tags and the text after each. Hidden content is an empty tag."""

    def __init__(self, html: str):
        parts = _MARKUP_PARTS.split(html)
        self._tags = ["", *(tag or "" for tag in parts[2::3])]
        self._texts = parts[::3]

    def title(self) -> str | None:
        """Return the text of the first title element, or None if there is none."""
        for tag, text in zip(self._tags, self._texts):
            if _TITLE_TAG.match(tag):
                return " ".join(_unescape(text).split())
        return None

    def links(self) -> list[dict[str, str]]:
        """Return the `tag` and unresolved `url` of every link and embedded resource."""
        return [
            {
                "tag": tag_match[1].lower(),
                "url": _unescape(url_match[url_match.lastindex]),
            }
            for tag_match in filter(None, map(_LINK_TAG.match, self._tags))
            if (url_match := _LINK_TARGET.search(tag_match.string))
        ]

    def text(self) -> str:
        """Return the visible text, with one line per block."""
        blocks = [[]]
        for tag, text in zip(self._tags, self._texts):
            if _BLOCK_TAG.match(tag):
                blocks.append([])
            blocks[-1].append(_unescape(text) if "&" in text else text)
        lines = (" ".join("".join(block).split()) for block in blocks)
        return "\n".join(filter(None, lines))
