"""Web pages as sequences of text blocks, each with the tags it lies in."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: A comment, an element whose content is not markup, a declaration, or a tag: (close, tag, attributes).
#: A quote opens a value, which may hold ">", only after an equals sign.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z) | <(?P<raw>script|style|title|textarea)\b.*?(?:</(?P=raw)\b[^>]*(?:>|\Z)|\Z)
                        | <[!?][^>]*(?:>|\Z) | <(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)""",
                    re.S | re.I | re.X)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")

#: Elements whose content a browser does not show; it is no text of the page.
UNSEEN = frozenset("noscript template iframe object canvas".split())
#: What can stand in the head of a page. Anything else ends it, as its tags are optional.
_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
#: Formulas and drawings: their own elements lie within a line of text. The elements in _APART are words of their own.
_DRAWN = frozenset(["math", "svg"])
_APART = frozenset("text annotation annotation-xml desc mtr mtd".split())
#: Elements of a page that end an unclosed formula or drawing, or stand in a part of it that holds markup.
_PAGE = frozenset("article aside blockquote body center dd div dl dt footer form h1 h2 h3 h4 h5 h6 header hr li main menu "
                  "nav ol p pre section table ul".split())
#: Elements within a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag closes an open element of the same kind.
_CLOSES_ITSELF = frozenset("p li dt dd option tr td th".split())


class Block(NamedTuple):
    path: tuple[str, ...]  # tags from the outside in, and words of their class, id and role
    text: str
    linked: int  # characters inside links


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, white space as single spaces; blocks without text are left out."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    path: tuple[str, ...] = ()
    parts: list[str] = []
    linked = links = 0
    skip_to = drawn = ""
    in_head = False
    at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(path, text, linked))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if not skip_to and token.start() > at:
            text = page[at:token.start()]
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) if links else 0
            in_head = in_head and text.isspace()
        at = token.end()
        if not token["tag"]:
            continue
        tag, closing = token["tag"].lower(), bool(token["close"])
        if skip_to:
            skip_to = "" if closing and tag == skip_to or tag == "body" else skip_to
            continue
        if tag in UNSEEN and not closing:
            skip_to = "" if token["rest"].endswith("/") else tag
            in_head = in_head and tag in _HEAD
            continue
        if tag == "head":
            in_head = not closing
            continue
        if in_head and tag in _HEAD:
            continue
        in_head = False
        if tag in _DRAWN:
            drawn = "" if closing or token["rest"].endswith("/") else tag
            continue
        drawn = "" if tag in _PAGE else drawn
        if drawn and tag not in INLINE:
            parts.append(" " if tag in _APART else "")
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links = not closing
            continue
        end_block()
        links = 0
        if closing or tag in _CLOSES_ITSELF:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
                if not closing and stack[depth][0] not in _CLOSES_ITSELF:
                    break
        if not closing and tag not in _EMPTY:
            names = _WORD.findall(" ".join(a or b or c for a, b, c in _NAMES.findall(token["rest"])).lower()) if token["rest"] else ()
            stack.append((tag, (tag, *("." + name for name in names))))
        path = tuple(name for _, names in stack for name in names)
    if not skip_to:
        rest = page[at:]
        parts.append(html.unescape(rest) if "&" in rest else rest)
    end_block()
    return blocks
