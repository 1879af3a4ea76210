"""Extract the main text of web pages with block rules applied in two passes.

A page is cut into blocks of text at its block-level tags.  The first pass
decides each block by itself: blocks in menus, headers, footers, sidebars,
notices, adverts, forms and comments are boilerplate, as are blocks that are
mostly links; long blocks with the stop words of running text are text.  Short
blocks and other cases stay open.  In the second pass they take the label of
the nearest decided block.

Where a page marks its main part with an ``article`` or ``main`` element, the
blocks inside only look to each other, and are text if nothing there is
decided: a table, a poem or a language without known stop words stays.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONG = 70  # characters
STOP_WORD_SHARE = 0.3
FEW_STOP_WORDS = 0.1
LINK_SHARE = 0.3
LINK_SHARE_IN_MAIN = 0.8

# Frequent function words of languages that web pages are often in.
STOP_WORDS = frozenset("""
the of and to in a is that for it as was with be by on not he his at this are or had have from you they which
der die das und ist zu den von mit sich des auf für nicht ein eine dem es im auch als an nach wie er sie wir
le la les des et est en un une du que dans qui pour pas sur au par plus ce il elle nous avec sont mais ou
el los las y es una por con no se del para lo como más su al pero sus ha sobre esta entre cuando muy sin
di che non il sono della per gli ma anche nel dei alla o e os uma não com mais foi dos da do na
het een van dat niet zijn op te voor met aan ook maar bij om
""".split())

# Tags of one pass over a page; each alternative runs to the end of the page if its own end is missing.
TAG = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)
     (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)
  | <[!?/][^>]*+(?:>|\Z)""", re.S | re.X)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
LETTERS = re.compile(r"[^\W\d_]+")

UNREAD = frozenset("script style title noscript template textarea iframe object svg math canvas audio video".split())
VOID = frozenset("area base col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp
    small span strike strong sub sup time tt u var""".split())
NO_NESTING = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN = frozenset("article main articlebody".split())
ASIDE = frozenset("nav footer aside menu dialog select button".split())
# Words in class names, ids and roles that name a part of the page other than its text.
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    sidebar aside menu nav navbar navigation breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice
    alert popup modal overlay newsletter subscribe signup login search share sharing social related recommended comment
    comments disqus replies toolbar pager pagination complementary contentinfo""".split())
MODIFIERS = frozenset("has with no without is".split())

BODY, MAIN_PART, FORM, BOILERPLATE = range(4)  # a form may hold the whole page, so a main part inside it counts


class Block(NamedTuple):
    """The text of a block, its number of characters in links, the part of the page it is in, and if it is a heading."""

    text: str
    linked: int
    part: int
    heading: bool


def _part(name: str, attributes: str, outer: int) -> int:
    """The part of the page that an element starts, or the one it stands in."""
    if outer == BOILERPLATE or name in ASIDE:
        return BOILERPLATE
    named = [(key.lower(), value.strip("\"'").lower()) for key, value in ATTRIBUTE.findall(attributes)]
    is_main = name in MAIN or any(key in ("role", "itemprop") and value in MAIN for key, value in named)
    words = set()
    for names in [value.split() for key, value in named if key != "itemprop" and name not in ("html", "body")]:
        for parts in [re.split(r"[^a-z]+", n) for n in names]:
            # Names like has-sidebar tell what stands beside; so do most compound names of a main element.
            if parts[0] not in MODIFIERS and (len(parts) == 1 or not is_main):
                words.update(parts)
    if words & ASIDE_WORDS:
        return BOILERPLATE
    if is_main:
        return MAIN_PART
    if outer == BODY and (name == "header" or "header" in words):
        return BOILERPLATE
    return FORM if name == "form" else outer


def blocks(page: str) -> list[Block]:
    """The blocks of a page that have any text, in page order."""
    found, pieces, linked, in_link = [], [], 0, False
    open_elements: list[tuple[str, int]] = [("", BODY)]
    n_open: Counter = Counter()
    at = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            name, part = open_elements[-1]
            found.append(Block(text, linked, part, name in HEADINGS))
        pieces.clear()
        linked = 0

    while at < len(page):
        tag = TAG.search(page, at)
        text = html.unescape(page[at:tag.start() if tag else len(page)])
        pieces.append(text)
        linked += len(text) if in_link else 0
        if not tag:
            break
        at = tag.end()
        name, ends = (tag["name"] or "").lower(), bool(tag["end"])
        if name in UNREAD and not ends:
            close = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
            at = close.start() if close else len(page)
        elif name == "a":
            in_link = not ends
        elif name == "br":
            pieces.append(" ")
        elif name and name not in INLINE and name not in UNREAD:
            close_block()
            if ends and n_open[name]:
                while open_elements[-1][0] != name:
                    n_open[open_elements.pop()[0]] -= 1
                n_open[open_elements.pop()[0]] -= 1
            elif not ends and name not in VOID:
                # A paragraph ends where any other block starts, and a list item or cell where the next one does.
                while open_elements[-1][0] in NO_NESTING and open_elements[-1][0] in ("p", name):
                    n_open[open_elements.pop()[0]] -= 1
                open_elements.append((name, _part(name, tag["attributes"], open_elements[-1][1])))
                n_open[name] += 1
    close_block()
    return found


def _decided(block: Block) -> bool | None:
    """The first pass: whether a block is text; none if it can't tell."""
    if block.part in (FORM, BOILERPLATE):
        return False
    in_main, size = block.part == MAIN_PART, len(block.text)
    if block.linked > size * (LINK_SHARE_IN_MAIN if in_main else LINK_SHARE):
        return False
    if size < LONG:
        return None
    words = LETTERS.findall(block.text.lower())
    share = sum(w in STOP_WORDS for w in words) / max(1, len(words))
    if share >= STOP_WORD_SHARE:
        return True
    return False if share < FEW_STOP_WORDS and not in_main else None


def _labels(decided: list[bool | None], headings: list[bool], default: bool) -> list[bool]:
    """The second pass: open blocks take the nearest decided label, of two equally near ones headings the later."""
    before, last = [], None
    for i, label in enumerate(decided):
        last = last if label is None else (i, label)
        before.append(last)
    labels, following = [], None
    for i in reversed(range(len(decided))):
        following = following if decided[i] is None else (i, decided[i])
        near = [(abs(at[0] - i), at[0] < i if headings[i] else at[0] > i, at[1]) for at in (before[i], following) if at]
        labels.append(min(near)[2] if near else default)
    return labels[::-1]


def main_text(page: str | None) -> str:
    """The text of a page's main blocks, one a line; empty if it has none."""
    found = blocks(page or "")
    is_text = [False] * len(found)
    for in_main in (True, False):
        # Outside the main part, everything around counts, so that text next to a menu isn't taken for text.
        own = [i for i, b in enumerate(found) if (b.part == MAIN_PART) == in_main]
        labels = _labels([_decided(found[i]) for i in own], [found[i].heading for i in own], in_main)
        for i, label in zip(own, labels):
            is_text[i] = label
    return "\n".join(b.text for b, keep in zip(found, is_text) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of each page.

    Character references are decoded, white space within a block is one blank,
    and blocks are joined in page order by line breaks.  A null or empty page,
    or one with only boilerplate, has an empty text.  Repeated rows are
    extracted one by one; an empty table gives an empty result.  Other columns
    are ignored.
    """
    @F.pandas_udf("string")
    def text_of(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None)

    return pages.select("page_id", "url", text_of("html").alias("text"))
