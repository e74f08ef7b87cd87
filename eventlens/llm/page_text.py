"""The main text of web pages, told from menus and adverts by two passes over their blocks.

A block is the text between two tags that start a new line or cell.  The first pass decides
about blocks that speak for themselves:

* boilerplate: inside an element made for it (menu, footer, form ...) or named for it (a class
  like ``cookie-notice``), or mostly links,
* main text: long enough, with as many stop words as written sentences have.

The second pass lets the others, short lines above all, inherit from the nearest decided blocks
before and after them, headings only from those after them.  Nearest is the one that shares the
innermost element; blocks in an element made for boilerplate don't count, and outside articles
the ends of the page are boilerplate.  If both are as near and disagree, or an article has no
decided block, what is in an article is text.

A null page has an empty text.  Pages may be cut off or lack end tags.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventlens.llm.text import read

LEAST_CHARACTERS = 70
LEAST_STOP_WORDS = 0.1
MOST_LINKED = 0.5

# The most frequent function words of English, French, German, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he his i in is it not of on or she that the their they this to was we were which will with you
au aux avec ce ces dans de des du elle en est et il la le les mais ne nous on ou par pas plus pour qui que sa se ses son sur un une vous
aber als am auch auf aus bei das dem den der des die ein eine einer er es für hat im in ist mit nach nicht sich sie sind und von war wie zu zum
al como con de del el ella en es esta este la las lo los más no o para pero por que se sin su sus un una y ya
che con da di e gli il i la le lo ma non o per più sono un una
ao as com da do dos e em mais na no o os para por que se um uma
aan de dat een en het in is met niet op te van voor zijn
""".split())

# Elements whose content is no text of the page, and what is left out of those that are.
SILENT = "script|style|title|template|textarea|select|noscript|iframe|object|svg|button"
CONTAINERS = frozenset("article main section div nav aside header footer form menu dialog table tbody thead tfoot tr ul ol dl figure blockquote details fieldset".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LINES = HEADINGS | frozenset("body p li td th dt dd pre hr address figcaption caption summary legend option center".split())
BOILERPLATE = frozenset("nav aside footer form menu dialog".split())
ARTICLE = frozenset("article main".split())
# Words in a class, an id or a role that name a part around the main text.
NAMES = frozenset("""
ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login masthead menu modal
nav navbar navigation newsletter notice notices pagination popup promo promoted related replies respond responses share sharing sidebar signup social
sponsor sponsored subscribe toolbar widget complementary contentinfo search
""".split())
ARTICLE_NAMES = frozenset("article entry post story".split())
# "with-sidebar" says what is inside an element, not what it is.
ABOUT_OTHERS = frozenset("has no with without".split())

ATTRIBUTES = r"""(?:[^<>"']++|"[^"]*"|'[^']*')*+"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<silent>{SILENT})\b{ATTRIBUTES}>.*?(?:</(?P=silent)\s*>|\Z)|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attributes>{ATTRIBUTES})>|<[!?/][^>]*>|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
WORD = re.compile(r"[^\W\d_]+")


class Element:
    """An open element; what is inside boilerplate stays boilerplate."""

    __slots__ = ("tag", "parent", "depth", "boilerplate", "article")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 1
        within = parent.article if parent else 0
        names = {word.lower() for values in NAMED.findall(attributes) for word in NAME_WORD.findall("".join(values))}
        if names & ABOUT_OTHERS:
            names = set()
        # A header at the top of an article holds its title.
        header = (tag == "header" or "header" in names) and not within and not names & ARTICLE_NAMES
        self.boilerplate = bool(parent and parent.boilerplate) or tag in BOILERPLATE or header or bool(names & NAMES) or bool(HIDDEN.search(attributes))
        self.article = self.depth if tag in ARTICLE or names & ARTICLE_NAMES else within


class Block:
    __slots__ = ("element", "tag", "text", "linked", "main")

    def __init__(self, element: Element, tag: str, pieces: list[tuple[str, bool]]):
        self.element, self.tag = element, tag
        self.text = " ".join(unescape("".join(text for text, _ in pieces)).split())
        self.linked = sum(len(text) for text, link in pieces if link) / max(1, sum(len(text) for text, _ in pieces))
        self.main = self._decided()

    @property
    def tells_of_others(self) -> bool:
        """Whether its words or links decided; its element says nothing about those around it."""
        return self.main is not None and not self.element.boilerplate

    def _decided(self) -> bool | None:
        if self.element.boilerplate:
            return False
        if self.linked > MOST_LINKED:
            return False
        if len(self.text) < LEAST_CHARACTERS:
            return None
        words = WORD.findall(self.text.lower())
        return True if sum(map(STOP_WORDS.__contains__, words)) >= LEAST_STOP_WORDS * len(words) > 0 else None


def blocks(html: str) -> list[Block]:
    """The blocks of a page that have any text, in order."""
    found, pieces, tag, links = [], [], "", 0
    element, open_tags = Element("", "", None), Counter()

    def end_block() -> None:
        if any(text.strip() for text, _ in pieces):
            block = Block(element, tag, pieces)
            if block.text:
                found.append(block)
        pieces.clear()

    for token in TOKEN.finditer(html):
        if token["text"]:
            pieces.append((token["text"], links > 0))
            continue
        name = (token["tag"] or "").lower()
        if name == "a":
            links = 0 if token["end"] else 1
        elif name == "br":
            pieces.append((" ", False))
        elif name in LINES:
            end_block()
            tag = "" if token["end"] else name
        elif name in CONTAINERS:
            end_block()
            tag, links = "", 0
            if not token["end"]:
                element = Element(name, token["attributes"], element)
                open_tags[name] += 1
            elif open_tags[name]:
                closed = ""
                while closed != name:
                    closed, element = element.tag, element.parent
                    open_tags[closed] -= 1
    end_block()
    return found


def _nearness(block: Block, other: Block | None) -> int:
    """In how many elements both lie, and one more for the same kind of line; the end of the
    page (None) is as near as what shares no element."""
    if other is None:
        return 1
    a, b = block.element, other.element
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
    return a.depth + (block.element is other.element and block.tag == other.tag)


def main_text(html: str) -> str:
    """The main text of one page, one block a line."""
    found = blocks(html)
    before, last = [], None
    for block in found:
        before.append(last)
        last = block if block.tells_of_others else last
    kept, following = [], None
    for block, previous in zip(reversed(found), reversed(before)):
        main = block.main
        if main is None:
            article = block.element.article
            others = (following,) if block.tag in HEADINGS else (previous, following)
            near = [(_nearness(block, other), bool(other and other.main)) for other in others]
            nearest = max([n for n, _ in near if n >= article], default=0)
            labels = {label for n, label in near if n == nearest}
            main = labels.pop() if len(labels) == 1 else article > 0
        elif block.tells_of_others:
            following = block
        if main:
            kept.append(block.text)
    return "\n".join(reversed(kept))


@F.pandas_udf(StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extracted(pages: DataFrame, html: str = "html", text: str = "text", length: str = "n_chars") -> DataFrame:
    """All columns of ``pages`` but ``html``, with the main text and its length in characters;
    columns that have their names are replaced."""
    others = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in (html.lower(), text.lower(), length.lower())]
    return pages.select(*others, _main_texts(F.coalesce(html, F.lit(""))).alias(text)).withColumn(length, F.length(text).cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracted(read(spark, data_dir, "pages").select("page_id", "url", "html"))
