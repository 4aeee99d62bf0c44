"""Main text of web pages by two passes of rules over their blocks.

The first pass decides each block by its length and its share of link text, which hold for
every language and for code and tables too.  A shorter block with the function words of a
sentence is text as well; without them it stays open.  In the second pass open blocks
take the label of the nearest decided block; between two kinds they count as text when
the text is at least as near.  What stands in a menu, header, footer, sidebar, form,
notice, advert or comment list is never text, however long it is.  Inside an article
element short blocks and single links, such as headings, are text as well; only bulleted
lists that consist of links are decided there as they are elsewhere.  Some sites put the
whole page into a form or a named part: what contains the text hides nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.llm.common import text_chunks
from lumenstat.sources.tables import read_table

#: Elements whose content is never shown as text.
HIDDEN = frozenset("script style noscript template iframe object svg title select textarea annotation".split())
#: Elements around a page's text.
AROUND = frozenset("nav header footer aside form button dialog menu".split())
#: Elements that hold the text itself; their names tell what else the page has.
HOLDING = frozenset("html body main article".split())
#: Words in class, id or role that name a part around the text, unless they say that there is one or none.
NAMED = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])"
    r"(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|newsletter|"
    r"subscribe|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|share|social|related|comments?|comment-?list|"
    r"disqus|respond|replies|complementary|contentinfo|search|login|pagination|pager)(?=$|[\s_-])", re.I)
#: Names of a page's own header; those of an article's header say so.
HEADER = re.compile(r"(?:^|\s)(?:site-|top-)?header(?=$|\s)", re.I)
#: Elements of which an id names the subject, as in a section on related work.
TITLED = frozenset("h1 h2 h3 h4 h5 h6 section".split())
#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    "the of and to in is that it was for with as on are be this der die und das ist nicht ein eine zu den mit von für "
    "le la les des et est une dans que pour pas sur el los las una en por con no se".split())
#: Elements inside a line of text; every other one starts a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr "
                   "math semantics mrow mi mn mo ms mtext mspace msub msup msubsup mfrac msqrt mroot mover munder "
                   "munderover mtable mtr mtd mstyle mpadded".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Share of link text above which a block is a list of links, and characters of a block that can stand alone.
LINKS_HIGH, LENGTH_LOW = 0.5, 70
#: Characters of a shorter block that is text if it has at least this share of function words.
SENTENCE_LOW, DENSITY_HIGH = 45, 0.3

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?|[^<]+|<", re.S)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")


class Block(NamedTuple):
    """Text between two block elements, and what surrounds it."""

    text: str
    link_chars: int
    in_article: bool
    around: frozenset[int]                              # parts around the text that it is in
    bullets: int                                        # number of the bulleted list it is in, or 0


def blocks(html: str) -> list[Block]:
    """Cut a page into blocks of text in page order."""
    found: list[Block] = []
    parts: list[str] = []
    aside: list[str] = []                               # text of parts inside a line that are not its own
    unread: list[str] = []                              # such a part and the inline elements open in it
    depth = 0                                           # of the stack where that part began
    links = 0
    stack: list[tuple[str, bool, frozenset[int], int]] = []       # element, and the three below as they were before it
    article = False
    around: frozenset[int] = frozenset()                # the elements open here that hide what is in them
    hiding = 0
    holders: list[tuple[bool, frozenset[int]]] = []     # main and article elements, and what hides them
    bullets = lists = 0
    linked = 0
    at = 0

    def close() -> None:
        nonlocal links
        for held, beside in ((parts, around), (aside, around | {0})):
            text = _SPACE.sub(" ", unescape("".join(held))).strip() if held else ""
            if text:
                found.append(Block(text, links, article, beside, bullets))
                break
        parts.clear()
        aside.clear()
        links = 0

    while token := _TOKEN.match(html, at):
        at = token.end()
        name = token[2]
        if name is None:
            raw = token[0]
            if raw[:2] not in ("<!", "<?"):
                (aside if unread else parts).append(raw)
                links += len(raw) * (linked > 0 and not unread)
            continue
        name = name.lower()
        if name in INLINE:
            if name == "br":
                (aside if unread else parts).append("\n")
            elif name == "a":
                linked = 0 if token[1] else 1
            if name in unread and (token[1] or name == "a"):    # a link ends where the next one starts
                del unread[len(unread) - 1 - unread[::-1].index(name):]
            if not token[1] and name not in VOID and not token[3].endswith("/") and (
                    unread or NAMED.search(_named(token[3]))):
                depth = depth if unread else len(stack)
                unread.append(name)
            continue
        if name in HIDDEN and not token[1]:
            if not token[0].endswith("/>"):
                end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        close()
        if token[1]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    _, article, around, bullets = stack[i]
                    del stack[i:]
                    linked = 0
                    break
            if len(stack) < depth:
                unread.clear()                          # without an end tag it ends with the block around it
        elif name not in VOID and not token[3].endswith("/"):
            if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and stack and stack[-1][0] == name:
                _, article, around, bullets = stack.pop()       # their end tags may be left out
                if len(stack) < depth:
                    unread.clear()
            stack.append((name, article, around, bullets))
            if name in ("article", "main") and not article:
                holders.append((name == "main", around))
                article = True
            if _is_around(name, token[3], article):
                hiding += 1
                around |= {hiding}
            if name in ("ul", "ol"):
                lists += 1
                bullets = lists if name == "ul" else 0
    close()
    # Whatever contains the main element, or the only place that has an article, hides nothing.
    holding = [hidden for is_main, hidden in holders if is_main] or [hidden for _, hidden in holders]
    shown = min(holding, key=len, default=frozenset())
    return [b._replace(around=b.around - shown) for b in found]


def _named(attributes: str, titled: bool = False) -> str:
    """Class, id and role of an element; without an id that names the subject of a ``titled`` one."""
    if "=" not in attributes:
        return ""
    names = ((kind.lower(), a or b or c) for kind, a, b, c in _NAMES.findall(attributes))
    return " ".join(value for kind, value in names if not (titled and kind == "id" and re.search(r"[\s_-]", value)))


def _is_around(name: str, attributes: str, article: bool) -> bool:
    """Whether an element is a part around the text; a header inside an article is the article's own."""
    if name in AROUND:
        return not (name == "header" and article)
    if name in HOLDING:
        return False
    names = _named(attributes, name in TITLED)
    return bool(names) and bool(NAMED.search(names) or (not article and HEADER.search(names)))


def decide(block: Block, link_list: bool) -> bool | None:
    """First pass: text, not text, or too short to tell.  ``link_list``: it is in a bulleted list of links."""
    if block.around:
        return False
    if block.in_article and not link_list:
        return True
    if block.link_chars > LINKS_HIGH * len(block.text):
        return False
    if len(block.text) >= LENGTH_LOW:
        return True
    words = block.text.lower().split()
    common = sum(w in FUNCTION_WORDS for w in words)
    return True if len(block.text) >= SENTENCE_LOW and common >= DENSITY_HIGH * len(words) else None


def main_text(html: str) -> str:
    """Text blocks of a page, joined by an empty line."""
    found = blocks(html)
    chars, links = Counter(), Counter()
    for b in found:
        chars[b.bullets] += len(b.text)
        links[b.bullets] += b.link_chars
    first = [decide(b, b.bullets > 0 and links[b.bullets] > LINKS_HIGH * chars[b.bullets]) for b in found]
    n = len(found)
    # Distance to the nearest decided block of each kind on either side.
    near = {True: [n + 1] * n, False: [n + 1] * n}
    for order in (range(n), range(n - 1, -1, -1)):
        last = {True: None, False: None}
        label = None
        for i in order:
            if first[i] is not None:
                label = first[i]
                last[label] = i
            elif label is not None:
                near[label][i] = min(near[label][i], abs(i - last[label]))
    keep = [near[True][i] <= min(n, near[False][i]) if label is None else label for i, label in enumerate(first)]
    return "\n\n".join(b.text for b, kept in zip(found, keep, strict=True) if kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row's ``html``: ``(page_id, url, text)``.

    A null, empty or text-free page has an empty text.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, "html"):
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                   "text": pa.array([main_text(t.decode()) for t in texts], pa.string())})

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
