"""The main text of web pages, found by rules for their blocks.

A page is cut into blocks at its block elements.  A first pass decides the clear cases
by three measures: long blocks with many stop words are text, blocks that are mostly
links are not, and nor is what a page itself marks as menu, advert, comment and the
like.  In a second pass, the blocks left over, most of them short, take the label of
the nearest decided block, where blocks of the same element are nearest.
"""

from __future__ import annotations

import html as references
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Blocks of fewer characters are too short to be judged alone.
SHORT = 70
#: A long block is text from this share of stop words on.
STOP_SHARE = 0.2
#: A block is a list of links from this share of linked characters on.
LINK_SHARE = 0.4

#: Frequent words of each language.
STOP_WORDS = {
    "en": "a an and are as at be but by for from had has have he in is it not of on or she that the their they this to was were which who will with you",
    "de": "aber als auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im in ist mit nicht sich sie sind und von war wie zu",
    "fr": "au aux avec ce dans de des du elle en est et il ils je la le les mais ne nous ou par pas plus pour que qui se son sur un une vous",
    "es": "al como con de del el ella en era es esta este la las lo los más no o para pero por que se ser sin su sus un una y ya",
}
_LANGS = list(STOP_WORDS)
_STOP: dict[str, list[int]] = {}
for _number, _lang in enumerate(_LANGS):
    for _word in STOP_WORDS[_lang].split():
        _STOP.setdefault(_word, []).append(_number)

#: Elements whose content is never text of the page.
SKIPPED = set("script style noscript template title textarea select button iframe object svg math canvas audio video".split())
#: Elements that begin and end a block, and may hold others.
HOLDERS = set(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header html main menu nav ol section table tbody td tfoot thead tr ul".split()
)
#: Elements that only begin and end a block.
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
BREAKS = HEADINGS | set("address caption dd dt figcaption hr legend li option p pre summary th".split())
#: Elements, and words in the names of classes, ids and roles, that mark what isn't the article.
MARKED_ELEMENTS = set("nav aside footer form menu dialog head".split())
MARKED_NAMES = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar aside complementary footer contentinfo masthead
    ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice
    notification alert popup modal overlay newsletter subscribe subscription signup login search share sharing social related
    recommended teaser widget toolbar form""".split()
)
ARTICLE_NAMES = set("article post entry story content".split())
COMMENT_NAMES = set("comment comments commentlist disqus reply replies respond discussion".split())
#: Words that turn a mark into its opposite or into a remark on the layout.
_LAYOUT = {"no", "has", "with", "without", "wrapper", "container", "layout"}

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_NAMES = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\shidden(?=[\s>=/])|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
_HREF = re.compile(r"\shref\s*=", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LETTERS = re.compile(r"[^\W\d_]+")


class Holder(NamedTuple):
    """An open element: ``mark`` is "" or why its content isn't the article's."""

    number: int
    element: str
    mark: str
    article: bool


class Block(NamedTuple):
    """A run of text between block elements, with the elements that hold it."""

    text: str
    linked: int
    path: tuple[int, ...]
    marked: bool
    article: bool
    heading: bool


def _mark(element: str, attributes: str, outer: Holder) -> str:
    """What an element is marked as: "comment", "other" or ""."""
    if _HIDDEN.search(attributes):
        return "other"
    found = ""
    for match in _NAMES.finditer(attributes) if "=" in attributes else ():
        for name in (match[1] or match[2] or match[3] or "").split():
            parts = {part.lower() for part in _NAME_PART.findall(name)}
            if parts & COMMENT_NAMES and not parts & _LAYOUT:
                return "comment"
            header = "header" in parts and not outer.article and not parts & ARTICLE_NAMES
            if (header or parts & MARKED_NAMES) and not parts & _LAYOUT:
                found = "other"
    if element in ("html", "body", "main", "article"):
        return ""  # names there describe the whole page
    # A header within the article holds its title.
    return "other" if element in MARKED_ELEMENTS or element == "header" and not outer.article else found


def blocks_of(page: str) -> list[Block]:
    """Cut a page into its non-empty blocks, in order."""
    found: list[Block] = []
    open_holders = [Holder(0, "", "", False)]
    parts: list[tuple[str, bool]] = []
    link = 0  # how many elements were open where the link began
    heading = marked = False  # of the block that is open
    at, number = 0, 0

    def close() -> None:
        nonlocal heading, marked
        text = " ".join("".join(part for part, _ in parts).split())
        if text:
            own = open_holders[-1]
            linked = sum(len("".join(part.split())) for part, inside in parts if inside)
            found.append(Block(text, linked, tuple(h.number for h in open_holders), marked or own.mark != "", own.article, heading))
        heading = marked = False
        parts.clear()

    def say(text: str) -> None:
        if text:
            parts.append((references.unescape(text) if "&" in text else text, link > 0))

    while token := _TOKEN.search(page, at):
        say(page[at : token.start()])
        at, element = token.end(), (token[2] or "").lower()
        if not element:
            if token[0].startswith("<![CDATA["):
                say(token[0][9:].removesuffix("]]>"))
        elif token[1]:
            if element == "a":
                link = 0
            elif element in BREAKS:
                close()
            elif element in HOLDERS and any(h.element == element for h in open_holders):
                close()
                while open_holders.pop().element != element:
                    pass
                link = link if link <= len(open_holders) else 0
        elif element in SKIPPED:
            end = re.compile(rf"</{element}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif element == "a":
            link = len(open_holders) if _HREF.search(token[3]) else 0
        elif element == "br":
            say(" ")
        elif element in BREAKS:
            close()
            heading, marked = element in HEADINGS, _mark(element, token[3], open_holders[-1]) != ""
        elif element in HOLDERS:
            close()
            outer, number = open_holders[-1], number + 1
            own = _mark(element, token[3], outer)
            article = outer.article or element in ("article", "main")
            # An article ends an advert or notice that was never closed, but comments are articles too.
            kept = "" if element in ("article", "main") and outer.element in ("div", "section") and outer.mark == "other" else outer.mark
            open_holders.append(Holder(number, element, own or kept, article))
    say(page[at:])
    close()
    return found


def _stop_counts(text: str) -> tuple[int, list[int]]:
    words, counts = _LETTERS.findall(text.lower()), [0] * len(_LANGS)
    for word in words:
        for lang in _STOP.get(word, ()):
            counts[lang] += 1
    return len(words), counts


def decide(blocks: list[Block]) -> list[bool | None]:
    """The first pass: True for text, False for anything else, None if unclear."""
    counted = [(0, [0] * len(_LANGS)) if b.marked else _stop_counts(b.text) for b in blocks]
    totals = [sum(counts[lang] for _, counts in counted) for lang in range(len(_LANGS))]
    lang = totals.index(max(totals)) if blocks else 0
    # A language without a list here: length and links decide alone.
    known = totals[lang] >= 0.05 * sum(words for words, _ in counted) if blocks else True
    labels: list[bool | None] = []
    for block, (words, counts) in zip(blocks, counted):
        characters = len(block.text) - block.text.count(" ")
        if block.marked or block.linked >= LINK_SHARE * characters or (block.text.startswith("©") and not block.article):
            labels.append(False)
        else:
            dense = not known or counts[lang] >= STOP_SHARE * words
            labels.append(True if dense and len(block.text) >= SHORT else None)
    return labels


def _shared(a: Block, b: Block) -> int:
    """How many elements hold both blocks."""
    count = 0
    for x, y in zip(a.path, b.path):
        if x != y:
            break
        count += 1
    return count


def inherit(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """The second pass: unclear blocks follow the nearest decided block before or after
    them.  What the page marks as its article counts as text if nothing in it is decided,
    and so do all unclear blocks of a page where no text was found."""
    if True not in labels:
        inside = any(b.article and not b.marked for b in blocks)
        return [label is None and (b.article or not inside) for b, label in zip(blocks, labels)]
    sides: list[list[int | None]] = []
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last, nearest = None, [None] * len(blocks)
        for i in order:
            nearest[i] = last
            # Marked parts within the article, such as an advert, say nothing about the text around them.
            if labels[i] is not None and not (blocks[i].marked and blocks[i].article):
                last = i
        sides.append(nearest)
    result = []
    for i, (label, before, after) in enumerate(zip(labels, *sides)):
        if label is None:
            # Between equals, a heading goes with what follows it and other blocks aren't text.
            near = []
            for j in (before, after):
                if j is not None:
                    preferred = j > i if blocks[i].heading else not labels[j]
                    near.append((_shared(blocks[i], blocks[j]), -abs(i - j), preferred, labels[j]))
            label = max(near)[-1]
            if blocks[i].article and not any(blocks[j].article for j in (before, after) if j is not None):
                label = True
        result.append(label)
    return result


def main_text(page: str | None) -> str:
    """The text blocks of a page, one a line; empty for a null or empty page."""
    blocks = blocks_of(page or "")
    return "\n".join(b.text for b, kept in zip(blocks, inherit(blocks, decide(blocks))) if kept)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the column ``html`` by the page's main ``text`` and its length ``n_chars``.

    One row per page, repeated pages included; a null or empty page, or one without
    text, has an empty text, and an empty table gives no rows.  Other columns are kept,
    but for those named like the new ones.
    """
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    schema = T.StructType([*(pages.schema[c] for c in kept), T.StructField("text", T.StringType())])

    def run(batches):
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
                texts = [main_text(page) for page in part.column(len(kept)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], pa.array(texts, pa.string())], schema.names)

    source = pages.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{html}`").alias("\0html"))
    return source.mapInArrow(run, schema).withColumn("n_chars", F.length("text").cast("long"))
