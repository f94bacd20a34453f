"""Main text of web pages by tag-path ratios.

A page is read as a sequence of text blocks, each with the path of block-level
tags that leads to it.  For every path, the mean text length and the mean
number of punctuation marks of its blocks are its two ratios.  Both are
smoothed over the blocks in page order and fused; paths that stay far below
the strongest one are dropped.  Menus, footers and other parts that their tags
or roles declare not to be the article never enter the ratios, unless an article
is declared inside.  Forms, and parts with a name such as "sidebar", weigh less than
what is around them; a wrapper of the whole text loses nothing.  Within an article
that the page declares, the ratios decide on such parts alone; all else is kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_SHARE = 0.15    # of the strongest path's fused ratio
OUTSIDE = 0.2         # weight of paths outside the article that a page declares
DOUBTFUL = 0.05       # weight of a part that its name, or a form, sets apart from the text around it

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL)
ATTRIBUTE = re.compile(r"([\w:-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))|(?<=\s)(hidden)\b")
PUNCTUATION = re.compile(r"[.,;:!?…、。，]")
NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")

# Elements whose text is data, not content.
RAW = frozenset("script style textarea title noscript template iframe svg math xmp noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search "
    "section select summary table tbody td tfoot th thead tr ul".split())
# A start tag of a key ends an open element of its values, unless one of the last set lies between.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table select article section div main body".split())
# Parts of a page that are not its article, by tag, by role and by words in class names and ids.
ASIDE_TAGS = frozenset("nav aside footer head menu dialog select button search".split())
ASIDE_ROLES = frozenset("navigation banner complementary contentinfo dialog alertdialog alert search menu menubar toolbar status".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "promotion recommended related replies reply respond share sharing sidebar social sponsor sponsored subscribe subscription "
    "toolbar widget".split())
# Words that stand beside them in names of such parts, as in "related-posts"; with any other word a name says something else.
PLAIN_NAMES = frozenset(
    "area bar block body bottom box button buttons container content form group holder inner item items left link links list "
    "message outer panel post posts row right section signup site slot top unit wrap wrapper".split())
ARTICLE_ROLES = frozenset("main article".split())


# How a part stands to the article.
CONTENT, DOUBT, ASIDE, HIDDEN = range(4)


def _is_aside(name: str) -> bool:
    words = {word.lower() for word in NAME_PARTS.findall(name)}
    return not words.isdisjoint(ASIDE_NAMES) and words <= ASIDE_NAMES | PLAIN_NAMES


def _standing(tag: str, attributes: str, in_article: bool) -> int:
    standing = ASIDE if tag in ASIDE_TAGS or tag == "header" and not in_article else DOUBT if tag == "form" else CONTENT
    for name, *values in ATTRIBUTE.findall(attributes):
        value = values[0] or values[1] or values[2]
        if values[3] or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return HIDDEN
        if name == "role" and value.lower() in ASIDE_ROLES:
            standing = ASIDE
        elif name in ("class", "id") and tag not in ("body", "html", "article", "main") \
                and any(map(_is_aside, value.split())):
            standing = max(standing, DOUBT)
    return standing


def text_blocks(page: str) -> list[tuple[str, str, bool, int]]:
    """(path, text, inside a declared article, doubtful parts around it) of every block that may be content, in page order."""
    found: list[tuple[str, str, bool, int]] = []
    open_tags: list[tuple[str, int, bool, int]] = []   # tag, standing, within an article, doubtful parts so far
    parts: list[str] = []

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                article, doubts = open_tags[-1][2:] if open_tags else (False, 0)
                found.append(("/".join([*(t for t, *_ in open_tags), str(doubts)]), text, article, doubts))

    place = 0
    while True:
        match = MARKUP.search(page, place)
        if not (open_tags and open_tags[-1][1] >= ASIDE):
            parts.append(page[place:match.start() if match else len(page)])
        if match is None:
            break
        place = match.end()
        tag = (match[2] or match[5] or "").lower()
        closing, attributes = match[1] or match[4], match[3] or match[6] or ""
        if not tag:
            continue
        if tag in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*[^>]*>", re.IGNORECASE).search(page, place)
                place = end.end() if end else len(page)
            continue
        if tag not in BLOCKS:
            if tag == "br":
                parts.append(" ")
            # Inline elements don't end a block, unless they are declared not to be content.
            if tag in VOID or not (any(t == tag for t, *_ in open_tags) if closing
                                   else attributes and _standing(tag, attributes, True) or tag in ASIDE_TAGS):
                continue
        end_block()
        if closing:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == tag:
                    del open_tags[i:]
                    break
            continue
        if tag in BLOCKS and open_tags and open_tags[-1][0] == "p":
            open_tags.pop()
        ends = ENDED_BY.get(tag, ())
        for i in range(len(open_tags) - 1, -1, -1):
            if open_tags[i][0] in ends:
                del open_tags[i:]
                break
            if open_tags[i][0] in SCOPES:
                break
        if tag in VOID:
            continue
        around, within, doubts = open_tags[-1][1:] if open_tags else (CONTENT, False, 0)
        declared = tag in ("article", "main") or "role" in attributes and any(
            n == "role" and (a or b or c) in ARTICLE_ROLES for n, a, b, c, _ in ATTRIBUTE.findall(attributes))
        standing = _standing(tag, attributes, within or declared)
        doubts += standing == DOUBT
        if declared and not within and around == ASIDE:
            around, doubts = CONTENT, doubts + 1
        open_tags.append((tag, max(around, standing), within or bool(declared), doubts))
    end_block()
    return found


def _smooth(values: np.ndarray) -> np.ndarray:
    wide = np.concatenate([values[:1], values, values[-1:]])
    return (wide[:-2] + 2 * wide[1:-1] + wide[2:]) / 4


def main_text(page: str | None) -> str:
    """The article of a page, its blocks in page order joined by an empty line; '' if there is none."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    paths, which = np.unique([p for p, *_ in blocks], return_inverse=True)
    count = np.bincount(which)
    sizes = np.array([len(t) for _, t, *_ in blocks])
    length = np.bincount(which, sizes) / count
    marks = np.bincount(which, [len(PUNCTUATION.findall(t)) for _, t, *_ in blocks]) / count
    fused = np.sqrt(_smooth(length[which]) * _smooth(1 + marks[which]))
    inside = np.array([i for _, _, i, _ in blocks])
    doubts = np.array([d for *_, d in blocks])
    # Doubts count from the level that holds a fair share of the text: those around all of it say nothing.
    most = inside if inside.any() else np.ones(len(blocks), bool)
    held = np.cumsum(np.bincount(doubts[most], sizes[most]))
    doubts = np.maximum(doubts - np.argmax(held >= LEAST_SHARE * held[-1]), 0)
    fused = fused * DOUBTFUL ** doubts
    if inside.any():
        fused = np.where(inside, fused, fused * OUTSIDE)
    strength = np.zeros(len(paths))
    np.maximum.at(strength, which, fused)
    kept = strength >= LEAST_SHARE * strength.max()
    return "\n\n".join(text for (_, text, *_), keep in zip(blocks, kept[which] | inside & (doubts == 0)) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                         [*batch.schema.names[:-1], "text"])


def extract_text(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """The columns ``keep`` of every row of ``pages``, and ``text``, its main text.

    A null or empty page, and one without content, has the text ''.  Character
    references are decoded, white space within a block becomes one space, and
    blocks are joined by an empty line.  Pages are read whole, however long and
    however badly nested.
    """
    rows = pages.select(*keep, F.col(html_col).cast("string").alias("html"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(_extract, f"{schema}, text string")
