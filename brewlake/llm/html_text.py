"""Main text of web pages by line-block distribution.

Markup is stripped so that each block of the page becomes a line and the parts
that are never article text (menus, forms, scripts, adverts, comments, ...)
become blank lines.  The text lengths of a few neighbouring lines are summed;
over the page these sums surge where text begins and dive to nothing where it
ends.  The lines between such a pair of points are kept.

A page often marks its article; then all stretches inside the mark are kept and
nothing outside it.  Otherwise those stretches are kept that rise to a fair
share of the highest sum, so stray lines around the text fall away.  An advert in
the article cuts it into stretches too, so shorter ones stay if they stand in the
same element as the text that was kept.

A form, or a part with a name such as 'sidebar', can also wrap the article
itself.  So ``<main>`` counts wherever it stands, as does an ``<article>`` in a
form; the other text of a form, and an ``<article>`` in a part that is named so,
count if they are longer than the text outside.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Lines summed at each place, and the share of the highest sum that a stretch must reach.
WINDOW, SHARE = 3, 0.25

#: Elements whose content is never part of an article.
DROPPED = frozenset(
    "head title nav header footer aside form menu dialog button select option datalist fieldset label input textarea"
    " script style noscript template svg math canvas object iframe audio video map".split()
)
#: Elements whose content is read as characters up to their end tag, not as markup.
RAW = frozenset("script style title textarea iframe noscript".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stay inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements that a new block ends if they are still open.
ENDED_BY_BLOCK = frozenset(["p"])
#: Words in class, id and role that name a part around the article; 'with-sidebar' names one beside such a part.
AROUND = re.compile(
    r"(?:^|\s|(?<!with)(?<!without)(?<!\bhas)(?<!\bno)[_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|respond|disqus|cookies?|consent|gdpr|notice|popup|modal|"
    r"newsletter|subscribe|signup|login|sidebar|side-bar|menu|nav\w*|breadcrumbs?|footer|masthead|share|sharing|social|related|"
    r"recommended|widget|search|complementary|contentinfo|toolbar)(?:$|[\s_-])",
    re.I,
)
ATTRIBUTES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""",
    re.S,
)
ARTICLE = frozenset(["article", "main"])
#: Elements that are a piece of text, not a container of an article's pieces.
PIECES = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 hgroup header ul ol li dl dt dd blockquote pre figure figcaption table caption thead tbody tfoot tr th td details summary center address".split())
#: Whether an element's text is read: yes, only from an article inside it on, or not at all.
READ, ARTICLE_ONLY, UNREAD = range(3)


class Line(NamedTuple):
    text: str
    #: Whether it lies in a marked article.
    marked: bool
    #: 0, or the number of the part that may wrap the article: a form's above 0, others' below.
    wrapper: int
    #: Numbers of the container that it stands in, and of the container around that.
    container: int
    outer: int


def _around(attributes: str) -> bool:
    return any(AROUND.search(a or b or c) for a, b, c in ATTRIBUTES.findall(attributes))


def lines_of(page: str) -> list[Line]:
    """The page's lines, with empty ones for each part that is dropped."""
    lines, parts = [], []
    open_: list[tuple[str, int, bool, int, int, int]] = []  # name, what is read, inside an article, wrapper, container, the one around it
    outside = ("", READ, False, 0, 0, 0)
    names: Counter[str] = Counter()  # of the open elements
    at = wrappers = containers = 0

    def gap() -> None:
        lines.extend([Line("", *outside[2:])] * WINDOW)

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            line = Line(text, *(open_[-1] if open_ else outside)[2:])
            if lines and lines[-1].text and lines[-1].wrapper != line.wrapper:
                gap()
            lines.append(line)

    while at < len(page):
        found = MARKUP.search(page, at)
        dropped = open_[-1][1] if open_ else READ
        if not dropped:
            parts.append(page[at : found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        if not name:
            continue
        if found[1] or found[4]:  # an end tag closes all that is open inside its element
            if name in INLINE and not dropped:
                if open_ and open_[-1][0] == name:
                    names[open_.pop()[0]] -= 1
                continue
            if not dropped:
                end_line()
            closed = not names[name]  # an end tag without its element closes nothing
            while not closed:
                last = open_.pop()[0]
                names[last] -= 1
                closed = last == name
            continue
        attributes = found[3] or found[6] or ""
        if name == "br" and not dropped:
            parts.append(" ")
        if name not in INLINE and name != "br":
            if not dropped:
                end_line()
            if open_ and open_[-1][0] in ENDED_BY_BLOCK:
                names[open_.pop()[0]] -= 1
                dropped = open_[-1][1] if open_ else READ
        _, _, inside, wrapper, container, outer = open_[-1] if open_ else outside
        drop = dropped
        if name in ARTICLE:
            # A comment can be an article too: inside another, or by its name.
            if dropped == ARTICLE_ONLY and (name == "main" or not _around(attributes)) and not names["article"]:
                drop = READ
            if name == "main" or wrapper > 0:
                wrapper = 0
        elif name in DROPPED and name != "form" and not (name == "header" and inside):  # a header in an article holds its title
            drop = UNREAD
        elif not dropped and name not in {"html", "body"}:
            if _around(attributes):
                drop = ARTICLE_ONLY
                wrappers += 1
                wrapper = -wrappers
            elif name == "form":
                end_line()
                gap()
                wrappers += 1
                wrapper = wrappers
        if drop and not dropped:
            end_line()
            gap()
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            if not dropped and not drop:
                parts.append(page[at : end.start() if end else len(page)])
            at = end.end() if end else len(page)
        elif name not in VOID and not attributes.rstrip().endswith("/"):
            if name not in PIECES:
                containers += 1
                container, outer = containers, container
            names[name] += 1
            open_.append((name, drop, inside or name in ARTICLE, wrapper, container, outer))
    end_line()
    return lines


def without_wrappers(lines: list[Line]) -> tuple[list[Line], bool]:
    """``lines``, empty where they are not in the article's part of the page, and whether the article is marked."""
    marked = any(x.marked and not x.wrapper for x in lines)
    lengths = Counter({0: 0})
    for x in lines:
        if x.wrapper >= 0 and x.marked or not marked:
            lengths[x.wrapper] += len(x.text)
    kept = {0, max(lengths, key=lengths.get)}
    marked = any(x.marked and x.wrapper in kept for x in lines)
    return [x if x.wrapper in kept and x.marked >= marked else x._replace(text="") for x in lines], marked


def stretches(lengths: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int]]:
    """``(surge, dive, height)`` of each stretch of lines over which the window sums stay above nothing."""
    if not lengths.any():
        return []
    through = np.concatenate([[0], np.cumsum(lengths)])
    sums = through[np.minimum(np.arange(len(lengths)) + window, len(lengths))] - through[:-1]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], sums > 0, [0]])))
    return [(int(a), int(b), int(sums[a:b].max())) for a, b in edges.reshape(-1, 2)]


def article_stretches(lines: list[Line], share: float) -> list[tuple[int, int]]:
    """``(surge, dive)`` of the stretches that reach ``share`` of the highest sum or go on with the text of one that does."""
    found = stretches(np.array([len(x.text) for x in lines], np.int64))
    least = share * max((height for *_, height in found), default=0)
    if all(height >= least for *_, height in found):
        return [(a, b) for a, b, _ in found]
    # A container with a single line is a piece of text itself.
    sizes = Counter(c for x in lines if x.text for c in (x.container, x.outer))
    around = lambda x: x.outer if sizes[x.container] == 1 else x.container
    held: Counter[int] = Counter()
    for a, b, height in found:
        if height >= least:
            for x in lines[a:b]:
                held[around(x)] += len(x.text)
    return [(a, b) for a, b, height in found if height >= least or any(x.text and held[around(x)] >= least for x in lines[a:b])]


def main_text(page: str | None) -> str:
    """The main text of one page; its blocks are joined by a space."""
    lines, marked = without_wrappers(lines_of(page or ""))
    return " ".join(x.text for a, b in article_stretches(lines, 0.0 if marked else SHARE) for x in lines[a:b] if x.text)


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of every row of ``pages``.

    Character references are decoded and white space inside a block becomes one
    space.  A page that is null, empty or without text gives ''; cut-off markup
    is read as far as it goes.  Repeated rows get the same result, and columns
    other than ``page_id``, ``url`` and ``html`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py()) for p in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), batch.column(1).cast(pa.string()), texts], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
