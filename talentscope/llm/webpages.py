"""Main text of web pages by comparing pages of neighbouring addresses.

Pages are sorted by host and URL path. Marked-up structure settles most lines: an article
or main element is text, navigation, forms, adverts and the like are not. Two kinds of pages
are wrapped as a whole in what else holds no text: those that stand in one form, and those
whose article lies in an element named like a widget. The lines that
the markup leaves open are aligned with those of the pages before and after by their longest
common subsequence; what a page shares with its neighbour belongs to the site's template and
is deleted.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A range of addresses holds at least about this many pages, as those at its edge have only one neighbour.
RANGE_PAGES = 500
#: Elements whose content is never text of the page.
RAW = ("script", "style", "noscript", "template", "textarea", "title", "iframe", "svg")
#: Elements that hold no article text.
CHROME = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
#: Elements that don't begin a new line.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Classes, ids and roles that mark adverts, notices, menus and reader comments. Only whole names
#: count, with some usual beginnings and endings: "has-sidebar" describes a layout, not a sidebar.
CHROME_NAMES = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|top|bottom|cookie|post|social)[_-])?(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead"
    r"|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|share|sharing|sidebar"
    r"|social|sponsored|subscribe|toolbar|widget)"
    r"(?:[_-](?:area|banner|bar|box|buttons?|form|links?|list|menu|notice|posts?|section|slot))?(?:$|\s)",
    re.IGNORECASE,
)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(RAW) + r")\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|<[a-zA-Z/!][^>]*\Z",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


@dataclass
class PageLines:
    """A page's lines in order; `settled` tells which stand in an article or main element.

    `buried` has the lines of the longest article or main element inside an element that seems to hold no text.
    """

    text: list[str] = field(default_factory=list)
    settled: list[bool] = field(default_factory=list)
    buried: list[str] = field(default_factory=list)


def page_lines(source: str) -> PageLines:
    """Lines of a page without those that its markup shows to be no text.

    Each block element is a line, with character references decoded and white space made
    one space. Only if a page has an article or main element do lines count as settled.
    Forms hold text if there is more of it in them than in the rest of the page.
    """
    parts: list[str] = []
    shown: list[tuple[str, bool, bool]] = []
    buried: dict[int, list[str]] = {}
    stack: list[tuple[str, bool]] = []
    chrome = forms = article = articles = 0
    around = 0, 0  # chrome and forms that the outermost open article stands in

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and not chrome:
            shown.append((text, article > 0, forms > 0))
        if text and article and (chrome or forms) and (chrome, forms) == around:
            buried.setdefault(articles, []).append(text)

    at = 0
    for token in _TOKEN.finditer(source):
        parts.append(source[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            end_line()
        if name in VOID or token["rest"].endswith("/"):
            continue
        if not token["close"]:
            names = " ".join("".join(found) for found in _NAMES.findall(token["rest"]))
            is_text = name in ("article", "main")
            hidden = not is_text and name != "body" and (name in CHROME or (name == "header" and not article) or bool(CHROME_NAMES.search(names)))
            if hidden and name in INLINE:
                end_line()
            stack.append((name, hidden))
            if name == "form":
                forms += 1
            else:
                chrome += hidden
            if is_text and not article:
                articles, around = articles + 1, (chrome, forms)
            article += is_text
        elif any(name == opened for opened, _ in stack):
            while True:
                opened, hidden = stack.pop()
                if hidden and opened in INLINE:
                    end_line()
                if opened == "form":
                    forms -= 1
                else:
                    chrome -= hidden
                article -= opened in ("article", "main")
                if opened == name:
                    break
    parts.append(source[at:])
    end_line()
    in_forms = sum(len(text) for text, _, in_form in shown if in_form)
    whole = in_forms > sum(len(text) for text, _, in_form in shown if not in_form)
    kept = [(text, settled) for text, settled, in_form in shown if whole or not in_form]
    longest = max(buried.values(), key=lambda texts: sum(map(len, texts)), default=[])
    return PageLines([text for text, _ in kept], [settled for _, settled in kept], longest)


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in a of a longest common subsequence of a and b."""
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if a[i] == b[j] else max(best[i + 1][j], best[i][j + 1])
    found, i, j = set(), 0, 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            found.add(i)
            i, j = i + 1, j + 1
        elif best[i + 1][j] >= best[i][j + 1]:
            i += 1
        else:
            j += 1
    return found


def main_text(page: PageLines, neighbours: list[PageLines]) -> str:
    """The settled lines, or, if a page has none, its open lines less those shared with a neighbour.

    A buried article stands in for open lines if it is longer than what is left of them.
    """
    if any(page.settled):
        return "\n".join(text for text, settled in zip(page.text, page.settled, strict=True) if settled)
    shared = set().union(*(common_lines(page.text, other.text) for other in neighbours if other.text != page.text))
    return max("\n".join(text for i, text in enumerate(page.text) if i not in shared), "\n".join(page.buried), key=len)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page, from its whole HTML.

    A null page is empty. Pages without a readable address sort first. Pages are compared
    with their neighbours of the same host, within one task's range of addresses; copies of
    a page don't count as neighbours. Rows that repeat are separate pages.

    Returns page_id, url, text and n_chars (code points of the text).
    """
    address = r"^\s*[\w+.-]+://([^/?#]*)([^?#]*)"
    placed = pages.select(
        "page_id", "url", "html",
        F.coalesce(F.lower(F.regexp_extract("url", address, 1)), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract("url", address, 2), F.lit("")).alias("path"),
    )
    order = ["host", "path", "page_id"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: tuple | None = None
        waiting: tuple | None = None
        for batch in batches:
            out = []
            for row in batch.select(["page_id", "url", "html", "host"]).to_pylist():
                now = row, page_lines(row["html"] or "")
                if waiting:
                    out.append(finished(before, waiting, now))
                    before = waiting
                waiting = now
            yield pa.RecordBatch.from_pylist(out, schema=result)
        if waiting:
            yield pa.RecordBatch.from_pylist([finished(before, waiting, None)], schema=result)

    def finished(before: tuple | None, page: tuple, after: tuple | None) -> dict:
        row, lines = page
        near = [other[1] for other in (before, after) if other and other[0]["host"] == row["host"]]
        text = main_text(lines, near)
        return {"page_id": row["page_id"], "url": row["url"], "text": text, "n_chars": len(text)}

    result = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])
    blocks = min(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), pages.count() // RANGE_PAGES + 1)
    return (
        placed.repartitionByRange(blocks, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")
    )
