"""Main text of web pages through wrappers inferred per host.

Pages of one host come from the same templates. Each page's token stream is cut into blocks of text, each in the slot
that its open tags name. Aligning the streams of all pages of a host by slot gives the host's wrapper: slots that only
some pages fill are optional groups, slots that a page fills several times are repeated groups, and no alternatives are
kept. A text that stands in the same slot on nearly all pages, whatever else they say, belongs to the template; texts
that differ are content. A page's main text is the content of its own article or main element, if it has one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.joins import broadcast_if_small
from orderlens.session import materialize

# A quotation mark without a partner does not keep its tag open, so every search ends at the next ">".
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*(?:"[^"]*"|'[^']*')?)*+)>|<[!?][^>]*>""", re.S
)
UNFINISHED = re.compile(r"<[a-zA-Z/!?]")
NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is not markup, and elements without an end tag.
RAW = {"script", "style", "textarea", "noscript", "template", "iframe", "title", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on inside a line of text; all others end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# A start tag that closes an open element of the same group, up to the given containers.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table", "thead", "tbody", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
# Block elements end an open paragraph.
ENDS_PARAGRAPH = set(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p "
    "pre section table ul".split()
)
NOT_ARTICLE = set("nav header footer aside form script style head title noscript template iframe button select menu dialog svg".split())
FURNITURE = re.compile(
    r"(^|[\s_-])(ad|ads|advert\w*|adsense|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumb\w*|header|masthead|footer|"
    r"side-?bar|widget|related|recommended|share|sharing|social|cookie\w*|consent|notice|alert|popup|modal|newsletter|subscribe|"
    r"signup|login|search|comment\w*|disqus|replies|respond)($|[\s_-])",
    re.I,
)
# Their class may mention furniture that they only contain.
KEPT_WHOLE = {"html", "body", "article", "main"}


# Browsers nest elements this deep at most; deeper ones count as part of the last.
MAX_DEPTH = 512


class Place(NamedTuple):
    """Where a text stands: the tags open around it, and what they say about it."""

    slot: str = ""
    article: bool = False
    main: bool = False
    barred: bool = False
    # Inside an element named like furniture: anywhere, within the article element, within the main element.
    named: bool = False
    named_in_article: bool = False
    named_in_main: bool = False

    def inside(self, tag: str, named: bool) -> Place:
        return Place(
            f"{self.slot}/{tag}",
            self.article or tag == "article",
            self.main or tag == "main",
            self.barred or (tag in NOT_ARTICLE and not named),
            self.named or named,
            self.named_in_article or (self.article and named),
            self.named_in_main or (self.main and named),
        )

    def container(self) -> str:
        return "article" if self.article else "main" if self.main else ""

    def can_hold_article(self) -> bool:
        """Never under menus, headers, footers, side bars, notices, adverts, forms and comments.

        An element that only its name makes furniture may still hold the article or main element.
        """
        inner = self.named_in_article if self.article else self.named_in_main if self.main else self.named
        return not self.barred and not inner


def text_runs(page: str) -> Iterator[tuple[Place, str, bool]]:
    """(place, raw text, whether a new block begins) of every text between tags.

    Unclosed and stray tags are tolerated. A tag that the page's end cuts off is no text.
    """
    open_tags: list[str] = []
    places = [Place()]
    opened: Counter[str] = Counter()
    too_deep: Counter[str] = Counter()
    steps: dict[tuple[str, str, bool], Place] = {}
    at, new_block, last = 0, True, page.rfind(">") + 1

    def close(index: int) -> None:
        opened.subtract(open_tags[index:])
        del open_tags[index:], places[index + 1 :]

    def close_last(tag: str) -> None:
        close(len(open_tags) - 1 - open_tags[::-1].index(tag))

    while True:
        token = TOKEN.search(page, at, last) if at < last else None
        if token:
            stop = token.start()
        else:
            cut = UNFINISHED.search(page, max(at, last))
            stop = cut.start() if cut else len(page)
        if stop > at:
            yield places[-1], page[at:stop], new_block
            new_block = False
        if not token:
            return
        at = token.end()
        if not token[2]:
            if token[0].startswith("<!--") and not token[0].endswith("-->"):
                return
            continue
        tag = token[2].lower()
        if tag not in INLINE:
            new_block = True
        if token[1]:
            if too_deep[tag] > 0:
                too_deep[tag] -= 1
            elif opened[tag]:
                close_last(tag)
            continue
        if tag in ENDS_PARAGRAPH and opened["p"]:
            close_last("p")
        if tag in CLOSES:
            same, containers = CLOSES[tag]
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i] in containers:
                    break
                if open_tags[i] in same:
                    close(i)
                    break
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            continue
        if len(open_tags) >= MAX_DEPTH:
            too_deep[tag] += 1
            continue
        names = " ".join(a or b or c for a, b, c in NAME.findall(token[3])) if token[3] else ""
        step = (places[-1].slot, tag, tag not in KEPT_WHOLE and FURNITURE.search(names) is not None)
        # A slot does not tell named elements from others, so only unnamed surroundings are remembered.
        place = steps.get(step) if not places[-1].named else None
        if place is None:
            place = places[-1].inside(tag, step[2])
            if not places[-1].named:
                steps[step] = place
        open_tags.append(tag)
        opened[tag] += 1
        places.append(place)


def article_blocks(page: str | None) -> list[tuple[str, str]]:
    """(slot, text) of the blocks in the page's article element, or else in its main element, or else anywhere.

    Article and main elements inside an element named like furniture count only if the page has no other article
    element with text, and they hold more text than the rest: a page's frame may be named after its side bar, but
    lists of related articles are named so too.
    """
    runs = list(text_runs(page or ""))
    sizes: Counter[tuple[bool, str]] = Counter()
    for place, text, _ in runs:
        if place.can_hold_article() and not text.isspace():
            sizes[place.named, place.container()] += len(text)

    def innermost(named: bool) -> tuple[bool, str]:
        return next(((named, c) for c in ("article", "main") if sizes[named, c]), (named, ""))

    plain, framed = innermost(False), innermost(True)
    chosen = framed if sizes[framed] > sizes[plain] and plain[1] != "article" else plain
    blocks: list[tuple[str, list[str]]] = []
    fresh = True
    for place, text, new_block in runs:
        fresh = fresh or new_block
        if place.can_hold_article() and (place.named, place.container()) == chosen:
            if fresh:
                blocks.append((place.slot, []))
                fresh = False
            blocks[-1][1].append(text)
        else:
            fresh = True
    lines = ((slot, " ".join(html.unescape("".join(parts)).split())) for slot, parts in blocks)
    return [(slot, line) for slot, line in lines if line]


def text_code(slot: str, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{slot} {text}".encode("utf-8", "surrogatepass")) >> 1


def host_of(url: Column) -> Column:
    """The URL's host in lower case; empty for a null or relative URL."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1), F.lit("")))


# Odd multipliers that tell the places of five neighbouring words apart.
WINDOW = [np.uint64(2 * 0x9E3779B97F4A7C15 * i % 2**64 + 1) for i in range(1, 6)]


def block_keys(texts: list[str]) -> list[int]:
    """The smallest hash of five neighbouring words that begin in each text; near copies mostly agree in it.

    The texts follow each other, and none is empty.
    """
    words = [text.encode("utf-8", "surrogatepass").split() or [b""] for text in texts]
    sizes = [len(w) for w in words]
    n = sum(sizes)
    codes = np.zeros(n + len(WINDOW) - 1, dtype=np.uint64)
    codes[:n] = np.fromiter((xxhash.xxh3_64_intdigest(w) for own in words for w in own), dtype=np.uint64, count=n)
    windows = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(WINDOW):
        windows += codes[i : i + n] * factor
        windows ^= windows >> np.uint64(29)
    starts = np.cumsum([0, *sizes[:-1]])
    return (np.minimum.reduceat(windows, starts) >> np.uint64(1)).tolist()


# A text belongs to the template if at least so many different pages hold it, ...
TEMPLATE_PAGES = 10
# ... on so large a share of the pages that fill its slot, and of all pages of the host, ...
SLOT_SHARE, HOST_SHARE = 0.8, 0.5
# ... and so large a share of these pages differ in the rest of their text. Copies of one article don't.
DIFFERENT_SHARE = 1 / 3


def infer_wrappers(pages: DataFrame, host: str, page: str) -> DataFrame:
    """The wrapper of every host: a row (host, slot, optional, repeated, template) for each slot of its articles.

    ``template`` lists the codes of the texts that belong to the template. It holds at most two texts for each
    text that an average page has in the slot. Streams are aligned by a shuffle on slot and text, so no host, however large, is
    gathered in one task.
    """

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[tuple] = []
            for name, text in zip(batch["host"], batch["page"]):
                blocks = article_blocks(text)
                rows.append((name, None, None, None, 0))
                rows += [(name, slot, None, None, n) for slot, n in Counter(slot for slot, _ in blocks).items()]
                # A text is set beside the rest of its page: the smallest key of the other texts.
                keys = dict(zip(blocks, block_keys([t for _, t in blocks]))) if blocks else {}
                least = sorted(set(keys.values()))[:2] + [0, 0]
                rows += [(name, slot, text_code(slot, t), least[key == least[0]], 0) for (slot, t), key in keys.items()]
            yield pd.DataFrame(rows, columns=["host", "slot", "text", "rest", "n"], dtype=object)

    rows = pages.select(F.col(host).alias("host"), F.col(page).alias("page"))
    found = rows.mapInPandas(aligned, "host string, slot string, text long, rest long, n long")
    by_rest = found.groupBy("host", "slot", "text", "rest").agg(F.count(F.lit(1)).alias("pages"), F.max("n").alias("n"))
    counts = by_rest.groupBy("host", "slot", "text").agg(
        F.sum("pages").alias("pages"), F.count(F.lit(1)).alias("different"), F.max("n").alias("n")
    )
    shared = (F.col("different") >= TEMPLATE_PAGES) & (F.col("different") >= DIFFERENT_SHARE * F.col("pages"))
    counts = materialize(counts.where(F.col("text").isNull() | shared))
    hosts = counts.where("slot is null").select("host", F.col("pages").alias("host_pages"))
    slots = counts.where("slot is not null and text is null").select("host", "slot", F.col("pages").alias("slot_pages"), "n")
    slots = slots.join(broadcast_if_small(hosts), "host")
    texts = counts.where("text is not null").select("host", "slot", "text", "pages").join(broadcast_if_small(slots), ["host", "slot"])
    common = (F.col("pages") >= SLOT_SHARE * F.col("slot_pages")) & (F.col("pages") >= HOST_SHARE * F.col("host_pages"))
    template = texts.where(common).groupBy("host", "slot").agg(F.sort_array(F.collect_list("text")).alias("template"))
    return slots.join(template, ["host", "slot"], "left").select(
        "host",
        "slot",
        (F.col("slot_pages") < F.col("host_pages")).alias("optional"),
        (F.col("n") > 1).alias("repeated"),
        F.coalesce("template", F.array().cast("array<long>")).alias("template"),
    )


def extract_main_text(pages: DataFrame, url: str, page: str, output: str = "text") -> DataFrame:
    """Add ``output``, the main text, to every page; all rows and columns stay.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined by
    line feeds. A null, empty or text-free page gives an empty text. Pages without a host come from unrelated
    sites, so they share no template.
    """
    hosted = pages.withColumn("_host", host_of(F.col(url)))
    wrappers = infer_wrappers(hosted.where("_host != ''"), "_host", page).where(F.size("template") > 0)
    templates = materialize(wrappers.groupBy(F.col("host").alias("_host")).agg(F.flatten(F.collect_list("template")).alias("_template")))

    @F.pandas_udf("string")
    def main_text(texts: pd.Series, templates: pd.Series) -> pd.Series:
        found = []
        for text, template in zip(texts, templates):
            blocks = article_blocks(text)
            if template is not None and len(template):
                known = set(template)
                blocks = [(slot, line) for slot, line in blocks if text_code(slot, line) not in known]
            found.append("\n".join(line for _, line in blocks))
        return pd.Series(found, dtype=object)

    joined = hosted.join(broadcast_if_small(templates), "_host", "left")
    return joined.withColumn(output, main_text(F.col(page), F.col("_template"))).drop("_host", "_template")
