"""The main text of web pages by wrapper induction.

Pages of one host share a template.  Their trees are aligned with the host's
largest one by simple tree matching, runs of like siblings counting as one slot.
A text that stands in the same slot on nearly all different pages of the host is
template.  The smallest container around the slots whose text varies is where
the host keeps its articles.  Menus, footers, forms, adverts, comments and the
like are left out by their tags and class names, since their text may vary too.

Pages are parsed twice: for an outline of slots and hashes of texts, which Spark
counts over all pages of a host, and for the text itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.llm.frames import read_table, stored

SHARE = 0.9  # of a host's different pages with the same text: template
LEAST_PAGES = 8  # different pages that a template text must be seen on
USUAL = 0.5  # texts a page in a slot, for it to count as a place of the article

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("html body main article section div form table tbody tr td center".split())
NOT_TEXT = frozenset("head script style noscript template nav footer aside button select textarea iframe object svg canvas dialog menu".split())
NOISE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|banner|promo\w*|cookies?|consent|notice|popup|modal|alert|newsletter|subscribe|menu|nav|navbar|"
    r"navigation|breadcrumbs?|pagination|pager|sidebar|widget|comments?|replies|disqus|respond|share|sharing|social|related|recommended|footer|masthead)(?:$|[\s_-])", re.I)
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
CLOSED_BY = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
SCOPES = frozenset("html body article section div ul ol dl table td th nav aside main form header footer blockquote".split())
MOST_DEEP, MOST_SLOTS = 100, 60  # deeper elements and further siblings share slots for the alignment; their text is kept


class Page(HTMLParser):
    """Slots (tag, parent) of a page, and its text pieces (slot, block, in a link, text).

    Text in forms and under class names of ``NOISE`` is left out, unless such an
    element is the article or holds the headline, and has most of the page's text.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.slots, self.below = [("", -1)], [[]]
        self.open = [("", 0, False, False, ())]  # tag, slot, left out, in a link, marks
        self.found, self.block = [], 0
        self.holds_article = []  # for each mark
        self.feed(html)
        self.close()
        sizes, total = [0] * len(self.holds_article), 0
        for _, _, link, text, marks in self.found:
            size = 0 if link else len(text.strip())
            total += size
            for m in marks:
                sizes[m] += size
        void = {m for m, holds in enumerate(self.holds_article) if holds and 2 * sizes[m] > total}
        self.pieces = [piece for *piece, marks in self.found if void.issuperset(marks)]
        self.shape = tuple(self.slots)

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._end({"p"}, SCOPES)
        if tag in CLOSED_BY:
            self._end(CLOSED_BY[tag], {"ul", "ol", "dl", "table", "select"} | (SCOPES if tag in ("dt", "dd") else set()))
        if tag not in INLINE:
            self.block += 1
        if tag in VOID:
            if tag in ("br", "img"):
                self.handle_data(" ")
            return
        _, parent, out, link, marks = self.open[-1]
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''}".strip()
        out = (out or tag in NOT_TEXT or given.get("role") in ROLES - {"form"} or "hidden" in given
               or tag == "header" and not any(t == "article" for t, *_ in self.open))
        if tag == "h1":
            for m in marks:
                self.holds_article[m] = True
        if tag == "form" or given.get("role") == "form" or names and tag not in ("html", "body", "main") and NOISE.search(names):
            marks = (*marks, len(self.holds_article))
            self.holds_article.append(tag == "article")
        # the first name without its digits: further ones often tell of a single page
        slot, key = parent, f"{tag}.{re.sub(r'[0-9]+', '', names.split()[0]) if names else ''}"
        if len(self.open) <= MOST_DEEP:
            near = self.below[parent]
            slot = next((s for s in (near[-1:] if len(near) < MOST_SLOTS else near) if self.slots[s][0] == key), None)
            if slot is None and len(near) < 2 * MOST_SLOTS:
                slot = len(self.slots)
                near.append(slot), self.slots.append((key, parent)), self.below.append([])
            slot = parent if slot is None else slot
        self.open.append((tag, slot, out, link or tag == "a", marks))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.block += 1
        self._end({tag}, SCOPES - {tag} if tag in INLINE or tag in ("p", "li") else ())

    def _end(self, tags, within):
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                del self.open[k:]
                return
            if self.open[k][0] in within:
                return

    def handle_data(self, text):
        _, slot, out, link, marks = self.open[-1]
        if not out:
            self.found.append((slot, self.block, link, text, marks))

    def blocks(self) -> Iterator[tuple[int, bool, str]]:
        """The slot of each block, whether it has text outside links, and its text."""
        for _, block in groupby(self.pieces, key=lambda p: p[1]):
            block = [*block]
            if text := " ".join("".join(p[3] for p in block).split()):
                yield next(p[0] for p in block if p[3].strip()), any(not p[2] and p[3].strip() for p in block), text


@lru_cache(maxsize=4096)
def align(one: tuple, two: tuple) -> dict[int, int]:
    """Simple tree matching: slots of ``two`` by slot of ``one``, the most that
    match with equal names, equal parents and in the same order."""
    kids = [[[] for _ in t] for t in (one, two)]
    for side, tree in enumerate((one, two)):
        for s, (_, parent) in enumerate(tree[1:], 1):
            kids[side][parent].append(s)
    found: dict[tuple[int, int], tuple[int, list]] = {}

    def match(a: int, b: int) -> int:
        left, right = kids[0][a], kids[1][b]
        best = [[(0, None)] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, x in enumerate(left, 1):
            for j, y in enumerate(right, 1):
                top = max((best[i - 1][j][0], 1), (best[i][j - 1][0], 2))
                if one[x][0] == two[y][0] and (n := best[i - 1][j - 1][0] + match(x, y)) >= top[0]:
                    top = (n, 0)
                best[i][j] = top
        pairs, i, j = [], len(left), len(right)
        while i and j:
            way = best[i][j][1]
            if way == 0:
                pairs.append((left[i - 1], right[j - 1]))
            i, j = i - (way != 2), j - (way != 1)
        found[a, b] = best[-1][-1][0] + 1, pairs
        return found[a, b][0]

    match(0, 0)
    out, todo = {0: 0}, [(0, 0)]
    while todo:
        for x, y in found[todo.pop()][1]:
            out[x] = y
            todo.append((x, y))
    return out


def places(shape: tuple, model: tuple) -> list[int]:
    """The slot of ``model`` for each slot of ``shape``; one that the model lacks counts for the nearest one above."""
    to = align(shape, model)
    for s, (_, parent) in enumerate(shape):
        if s not in to:
            to[s] = to[parent]
    return [to[s] for s in range(len(shape))]


@lru_cache(maxsize=4096)
def read_shape(text: str) -> tuple:
    return tuple((key, parent) for key, parent in json.loads(text))


def text_hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


@lru_cache(maxsize=4096)
def read_wrapper(text: str) -> tuple[tuple, list[bool], frozenset]:
    """A host's model tree, which of its slots belong to the article, and its template texts (slot, hash)."""
    given = json.loads(text)
    model = read_shape(given["shape"])
    above = []  # each slot with all slots around it
    for s, (_, parent) in enumerate(model):
        above.append((above[parent] if s else frozenset()) | {s})
    usual = {s["slot"]: s["varying"] for s in given["slots"] if s["varying"] >= USUAL * given["pages"]}
    tags = [key.split(".")[0] for key, _ in model]

    def holds(s):  # nearly all varying text, and the headline
        inside = sum(n for u, n in usual.items() if s in above[u])
        return inside >= SHARE * sum(usual.values()) and all(s in above[u] for u in usual if any(tags[x] == "h1" for x in above[u]))

    area = 0
    if usual:
        named = [s for s, tag in enumerate(tags) if tag in ("article", "main") and holds(s)]
        around = frozenset.intersection(*(above[u] for u in usual))
        area = named[-1] if named else max(s for s in around if s == 0 or tags[s] in CONTAINERS)
    return model, [area in x for x in above], frozenset((s["slot"], t) for s in given["slots"] for t in s["texts"])


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("slot", pa.int32()), ("text", pa.int64()), ("plain", pa.bool_())]))
    for batch in batches:
        pages = [Page(h or "") for h in batch.column("html").to_pylist()]
        blocks = [[{"slot": s, "text": text_hash(t), "plain": plain} for s, plain, t in page.blocks()] for page in pages]
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array([json.dumps(p.shape) for p in pages], pa.string()), pa.array(blocks, kind)], ["host", "shape", "blocks"])


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("shape").to_pylist(), batch.column("model").to_pylist(), strict=True)
        to = pa.array([places(read_shape(a), read_shape(b)) for a, b in pairs], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("shape"), to], ["host", "shape", "place"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, wrapper in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist(), strict=True):
            page = Page(html or "")
            model, inside, template = read_wrapper(wrapper)
            to = places(page.shape, model)
            own = [(to[s], text) for s, _, text in page.blocks() if (to[s], text_hash(text)) not in template]
            # a page built in another way than most is taken as a whole
            texts.append("\n\n".join([t for s, t in own if inside[s]] or [t for _, t in own]))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """What the pages (host, html) of each host have in common: (host, wrapper), as JSON.

    Copies of a page count once, since they say nothing about the template.
    """
    outlines = stored(pages.mapInArrow(
        _outline, "host string, shape string, blocks array<struct<slot int, text bigint, plain boolean>>").distinct(), "outlines")
    largest = F.max(F.struct(F.length("shape").alias("size"), "shape"))["shape"]
    models = stored(outlines.groupBy("host").agg(largest.alias("model"), F.count("*").alias("pages")), "models")
    aligned = stored(outlines.select("host", "shape").distinct().join(models, "host").select("host", "shape", "model")
                     .mapInArrow(_align, "host string, shape string, place array<int>"), "aligned")
    texts = outlines.select("host", "shape", F.inline(F.array_distinct("blocks"))).groupBy("host", "shape", "slot", "text", "plain").agg(F.count("*").alias("n"))
    texts = texts.join(aligned, ["host", "shape"]).groupBy("host", F.get("place", "slot").alias("slot"), "text").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("plain"), F.col("n")).otherwise(0)).alias("plain"))
    same = F.col("n") >= F.greatest(F.lit(LEAST_PAGES), SHARE * F.col("pages"))
    slots = texts.join(models.select("host", "pages"), "host").groupBy("host", "slot").agg(
        F.collect_list(F.when(same, F.col("text"))).alias("texts"), F.sum(F.when(same, 0).otherwise(F.col("plain"))).alias("varying"))
    slots = slots.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("slot", "texts", "varying"))).alias("slots"))
    wrapper = F.to_json(F.struct(F.col("model").alias("shape"), "pages", F.coalesce("slots", F.array()).alias("slots")))
    return stored(models.join(slots, "host", "left").select("host", wrapper.alias("wrapper")), "wrappers")


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Every row of ``pages`` as the struct ``row`` (without its html), and its
    main ``text``: blocks joined by blank lines, empty where there is none.

    Pages without a url count as one host.  A host with fewer than ``LEAST_PAGES``
    different pages has no template: only tags and class names tell what to leave out.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_column, r"^\w+://([^/?#]+)", 1)), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != html_column])
    dealt = pages.select(row.alias("row"), F.col(html_column).alias("html"), host.alias("host"))
    # wrappers are stored, so that Spark knows their size and copies them to all tasks only where they are small
    joined = dealt.join(learn_wrappers(dealt.select("host", "html")), "host")
    return joined.select("row", "html", "wrapper").mapInArrow(
        _extract, f"row {dealt.schema['row'].dataType.simpleString()}, text string")


def run_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    found = extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
