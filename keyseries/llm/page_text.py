"""Extract the main text of web pages: the article, without what the pages of a host share around it.

Each page becomes a stream of words. Over all streams of a host, suffixes are put in order by their first words.
Suffixes from different pages that agree in ``min_run`` words or more are long repeated substrings: menus, notices and
other boilerplate. The words that they cover go, and the runs that only one page has stay.

Markup settles what repetition cannot tell. Text in an ``<article>`` (or, without one, in ``<main>``) always stays,
since articles quote each other and are copied. Text in elements that name their purpose, such as ``<nav>`` or
``class="comments"``, always goes, also where a host has a single page; it still shows which runs are repeated.

Only the order down to ``min_run`` words matters for that, so Spark groups suffixes by a hash of so many words and need
not sort them whole. Equal streams of a host are merged first, and a group only keeps the first and last page that it
has seen, so a host with a third of all pages is no hot spot.

Null and empty pages give an empty text. Copies of a whole page count as one page, and repeated rows each give their own
row. Pages of any length are read whole, one at a time in each task. Pages without a URL are judged as one host.
Columns other than page_id, url and html are not looked at.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyseries.llm.corpus import map_rows, read_corpus, stage

MIN_RUN = 8

#: Elements that are part of a line of text. All others start and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is never text to read.
SILENT = set("head script style noscript template title iframe object svg canvas audio video select button textarea".split())
#: Elements, ARIA roles, and words in a class or id that name something beside the article.
BESIDE = set("nav footer aside form dialog menu".split())
BESIDE_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
BESIDE_WORDS = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                   "cookie cookies disclaimer disqus footer menu modal nav navbar navigation newsletter notice notices "
                   "pagination popup promo related share sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Elements without content or end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

ARTICLE, MAIN, OPEN, TOLD, HIDDEN = range(5)


class PageReader(HTMLParser):
    """Splits a page into blocks of text, each with the part of the page that it lies in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int]] = []
        self.pieces: list[str] = []
        #: Open elements that change the part: [tag, how many of that tag are open since, part].
        self.regions: list[list] = []
        self.part = self.block_part = OPEN

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((text, self.block_part))
        self.pieces.clear()
        self.block_part = self.part

    def _enter(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """The part of the page that an element begins, or the current one."""
        if self.part == HIDDEN or tag in SILENT:
            return HIDDEN
        if self.part == TOLD or tag in BESIDE or (tag == "header" and self.part != ARTICLE):
            return TOLD
        if attrs and tag not in ("html", "body", "main") and not (tag == "article" and self.part != ARTICLE):
            named = dict(attrs)
            words = re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", f"{named.get('class')} {named.get('id')}").lower())
            if named.get("role") in BESIDE_ROLES or not BESIDE_WORDS.isdisjoint(words):
                return TOLD
        return {"article": ARTICLE, "main": min(MAIN, self.part)}.get(tag, self.part)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE and self.regions and self.regions[-1][0] == "p":
            self._leave(len(self.regions) - 1)  # a paragraph ends where the next block starts
        part = self._enter(tag, attrs)
        if part != self.part:
            self.regions.append([tag, 1, part])
            self.part = part
        else:
            for region in reversed(self.regions):
                if region[0] == tag:
                    region[1] += 1
                    break
        if tag not in INLINE:
            self._end_block()

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.regions) - 1, -1, -1):
            if self.regions[at][0] == tag:
                self.regions[at][1] -= 1
                if not self.regions[at][1]:
                    self._leave(at)
                break
        if tag not in INLINE:
            self._end_block()

    def _leave(self, at: int) -> None:
        del self.regions[at:]
        self.part = self.regions[-1][2] if self.regions else OPEN

    def handle_data(self, data: str) -> None:
        if self.part == self.block_part and self.part != HIDDEN:
            self.pieces.append(data)

    def read(self, page: str) -> list[tuple[str, int]]:
        self.feed(page)
        self.close()
        self._end_block()
        # Without an article, the main part is the article. Beside one, repetition decides.
        main = OPEN if any(part == ARTICLE for _, part in self.blocks) else ARTICLE
        return [(text, main if part == MAIN else part) for text, part in self.blocks]


def read_pages(pages: DataFrame) -> DataFrame:
    """Per page: its host, a hash of all its text, its article blocks, and the blocks beside them.

    Blocks have their ``place`` in the page. In ``beside``, ``told`` marks blocks in an element that names a purpose
    other than the article, and ``apart`` those that do not follow the block before them.
    """
    def make():
        def step(rows: dict[str, list]) -> dict[str, list]:
            out = {name: [] for name in ("page_id", "url", "host", "content", "article", "beside", "places")}
            for page_id, url, html in zip(rows["page_id"], rows["url"], rows["html"]):
                host = re.match(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)", (url or "").strip().lower())
                blocks = PageReader().read(html or "")
                beside = [k for k, (_, part) in enumerate(blocks) if part != ARTICLE]
                out["page_id"].append(page_id)
                out["url"].append(url)
                out["host"].append(host[1] if host else "")
                out["content"].append(xxhash.xxh3_64_intdigest("\n".join(t for t, _ in blocks).encode("utf-8", "replace")) - 2**63)
                out["article"].append([{"place": k, "text": t} for k, (t, part) in enumerate(blocks) if part == ARTICLE])
                out["beside"].append([{"text": blocks[k][0], "told": blocks[k][1] == TOLD, "apart": k - 1 != last}
                                      for k, last in zip(beside, [-1, *beside])])
                out["places"].append(beside)
            return out

        return step

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_rows(pages.select("page_id", "url", "html"), make, f"""page_id {kind}, url string, host string, content long,
        article array<struct<place: int, text: string>>,
        beside array<struct<text: string, told: boolean, apart: boolean>>, places array<int>""")


def suffix_heads(beside: list[dict], min_run: int) -> list[int]:
    """For each word of a stream that ``min_run`` words follow from, a hash of these. Words that are apart never join."""
    heads: list[int] = []
    words: list[str] = []
    known: dict[str, int] = {}

    def add() -> None:
        value = np.array([known.setdefault(w, xxhash.xxh3_64_intdigest(w.encode("utf-8", "replace"))) for w in words], np.uint64)
        total = np.zeros(max(len(words) - min_run + 1, 0), np.uint64)
        for k in range(min_run):
            total = (total ^ (total >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + value[k:k + len(total)]
        heads.extend(total.view(np.int64).tolist())
        heads.extend([None] * (len(words) - len(total)))
        words.clear()

    for block in beside:
        if block["apart"]:
            add()
        words.extend(block["text"].split())
    add()
    return heads


def unique_runs(beside: list[dict], repeated: list[int], min_run: int) -> list[str]:
    """The text of each block without words in a repeated run, nor any text of blocks that name another purpose."""
    covered = np.zeros(sum(len(b["text"].split()) for b in beside) + 1, np.int64)
    for start in repeated:
        covered[start] += 1
        covered[start + min_run] -= 1
    gone = iter((np.cumsum(covered) > 0).tolist())
    return [" ".join(w for w, out in [(w, next(gone)) for w in b["text"].split()] if not (out or b["told"])) for b in beside]


def main_text(pages: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """Per page: page_id, url and its main text, blocks in page order joined by a line break."""
    read = stage(read_pages(pages).withColumn("stream", F.xxhash64("host", "beside")), "page-blocks")
    streams = read.filter(F.size("beside") > 0).groupBy("host", "stream").agg(
        F.first("beside").alias("beside"), F.min("content").alias("first"), F.max("content").alias("last"))

    def heads():
        return lambda rows: {**{c: rows[c] for c in ("host", "stream", "first", "last")},
                             "open": [not all(b["told"] for b in beside) for beside in rows["beside"]],
                             "heads": [suffix_heads(beside, min_run) for beside in rows["beside"]]}

    suffixes = stage(map_rows(streams, heads, "host string, stream long, first long, last long, open boolean, heads array<long>")
                     .select("host", "stream", "first", "last", "open", F.posexplode("heads").alias("start", "head"))
                     .filter("head IS NOT NULL"), "page-suffixes")
    repeated = suffixes.groupBy("host", "head").agg(F.min("first").alias("first"), F.max("last").alias("last")) \
        .filter("first < last").select("host", "head")
    covered = suffixes.filter("open").join(repeated, ["host", "head"], "left_semi").groupBy("host", "stream").agg(
        F.collect_list("start").alias("repeated"))

    def runs():
        return lambda rows: {"host": rows["host"], "stream": rows["stream"], "kept": [
            unique_runs(beside, repeated or [], min_run) for beside, repeated in zip(rows["beside"], rows["repeated"])]}

    is_open = F.exists("beside", lambda b: ~b["told"])
    kept = stage(map_rows(streams.filter(is_open).join(covered, ["host", "stream"], "left").select("host", "stream", "beside", "repeated"),
                          runs, "host string, stream long, kept array<string>")
                 .filter(F.exists("kept", lambda t: t != "")), "page-runs")
    # The written table's size is known here, so Spark broadcasts it only where it is small.
    unique = F.coalesce(F.transform(F.arrays_zip("places", "kept"), lambda b: F.struct(b["places"].alias("place"), b["kept"].alias("text"))),
                        F.array().cast("array<struct<place: int, text: string>>"))
    blocks = F.filter(F.array_sort(F.concat("article", unique)), lambda b: b["text"] != "")
    return read.join(kept, ["host", "stream"], "left").select(
        "page_id", "url", F.array_join(F.transform(blocks, lambda b: b["text"]), "\n").alias("text"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of a folder, with its length in code points."""
    return main_text(read_corpus(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
