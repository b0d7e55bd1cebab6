"""Extract the main text of web pages: nearest pages of a site are compared, and the lines that they share go.

Pages of a host are sorted by URL path, so that each stands next to those nearest to it. Its text lines are aligned with the
nearest neighbour's by their longest common subsequence; shared lines belong to the site and not to the page. Sorting splits
a host of any size among tasks, and only hashes of lines travel.

Markup adds what no comparison finds. Menus, adverts and footers often differ on every page, so what is marked as such is left
out before. Articles quote each other, so if a page marks articles, the comparison decides between them: the one with most text
of the page's own is the main text, and it stays whole though other pages have some of its lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.llm.html_lines import ARTICLE, FRAME, text_blocks
from tabulon.llm.line_alignment import common_lines
from tabulon.session import cut_lineage
from tabulon.sources.tables import read_table

#: A neighbour that has this share of a page's characters is a copy of it and says nothing about the site.
COPY = 0.8
#: Neighbouring pages that a task compares.
BLOCK_PAGES = 1000

_READ = pa.schema([("lines", pa.list_(pa.string())), ("articles", pa.list_(pa.int32())), ("marks", pa.list_(pa.int64())),
                   ("sizes", pa.list_(pa.int32())), ("digest", pa.binary())])


def _read_page(html: str):
    """(lines, the marked article that each is in or 0, line hashes, line sizes, digest) of all that may be main text."""
    blocks = [(line, number if kind == ARTICLE else 0) for line, kind, number in text_blocks(html) if kind != FRAME]
    lines, articles = [line for line, _ in blocks], np.array([number for _, number in blocks], np.int32)
    marks = np.array([xxhash.xxh64_intdigest(line) for line in lines], np.uint64).view(np.int64)
    return lines, articles, marks, list(map(len, lines)), xxhash.xxh128_digest(marks.tobytes() + articles.tobytes())


def _read(batches):
    for batch in batches:
        made = [_read_page(html.as_py()) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays([*batch.drop_columns(["html"]).columns, *(pa.array(c, f.type) for c, f in zip(zip(*made), _READ))],
                                         names=["page", "host", "path", *_READ.names]) if made else pa.RecordBatch.from_pylist(
            [], pa.schema([*batch.drop_columns(["html"]).schema, *_READ]))


def shared_lines(page: dict, neighbours: list[dict]) -> list[bool] | None:
    """Which lines ``page`` shares with the neighbour nearest by path that isn't a copy of it; None without such a neighbour."""
    def nearness(other):
        ours, theirs = page["path"].split("/"), other["path"].split("/")
        return next((i for i, (a, b) in enumerate(zip(ours, theirs)) if a != b), min(len(ours), len(theirs)))

    for other in sorted(neighbours, key=nearness, reverse=True):
        common = common_lines(page["marks"], other["marks"])
        if sum(page["sizes"][i] for i in common) < COPY * sum(page["sizes"]):
            shared = np.zeros(len(page["marks"]), bool)
            shared[common] = True
            return shared.tolist()
    return None


def main_lines(page: dict, neighbours: list[dict]) -> list[bool]:
    """Which lines of ``page`` are its main text: those of the marked article with most text that isn't shared, else all that aren't shared."""
    shared = shared_lines(page, neighbours) or [False] * len(page["marks"])
    own, whole = {}, {}
    for number, size, common in zip(page["articles"], page["sizes"], shared):
        own[number] = own.get(number, 0) + size * (not common)
        whole[number] = whole.get(number, 0) + size
    main = max((number for number in own if number), key=lambda number: (own[number], whole[number]), default=0)
    return [number == main for number in page["articles"]] if main else [not common for common in shared]


def _compare(batches):
    for batch in batches:
        rows = batch.to_pylist()
        made = [main_lines(row["this"], [row[side] for side in ("before", "after") if row[side] and row[side]["host"] == row["this"]["host"]])
                for row in rows]
        yield pa.RecordBatch.from_arrays([pa.array([row["this"]["host"] for row in rows], pa.string()),
                                          pa.array([row["this"]["digest"] for row in rows], pa.binary()),
                                          pa.array(made, pa.list_(pa.bool_()))], names=["host", "digest", "main"])


def _compared(pages: DataFrame) -> DataFrame:
    """(host, digest, main): for each different page, which of its lines are main text."""
    spark = pages.sparkSession
    different = pages.groupBy("host", "digest").agg(F.min(F.struct("path", "marks", "sizes", "articles")).alias("first"))
    this = different.select(F.struct("host", "first.path", "digest", "first.marks", "first.sizes", "first.articles").alias("this"))
    keys = ["this.host", "this.path", "this.digest"]
    ranged = this.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("id", F.monotonically_increasing_id())
    placed = cut_lineage(spark, ranged, "pages-by-path").withColumns({
        "part": F.shiftright("id", 33), "row": F.col("id").bitwiseAND((1 << 33) - 1)})
    totals = placed.groupBy("part").agg(F.max("row").alias("last"))  # one row per partition
    before = F.coalesce(F.sum(F.col("last") + 1).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = placed.join(F.broadcast(totals.select("part", before.alias("earlier"))), "part").select(
        "this", (F.col("earlier") + F.col("row")).alias("rank"))
    # a page at the edge of a block is in the next block too, to be compared with there
    block = F.floor(F.col("rank") / BLOCK_PAGES)
    dealt = ranked.withColumn("home", block).withColumn("block", F.explode(F.array_distinct(F.array(
        block, F.floor((F.col("rank") - 1) / BLOCK_PAGES), F.floor((F.col("rank") + 1) / BLOCK_PAGES)))))
    order = Window.partitionBy("block").orderBy("rank")
    pairs = dealt.select("*", F.lag("this").over(order).alias("before"), F.lead("this").over(order).alias("after"))
    return pairs.where("block = home").select("this", "before", "after").mapInArrow(
        _compare, "host string, digest binary, main array<boolean>")


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """(page struct, text string): the main text of every row of ``pages``; ``page`` has all columns but the html.

    Text blocks are joined by line breaks, in page order. Character references are decoded and white space within a block
    becomes one space. If a page marks several articles, the one with most text that its neighbour lacks is its main text. A
    null, empty or textless page gives "". Pages with a null or relative URL are neighbours of each other. Copies of a page get
    the same text, and repeated ids are kept. A page that is alone on its host, or only among copies, keeps all that its markup
    doesn't rule out, or the longest of its marked articles. An empty table gives no rows.
    """
    address = F.coalesce(url, F.lit(""))
    where = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)"
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns if c != html)).alias("page"),
                        F.lower(F.regexp_extract(address, where, 1)).alias("host"), F.regexp_extract(address, where, 2).alias("path"),
                        F.coalesce(html, F.lit("")).alias("html"))
    schema = T.StructType([*rows.drop("html").schema, *T.StructType.fromDDL(
        "lines array<string>, articles array<int>, marks array<long>, sizes array<int>, digest binary")])
    # pages are read twice: reading is cheaper than storing all their text in between
    read = rows.mapInArrow(_read, schema)
    found = read.select("page", "lines", "host", "digest").join(_compared(read.drop("page", "lines")), ["host", "digest"], "left")
    return found.select("page", F.array_join(F.filter("lines", lambda _, i: F.get("main", i)), "\n").alias("text"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
