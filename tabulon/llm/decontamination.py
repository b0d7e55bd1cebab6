"""Find benchmark passages in training documents with an FM-index per shard of the corpus.

A test item is split into windows of WINDOW words. Every task builds FM-indexes over the documents it reads, a shard of
about SHARD_WORDS words each, searches all windows backwards at once, locates their occurrences and merges them into
spans. An index leaves out stretches in which no window fits: words that no test item has end a stretch, and stretches
shorter than the shortest window can't hold one. The corpus isn't shuffled.

Test items are sent to the tasks in blocks of at most BLOCK_BYTES of text. The spans found are stored before the next block
is built and searched for in another pass, so that neither the driver nor a task holds more than one block's windows.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.fm_index import FMIndex
from tabulon.session import cut_lineage
from tabulon.sources.tables import read_table

WINDOW, SHARD_WORDS, BLOCK_BYTES = 13, 1 << 20, 32 << 20

#: Lower-cases A-Z and turns every ASCII character that isn't a letter or a digit into a space.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

FOUND = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


class Phrases:
    """The windows of a block of test items, as rows of word numbers by length, and the items that have each."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.vocabulary, windows = {}, {}
        for name, text in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 2) for w in words(text.encode())]
            for at in range(max(len(numbers) - window, 0) + 1 if numbers else 0):
                windows.setdefault(tuple(numbers[at:at + window]), set()).add(name)
        self.shortest = min(map(len, windows), default=0)
        self.by_length = {}
        for phrase, names in windows.items():
            self.by_length.setdefault(len(phrase), ([], []))[0].append(phrase)
            self.by_length[len(phrase)][1].append(sorted(names))
        self.by_length = {n: (np.array(rows), names) for n, (rows, names) in self.by_length.items()}

    def find(self, numbers: np.ndarray):
        """(places, length, items by place) of all windows among word numbers, where 0 is any other word."""
        known = numbers > 0
        starts = np.flatnonzero(np.r_[True, known[1:] != known[:-1]])
        sizes = np.diff(np.r_[starts, len(numbers)])
        inside = np.repeat(known[starts] & (sizes >= self.shortest), sizes)
        used = np.flatnonzero(inside | np.r_[False, inside[:-1]])  # each stretch and the word that ends it
        if not len(used):
            return
        index = FMIndex(np.where(inside, numbers, 1)[used], len(self.vocabulary) + 2)
        for length, (rows, names) in self.by_length.items():
            low, high = index.search(rows)
            count = high - low
            if count.any():
                which = np.repeat(np.arange(len(rows)), count)
                places = index.locate(np.arange(len(which)) - np.repeat(np.cumsum(count) - count - low, count))
                yield used[places], length, [names[w] for w in which]


def _search_shard(batch, lines, phrases):
    """Search one shard: the documents of ``batch`` with their word numbers, each ended by a 0."""
    numbers = np.concatenate(lines)
    ends = np.cumsum([len(line) for line in lines])
    starts = np.r_[0, ends[:-1]]
    change, items = np.zeros(len(numbers) + 1, np.int64), [set(x or ()) for x in batch.column("items").to_pylist()]
    for start, spans in zip(starts, batch.column("spans").to_pylist()):
        for span in spans or ():
            change[start + span["start"]] += 1
            change[start + span["end"]] -= 1
    for places, length, names in phrases.find(numbers):
        np.add.at(change, places, 1)
        np.add.at(change, places + length, -1)
        for line, some in zip(np.searchsorted(ends, places, "right").tolist(), names):
            items[line].update(some)
    edges = np.flatnonzero(np.diff(np.r_[0, np.cumsum(change) > 0, 0].astype(np.int8))).reshape(-1, 2)
    spans = [[] for _ in lines]
    for line, (start, end) in zip(np.searchsorted(ends, edges[:, 0], "right").tolist(), edges.tolist()):
        spans[line].append({"start": start - int(starts[line]), "end": end - int(starts[line])})
    return ends - starts - 1, spans, [sorted(x) for x in items]


def _search(batches, phrases, last):
    number = phrases.vocabulary.get
    for batch in batches:
        texts, lines, size, first = batch.column("text").cast(pa.binary()), [], 0, 0
        for at, text in enumerate(texts, 1):
            some = words(text.as_py())
            lines.append(np.fromiter(map(number, some + [b""], repeat(0)), np.int64, len(some) + 1))
            size += len(some)
            if size >= SHARD_WORDS or at == len(texts):
                shard = batch.slice(first, at - first)
                count, spans, items = _search_shard(shard, lines, phrases)
                kinds = [batch.schema.field(c).type for c in ("n_words", "spans", "items")]
                made = [pa.array(c, kind) for c, kind in zip((count, spans, items), kinds)]
                text = pa.repeat("", len(shard)) if last else shard.column("text")
                yield pa.RecordBatch.from_arrays([shard.column("document"), text, *made], names=batch.schema.names)
                lines, size, first = [], 0, at


def _blocks(benchmark: DataFrame, item: str, text: str, limit: int):
    """Lists of (item, text), each of at most ``limit`` bytes of text or one item."""
    block, size = [], 0
    for name, content in benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), F.coalesce(text, F.lit(""))).toLocalIterator():
        if block and size + len(content.encode()) > limit:
            yield block
            block, size = [], 0
        block.append((name, content))
        size += len(content.encode())
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                  window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(document struct, n_words, spans, items): every row of ``docs`` with the merged spans that test items share with it.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Spans count words from 0, the end not
    included. ``items`` lists the items that have an occurring window, as sorted strings; one without an id is "". An item
    with fewer words than a window is one window. Null texts have no words. Without test items nothing is found. Every row is
    judged alone, so repeated rows and ids stay; test items that share an id are counted as one. Without documents there are no
    rows.
    """
    none = F.lit(None)
    found = docs.select(F.struct("*").alias("document"), F.coalesce(text, F.lit("")).alias("text"), none.cast("long").alias("n_words"),
                        none.cast("array<struct<start: long, end: long>>").alias("spans"), none.cast("array<string>").alias("items"))
    blocks = _blocks(benchmark, item, item_text, block_bytes)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        found = found.mapInArrow(partial(_search, phrases=Phrases(block, window), last=following is None), found.schema)
        if following is not None:
            found = cut_lineage(docs.sparkSession, found, "benchmark-spans")
        block = following
    return found.drop("text")


def contamination(found: DataFrame) -> DataFrame:
    """Add ``n_hit``, the words within spans, and ``contaminated``: whether they are a twentieth of all words or more."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.withColumn("n_hit", hit).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark's items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return contamination(found).select(
        "document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, unchanged."""
    return contamination(find_passages(docs, benchmark)).where(~F.col("contaminated")).select("document.*")
