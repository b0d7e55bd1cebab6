"""Remove passages that recur anywhere in the corpus, found with sharded Aho-Corasick automata.

A passage recurs if a window of WINDOW words starts in a second place too. To compare only what can be equal, each window
is represented by its anchor, the run of ANCHOR words in it with the smallest hash: equal windows have equal anchors.
Anchors that occur once are done with. For the others, the segment of text that holds all windows of the anchor is dealt
by anchor hash. A shard receives each different segment once, however many documents hold it, and

1. confirms recurring passages by comparing the windows of an anchor's segments word for word,
2. compiles the passages of a block of anchors into an automaton,
3. streams the segments through it to locate every occurrence.

Documents then get the places back by the digest of their segments. So each text is only searched for passages that share an
anchor with it, and the work grows with the corpus, not with its square. Anchors with more text around them than fits one
task (a set phrase in ever new surroundings) are told apart before anything is dealt: their windows are counted one by one,
each dealt by its own digest.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.session import broadcast_few, cut_lineage
from tabulon.sources.tables import read_table

WINDOW, ANCHOR = 35, 8
#: Characters of segments that share an automaton, and of those with one anchor that a task holds at a time.
BLOCK_CHARS, GROUP_CHARS = 1 << 20, 32 << 20

#: Characters of different segments that a task gathers before it sends them.
SENT_CHARS = 16 << 20

#: The base of the rolling hash over bytes, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_KNOWN = _powers(_BASE, 1 << 17), _powers(_INVERSE, 1 << 17)


def find_anchors(text: bytes):
    """(anchor hashes, first and last start of their windows, byte starts of words, with one past the end) of joined words."""
    letters = np.frombuffer(text, np.uint8)
    starts = np.r_[0, np.flatnonzero(letters == 32) + 1, len(text) + 1]
    if len(starts) <= WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), starts
    up, down = _KNOWN if len(text) <= 1 << 17 else (_powers(_BASE, len(text)), _powers(_INVERSE, len(text)))
    sums = np.r_[np.uint64(0), np.cumsum((letters + np.uint64(1)) * up[:len(text)], dtype=np.uint64)]
    first = starts[:-ANCHOR]
    marks = (sums[starts[ANCHOR:] - 1] - sums[first]) * down[first]
    marks = (marks ^ marks >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    marks ^= marks >> np.uint64(32)
    lowest = marks & ~np.uint64((1 << 28) - 1) | np.arange(len(marks), dtype=np.uint64)  # ties: the leftmost
    span, wide = 1, WINDOW - ANCHOR + 1
    while 2 * span <= wide:
        lowest, span = np.minimum(lowest[:-span], lowest[span:]), 2 * span
    if span < wide:
        lowest = np.minimum(lowest[:span - wide], lowest[wide - span:])
    at = (lowest & np.uint64((1 << 28) - 1)).astype(np.int64)
    begin = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return marks[at[begin]].view(np.int64), begin, np.r_[begin[1:], len(at)] - 1, starts


def _joined(batch):
    return [b" ".join(t.as_py().split()) for t in batch.column("text").cast(pa.binary())]


def _anchors(batches):
    for batch in batches:
        found = [find_anchors(text)[:2] for text in _joined(batch)]
        rows = np.repeat(np.arange(len(found)), [len(a) for a, _ in found])
        made = [pa.array(np.concatenate([f[i] for f in found] + [np.empty(0, np.int64)])) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(rows)), batch.column("mark").take(pa.array(rows)), *made],
                                         names=["doc", "mark", "anchor", "first"])


def _pack(batches):
    """The joined words of each text, compressed for the way to other machines."""
    for batch in batches:
        packed = pa.array(map(zstandard.ZstdCompressor().compress, _joined(batch)), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("mark"), packed], names=["doc", "mark", "packed"])


def _unpacked(batch):
    unpack = zstandard.ZstdDecompressor().decompress
    return (unpack(packed.as_py()) for packed in batch.column("packed"))


def _segments(batch):
    """(doc, mark, first word, anchor, text around it) of each recurring anchor."""
    for doc, mark, chosen, text in zip(*(batch.column(c).to_pylist() for c in ("doc", "mark", "firsts")), _unpacked(batch)):
        anchors, first, last, starts = find_anchors(text)
        kept = np.isin(first, chosen)
        for anchor, a, b in zip(anchors[kept].tolist(), first[kept].tolist(), last[kept].tolist()):
            yield doc, mark, a, anchor, text[starts[a]:starts[b + WINDOW] - 1]


_FOUND = pa.schema([("doc", pa.int64()), ("mark", pa.int64()), ("first", pa.int64()), ("digest", pa.binary()), ("anchor", pa.int64()),
                    ("segment", pa.binary()), ("places", pa.int64())])


def _find(batches):
    """Every place of a segment, by its digest; and without a doc, the segments themselves with their number of places.

    Segments that meet here are sent once.
    """
    def different():
        return _table([(None, None, None, digest, anchor, part, count) for (anchor, digest), (part, count) in held.items()], _FOUND)

    held, chars = {}, 0
    for batch in batches:
        places = []
        for doc, mark, first, anchor, part in _segments(batch):
            digest = xxhash.xxh128_digest(part)
            places.append((doc, mark, first, digest, None, None, None))
            if known := held.get((anchor, digest)):
                known[1] += 1
                continue
            held[anchor, digest] = [part, 1]
            chars += len(part)
            if chars > SENT_CHARS:
                yield different()
                held, chars = {}, 0
        yield _table(places, _FOUND)
    yield different()


def confirm_passages(segments: list[tuple[bytes, int]]) -> set[bytes]:
    """The longest runs of windows that occur more than once among (segment, number of places)."""
    places, windows = Counter(), []
    for text, count in segments:
        starts = [0, *(i + 1 for i, c in enumerate(text) if c == 32), len(text) + 1]
        windows.append([(starts[i], starts[i + WINDOW] - 1) for i in range(len(starts) - WINDOW)])
        for a, b in windows[-1]:
            places[text[a:b]] += count
    passages = set()
    for (text, _), spans in zip(segments, windows):
        for again, run in groupby(spans, key=lambda s: places[text[s[0]:s[1]]] > 1):
            if again:
                run = list(run)
                passages.add(text[run[0][0]:run[-1][1]])
    return passages


def locate(passages: set[bytes], segments: list[bytes]):
    """(segment number, first word, end word) of every occurrence of a passage, at whole words."""
    automaton = ahocorasick.Automaton()
    for passage in passages:
        automaton.add_word(f" {passage.decode('latin-1')} ", (len(passage) + 2, passage.count(b" ") + 1))
    if not passages:
        return
    automaton.make_automaton()
    for number, segment in enumerate(segments):
        for end, (size, words) in automaton.iter(f" {segment.decode('latin-1')} "):
            before = segment.count(b" ", 0, max(end - size + 1, 0))
            yield number, before, before + words


_SPANS = pa.schema([("digest", pa.binary()), ("start", pa.int64()), ("end", pa.int64())])


def _table(rows, schema):
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


def _search(batches):
    """Spans of recurring words in each different segment; rows come sorted by anchor and digest."""
    def rows():
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def found(passages, block):
        return _table([(block[n][0], start, end) for n, start, end in locate(passages, [s for _, s in block])], _SPANS)

    passages, block, size = set(), [], 0
    for _, group in groupby(rows(), key=lambda row: row[0]):
        held = []
        for _, digest, text, count in group:
            if held and held[-1][0] == digest:
                held[-1] = digest, text, held[-1][2] + count
            else:
                held.append((digest, text, count))
        passages |= confirm_passages([(text, count) for _, text, count in held])
        block += [(digest, text) for digest, text, _ in held]
        size += sum(len(text) for _, text, _ in held)
        if size >= BLOCK_CHARS:
            yield found(passages, block)
            passages, block, size = set(), [], 0
    yield found(passages, block)


def _windows(batches):
    """Every window of the segments, by digest."""
    schema = pa.schema([("window", pa.binary()), ("digest", pa.binary()), ("start", pa.int64()), ("places", pa.int64())])
    for batch in batches:
        for digest, segment, places in zip(*(batch.column(c).to_pylist() for c in ("digest", "segment", "places"))):
            words = segment.split(b" ")
            yield _table([(xxhash.xxh128_digest(b" ".join(words[i:i + WINDOW])), digest, i, places) for i in range(len(words) - WINDOW + 1)], schema)


def recurring_spans(different: DataFrame, most: int = GROUP_CHARS) -> DataFrame:
    """(digest, start, end): the words of recurring windows in segments (anchor, digest, segment, places).

    A segment may come in several rows, each with a part of its places. The table is read several times.
    """
    chars = different.groupBy("anchor").agg(F.sum(F.length("segment")).alias("chars"))
    large = cut_lineage(different.sparkSession, chars.where(F.col("chars") > most).select("anchor"), "large-anchors")
    count = large.count()
    small = different.join(broadcast_few(large, count), "anchor", "left_anti") if count else different
    spans = small.repartition("anchor").sortWithinPartitions("anchor", "digest").mapInArrow(_search, "digest binary, start long, end long")
    if count:
        windows = different.join(broadcast_few(large, count), "anchor", "left_semi").mapInArrow(
            _windows, "window binary, digest binary, start long, places long")
        again = windows.groupBy("window").agg(F.sum("places").alias("all")).where("all > 1").select("window")
        spans = spans.union(windows.join(again, "window").select("digest", "start", (F.col("start") + WINDOW).alias("end")))
    return spans


def _spread_join(rows: DataFrame, values: DataFrame, key: str, places: DataFrame) -> DataFrame:
    """The inner join of ``rows`` with ``values`` (one row per key), where no frequent key meets in a single task.

    ``places`` has (key, places), the number of rows by key. Under a thousand keys can each have over a thousandth of
    the rows; what belongs to them is sent to every task. Both tables are read twice, so they should be stored.
    """
    total = places.agg(F.sum("places")).first()[0] or 0
    frequent = F.broadcast(places.where(F.col("places") > total // 1000).select(key))
    few = F.broadcast(values.join(frequent, key, "left_semi"))
    return rows.join(few, key).unionByName(rows.join(frequent, key, "left_anti").join(values, key))


def _remove(batches):
    for batch in batches:
        made = []
        for spans, text in zip(batch.column("spans").to_pylist(), _unpacked(batch)):
            words = text.split()
            keep = np.ones(len(words), bool)
            for span in spans or ():
                keep[span["start"]:span["end"]] = False
            kept = b" ".join(w for w, k in zip(words, keep.tolist()) if k) if spans else text
            made.append((len(words), len(words) - int(keep.sum()), kept))
        columns = [pa.array(c, k) for c, k in zip(zip(*made), (pa.int64(), pa.int64(), pa.binary()))] if made else [
            pa.array([], k) for k in (pa.int64(), pa.int64(), pa.binary())]
        digests = pa.array([hashlib.sha256(k).hexdigest() for _, _, k in made], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns[:2], digests, columns[2].cast(pa.string())],
                                         names=["doc", "n_words", "n_removed", "kept_sha256", "kept"])


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text", most: int = GROUP_CHARS) -> DataFrame:
    """(key, n_words, n_removed long, kept_sha256, kept string): every row of ``docs`` without the words of recurring windows.

    Words end at ASCII white space and are compared unchanged; those that stay are joined by single spaces. All occurrences
    go, the first too, and rows that repeat each other count as two places. Null texts have no words, and texts shorter than
    a window stay whole.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("mark", F.xxhash64("doc", "text")).withColumn("doc", F.coalesce("doc", F.lit(-1 << 63)))
    anchors = cut_lineage(spark, rows.mapInArrow(_anchors, "doc long, mark long, anchor long, first long"), "anchors")
    places = cut_lineage(spark, anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("places")).where("places > 1"), "anchor-places")
    chosen = cut_lineage(spark, _spread_join(anchors, places.select("anchor"), "anchor", places).groupBy("doc", "mark").agg(F.collect_set("first").alias("firsts")),
                         "recurring-anchors")
    # The filter drops nothing. Inner joins add it by themselves; with it here, both joins share one exchange of the texts.
    packed = rows.mapInArrow(_pack, "doc long, mark long, packed binary").where("doc is not null and mark is not null")
    found = packed.join(chosen, ["doc", "mark"])
    stored = cut_lineage(spark, found.mapInArrow(
        _find, "doc long, mark long, first long, digest binary, anchor long, segment binary, places long"), "segments")
    different = stored.where("doc is null").select("anchor", "digest", "segment", "places")
    merged = recurring_spans(different, most).groupBy("digest").agg(F.collect_set(F.struct("start", "end")).alias("inside"))
    segments = stored.where("doc is not null").select("doc", "mark", "first", "digest")
    places = _spread_join(segments, cut_lineage(spark, merged, "segment-spans"), "digest",
                          different.groupBy("digest").agg(F.sum("places").alias("places"))).groupBy("doc", "mark").agg(F.flatten(F.collect_list(
        F.transform("inside", lambda s: F.struct((s["start"] + F.col("first")).alias("start"), (s["end"] + F.col("first")).alias("end"))))).alias("spans"))
    return packed.join(places, ["doc", "mark"], "left").mapInArrow(
        _remove, "doc long, n_words long, n_removed long, kept_sha256 string, kept string").select(
        F.when(F.col("doc") != -1 << 63, F.col("doc")).alias(key), "n_words", "n_removed", "kept_sha256", "kept")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once passages that recur are gone."""
    return remove_repeated(read_table(spark, data_dir, "documents")).drop("kept")
