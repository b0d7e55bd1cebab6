"""Near-duplicates by SimHash, found with multi-index hashing.

A 64-bit fingerprint is cut into two segments of 32 bits. Two fingerprints within the allowed distance differ by at most
half of it in one of them. So each fingerprint goes into a table per segment under every value in a small Hamming ball
around its own; balls of two that are close there overlap. What meets under one value is verified over all 64 bits.

Within a value, fingerprints are linked as a forest rather than pair by pair. A value that holds more than RUN rows isn't
searched in one task: its fingerprints go out again under every 64-bit number within half the distance, where those that
meet are known to be close. That costs the same for each fingerprint, however many share a value.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.components import connected_components
from tabulon.session import cut_lineage
from tabulon.sources.tables import read_table

#: Words in a shingle, the largest distance of near-duplicates in bits, and the seed of shingle hashes.
SHINGLE, DISTANCE, SEED = 4, 4, 42
#: Rows under one value that are compared in one task, and the size from which they are compared by a search.
RUN, SMALL_RUN = 20_000, 32

_U8 = np.dtype(">u8")


def fingerprint(text: bytes, width: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles: a bit is set if more than half of the shingle hashes have it.

    A-Z is lower-cased; words end at ASCII white space. Repeated shingles count each time. A text of fewer words is one
    shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    digest = xxhash.xxh64_digest
    last = max(len(words) - width, 0) + 1
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:last].tolist(), (ends[min(width, len(words)) - 1:] - 1).tolist())])
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 19):  # 65,536 hashes at a time
        counts += np.unpackbits(np.frombuffer(hashes[at:at + (1 << 19)], np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > last).tobytes(), "big")


def _fingerprints(batches, width):
    for batch in batches:
        marks = [fingerprint(text, width) for text in (t.as_py() for t in batch.column("text").cast(pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(np.array(marks, np.uint64).view(np.int64))],
                                         names=["key", "mark"])


def ball(offset: int, width: int, radius: int) -> np.ndarray:
    """All numbers with up to ``radius`` bits set, all of them within ``width`` bits from ``offset`` on."""
    bits = [1 << (offset + i) for i in range(width)]
    return np.array([sum(c) for r in range(radius + 1) for c in combinations(bits, r)], np.uint64)


def _entries(batches, radius):
    """Each fingerprint under the values near its own, for either segment."""
    near = ball(0, 32, radius)
    for batch in batches:
        marks, nodes = batch.column("mark").to_numpy().view(np.uint64), batch.column("node").to_numpy()
        for at in range(0, len(marks), 4096):
            some = marks[at:at + 4096]
            columns = np.repeat(some, len(near)).view(np.int64), np.repeat(nodes[at:at + 4096], len(near))
            for segment in (0, 1):
                own = some >> np.uint64(32) if segment else some & np.uint64(0xFFFFFFFF)
                value = (own[:, None] ^ near).ravel() | np.uint64(segment << 32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (value.view(np.int64), *columns)], names=["value", "mark", "node"])


def _forest(marks, nodes, distance):
    """Links that join all of these fingerprints that are reachable within ``distance``, at most one for each."""
    found, left = [], np.arange(len(marks))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(marks[left] ^ marks[at]) <= distance
            found += zip(np.full(near.sum(), nodes[at]).tolist(), nodes[left[near]].tolist())
            queue += left[near].tolist()
            left = left[~near]
    return found


def _links(batches, distance, run):
    """Verified links (a, b) from rows sorted by value; rows of values with over ``run`` rows come back as (mark, a)."""
    def out(a, b, marks=None):
        a, b = np.asarray(a, np.int64), np.asarray(b, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64()) if marks is None else pa.array(marks)],
                                          names=["a", "b", "mark"])

    def linked(value, marks, nodes):
        marks, first = marks.view(np.uint64), np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
        sizes = np.diff(np.r_[first, len(value)])
        active = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= SMALL_RUN), sizes))
        for step in range(1, SMALL_RUN):
            active = active[active + step < len(value)]
            active = active[value[active + step] == value[active]]
            if not len(active):
                break
            near = active[np.bitwise_count(marks[active] ^ marks[active + step]) <= distance]
            yield out(nodes[near], nodes[near + step])
        for at, size in zip(first[sizes > SMALL_RUN], sizes[sizes > SMALL_RUN]):
            if found := _forest(marks[at:at + size], nodes[at:at + size], distance):
                yield out(*zip(*found))

    held, large = [np.empty(0, np.int64)] * 3, None  # rows of the value that may go on; the value that is too large
    for batch in batches:
        held = [np.concatenate((h, c.to_numpy())) for h, c in zip(held, batch.columns)]
        if large is not None:
            more = np.searchsorted(held[0], large, "right")
            yield out(held[2][:more], held[2][:more], held[1][:more])
            held = [h[more:] for h in held]
            large = large if not len(held[0]) else None
        if len(held[0]):
            last = np.searchsorted(held[0], held[0][-1])
            if last:
                yield from linked(*(h[:last] for h in held))
                held = [h[last:] for h in held]
            if len(held[0]) > run:
                large = held[0][0]
                yield out(held[2], held[2], held[1])
                held = [h[:0] for h in held]
    if len(held[0]):
        yield from linked(*held)


def _points(batches, distance):
    """Each fingerprint under every 64-bit number within half the distance, rounded up; ``inner``: also rounded down."""
    near, inner = ball(0, 64, (distance + 1) // 2), len(ball(0, 64, distance // 2))
    for batch in batches:
        marks, nodes = batch.column("mark").to_numpy().view(np.uint64), batch.column("node").to_numpy()
        for at in range(0, len(marks), 64):
            some = marks[at:at + 64]
            yield pa.RecordBatch.from_arrays([
                pa.array((some[:, None] ^ near).ravel().view(np.int64)), pa.array(np.repeat(nodes[at:at + 64], len(near))),
                pa.array(np.tile(np.arange(len(near)) < inner, len(some)))], names=["point", "node", "inner"])


def fingerprint_links(marks: DataFrame, distance: int = DISTANCE, run: int = RUN) -> DataFrame:
    """(a, b): links that join exactly the nodes whose fingerprints are connected by steps of up to ``distance`` bits.

    ``marks`` holds distinct fingerprints (mark long) with their node (long).
    """
    radius = (distance // 2 + 1) // 2
    entries = marks.select("mark", "node").mapInArrow(partial(_entries, radius=radius), "value long, mark long, node long")
    found = cut_lineage(marks.sparkSession, entries.repartition("value").sortWithinPartitions("value").mapInArrow(
        partial(_links, distance=distance, run=run), "a long, b long, mark long"), "fingerprint-links")
    links, large = found.where("mark is null").select("a", "b"), found.where("mark is not null")
    if not large.isEmpty():
        points = large.select("mark", F.col("a").alias("node")).distinct().mapInArrow(
            partial(_points, distance=distance), "point long, node long, inner boolean")
        lowest = points.where("inner").groupBy("point").agg(F.min("node").alias("a"))
        links = links.union(points.join(lowest, "point").where("node != a").select("a", F.col("node").alias("b")))
    return links.distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE,
                    distance: int = DISTANCE, run: int = RUN) -> DataFrame:
    """(key, fingerprint, component_id): every row of ``docs`` with the smallest key reachable over near-duplicates.

    The fingerprint is given as 16 hexadecimal digits. Null text counts as empty, and texts without words (fingerprint 0)
    are linked like any other. Rows without a key take the component of their fingerprint, null if no row with it has a
    key. Of rows that repeat a key, each takes the component of its own text, and texts whose smallest key is the same are
    one component. An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    marked = cut_lineage(spark, rows.mapInArrow(partial(_fingerprints, width=width), "key long, mark long"), "fingerprints")
    marks = marked.groupBy("mark").agg(F.min("key").alias("node"))
    links = fingerprint_links(marks.where("node is not null"), distance, run)
    joined = marks.join(connected_components(links), "node", "left").select(
        "mark", F.coalesce("component", "node").alias("component_id"))
    return marked.join(joined, "mark").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents with the smallest doc_id of their near-duplicate group, unchanged; of rows that repeat it, one.

    Rows without a doc_id can't be told apart by it and all stay.
    """
    groups = near_duplicates(docs.where("doc_id is not null"))
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))
