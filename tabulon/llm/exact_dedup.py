"""Exact deduplication: equal texts find one owner in radix tries that hold their full bytes.

Every input partition first collapses its own copies in a trie, so that a text shared by a third of all documents
reaches the next step once per partition. The distinct texts are then dealt by length and content hash; a trie per
task compares full byte strings, and its terminal nodes keep the smallest identifier. Rows arrive sorted by length and
hash, so that a full trie can be written out and freed between two cells: no later text belongs to it. Documents
get their owner back through the number of their collapsed entry, never through the text itself.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.radix_trie import RadixTrie
from tabulon.session import cut_lineage
from tabulon.sources.tables import read_table

#: Bytes of text that a trie holds before it is written out, and that an output batch holds.
TRIE_BYTES, BATCH_BYTES = 64 << 20, 16 << 20
#: The identifier of rows without a key: any other is smaller.
NO_KEY = (1 << 63) - 1

_COLLAPSED = "entry long, row long, identifier long, copies long, text binary"
_OWNED = "entry long, owner_row long, owner long, copies long, text_sha256 string"


def _batches(rows, schema, weight):
    """Arrow batches of the rows, each of about BATCH_BYTES by ``weight``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += weight(row)
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _collapse(batches):
    """A row for each document (entry, row), and one for each distinct text of the partition, with its bytes."""
    number = TaskContext.get().partitionId() << 33
    schema = pa.schema([("entry", pa.int64()), ("row", pa.int64()), ("identifier", pa.int64()),
                        ("copies", pa.int64()), ("text", pa.binary())])

    def rows():
        trie, row = RadixTrie(), number
        for batch in batches:
            for identifier, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                node = trie.terminal(text.lower())
                if node.value is None:
                    node.value = [row, row, identifier, 0]
                held = node.value
                held[3] += 1
                if identifier < held[2]:
                    held[1:3] = row, identifier
                yield held[0], row, identifier, None, None
                row += 1
                if trie.size > TRIE_BYTES:
                    yield from ((*value, text) for text, value in trie.items())
                    trie = RadixTrie()
        yield from ((*value, text) for text, value in trie.items())

    yield from _batches(rows(), schema, lambda r: 40 + len(r[4] or b""))


def _own(batches):
    """For each entry the owner of its text: the smallest identifier among all entries with the same bytes."""
    schema = pa.schema([("entry", pa.int64()), ("owner_row", pa.int64()), ("owner", pa.int64()),
                        ("copies", pa.int64()), ("text_sha256", pa.string())])

    def written(trie):
        for text, (owner, row, copies, entries) in trie.items():
            digest = hashlib.sha256(text).hexdigest()
            yield from ((entry, row, owner, copies, digest) for entry in entries)

    def rows():
        trie, cell = RadixTrie(), None
        for batch in batches:
            for length, content, entry, row, identifier, copies, text in zip(*(c.to_pylist() for c in batch.columns)):
                if trie.size > TRIE_BYTES and cell != (length, content):
                    yield from written(trie)
                    trie = RadixTrie()
                cell = length, content
                node = trie.terminal(text)
                held = node.value or (NO_KEY, row, 0, [])
                held[3].append(entry)
                node.value = (*min(held[:2], (identifier, row)), held[2] + copies, held[3])
        yield from written(trie)

    yield from _batches(rows(), schema, lambda r: 120)


def find_owners(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """(key, keep_id, group_size long, kept boolean, text_sha256): one row per row of ``docs``, dropped ones too.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of equal texts the row with the
    ``keep`` ("smallest" or "largest") key stays; rows without a key come last, and of rows that repeat a key one
    stays. Only the two named columns are read. An empty table gives no rows.
    """
    spark = docs.sparkSession
    flip = F.bitwise_not if keep == "largest" else lambda c: c  # reverses the order of integers without overflow
    rows = docs.select(F.coalesce(flip(F.col(key).cast("long")), F.lit(NO_KEY)), F.coalesce(text, F.lit("")))
    stored = cut_lineage(spark, rows.mapInArrow(_collapse, _COLLAPSED), "collapsed-texts")

    texts = stored.where(F.col("text").isNotNull()).select(
        F.length("text").alias("length"), F.xxhash64("text").alias("content"), "entry", "row", "identifier", "copies", "text")
    owners = (texts.repartition("length", "content").sortWithinPartitions("length", "content")
              .mapInArrow(_own, _OWNED))
    back = lambda c: F.when(F.col(c) != NO_KEY, flip(F.col(c)))
    return stored.where(F.col("text").isNull()).drop("copies", "text").join(owners, "entry").select(
        back("identifier").alias(key), back("owner").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("owner_row")).alias("kept"), "text_sha256")


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The owner of every document's text; of equal texts the largest doc_id stays."""
    return find_owners(read_table(spark, data_dir, "documents"), keep="largest")
