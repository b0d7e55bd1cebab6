"""Token ids of a corpus as bit-plane-shuffled chunks with an index.

The format is a Parquet table with one row per chunk of CHUNK ids (the last of a part may be shorter):

- ``part``, ``chunk``: parts follow each other in key order, chunks within a part too; ``n_ids``: ids in the chunk;
- ``keys``, ``starts``: the documents that begin in the chunk and where, counted from the start of the part;
- ``planes``: the ids as little-endian unsigned 32-bit integers, transposed into four byte planes (or 32 bit planes),
  each a zstandard frame. High planes hardly vary and nearly vanish.

The index columns can be read without the planes. Spark's writer commits the table, so a lost executor leaves no
partial file, and any store that Spark reaches can hold it.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulon.session import fresh_work_path
from tabulon.sources.tables import read_table

#: Ids in a chunk, the id that ends a document, and the words remembered before the memory starts anew.
CHUNK, END_ID, REMEMBERED = 1 << 16, 0, 1_000_000

_CHUNKS = "part long, chunk long, n_ids long, keys array<long>, starts array<long>, planes array<binary>"
_READ = "part long, key long, local_start long, n_tokens long, ids_crc32 long"

#: Byte-level vocabularies join a space to the word after it, so nothing spans the place before such a space.
_BREAK, _RUN = re.compile(r" (?=\S)"), re.compile(r" \s")

#: Nor does anything span the place between Latin letters and an ASCII character that isn't one.
_WORD = re.compile(r"([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]+)([\x00-@\[-`{-\x7f].*)?", re.DOTALL)

#: Byte-level vocabularies write visible Latin-1 characters as they are and number the other bytes from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_LETTERS = {byte: 256 + n for n, byte in enumerate(sorted({*range(256)} - _VISIBLE))}


def _packed(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Words(dict):
    """Ids (as bytes) of what follows a space, each encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.tails = tokenizer, tokenizer.model, {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) + len(self.tails) > REMEMBERED:
            self.clear()
            self.tails.clear()
        match = _WORD.fullmatch(piece)
        if not match:
            ids = _packed(self.tokenizer.encode(" " + piece, add_special_tokens=False).ids)
        elif match[2]:
            if (tail := self.tails.get(match[2])) is None:
                tail = self.tails[match[2]] = _packed(self.tokenizer.encode(match[2], add_special_tokens=False).ids)
            ids = self[match[1]] + tail
        else:  # such a word is one pre-token
            letters = f" {piece}".encode().decode("latin-1").translate(_LETTERS)
            ids = _packed([token.id for token in self.model.tokenize(letters)])
        self[piece] = ids
        return ids


class Encoder:
    """A byte-level tokenizer of the ``tokenizers`` library that encodes recurring words once."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.later = _Words(self.tokenizer)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as little-endian unsigned 32-bit integers."""
        first, *rest = _BREAK.split(text) if _RUN.search(text) else text.split(" ")
        return _packed(self.tokenizer.encode(first, add_special_tokens=False).ids) + b"".join(map(self.later.__getitem__, rest))


encoder = lru_cache(maxsize=1)(Encoder)  # one per Python worker


def shuffle_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The ids' byte planes (or bit planes), compressed."""
    table = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    planes = np.packbits(np.unpackbits(table, axis=1).T, axis=1) if bits else table.T
    pack = zstandard.ZstdCompressor(level=3)
    return [pack.compress(np.ascontiguousarray(plane).tobytes()) for plane in planes]


def join_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids back from their byte or bit planes."""
    table = np.stack([np.frombuffer(zstandard.ZstdDecompressor().decompress(p), np.uint8) for p in planes])
    if len(planes) == 32:
        table = np.packbits(np.unpackbits(table, axis=1, count=n_ids).T, axis=1).T
    return np.ascontiguousarray(table.T).view("<u4").ravel()


def _chunks(batches, tokenizer_file, bits):
    """Encode documents in the order they come and cut their ids into chunks."""
    part, encode, end = TaskContext.get().partitionId(), encoder(tokenizer_file).encode, np.array([END_ID], "<u4").tobytes()
    schema = pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("n_ids", pa.int64()), ("keys", pa.list_(pa.int64())),
                        ("starts", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))])
    held, keys, starts, chunk, total = bytearray(), [], [], 0, 0

    def cut(size):
        begun = sum(s < chunk * CHUNK + size for s in starts)
        row = part, chunk, size, keys[:begun], starts[:begun], shuffle_planes(np.frombuffer(bytes(held[:4 * size]), "<u4"), bits)
        del keys[:begun], starts[:begun], held[:4 * size]
        return pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(row, schema)], schema=schema)

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py()) + end
            keys.append(key)
            starts.append(total)
            total += len(ids) // 4
            held += ids
            while len(held) >= 4 * CHUNK:
                yield cut(CHUNK)
                chunk += 1
    if held:
        yield cut(len(held) // 4)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                      bits: bool = False) -> None:
    """Write the ids of all texts to ``path``, in ascending key order (nulls first, repeated keys in any order).

    Each text (null: empty) is encoded whole and ended by END_ID. No rows make an empty table.
    """
    ranged = (docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
              .repartitionByRange("key").sortWithinPartitions("key"))
    chunks = ranged.mapInArrow(partial(_chunks, tokenizer_file=tokenizer_file, bits=bits), _CHUNKS)
    chunks.write.option("compression", "none").parquet(path)


def _documents(batches):
    """Join chunks, sorted by part and number, back into documents. Ids of one unfinished document are held."""
    part, held, waiting = None, b"", []

    def finished(upto):
        nonlocal held
        done, at = [], waiting[0][1] if waiting else 0
        base = at
        while len(waiting) > 1 or waiting and upto is None:
            key, start = waiting.pop(0)
            stop = waiting[0][1] if waiting else base + len(held) // 4
            ids = held[4 * (start - base):4 * (stop - base)]
            done.append((part, key, start, stop - start, zlib.crc32(ids)))
            at = stop
        held = held[4 * (at - base):]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*done)] or [pa.array([], pa.int64())] * 5,
                                          names=["part", "key", "local_start", "n_tokens", "ids_crc32"])

    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != part:
                yield finished(None)
                part, held = row["part"], b""
            held += join_planes(row["planes"], row["n_ids"]).tobytes()
            waiting += zip(row["keys"], row["starts"])
            yield finished(row["chunk"])
    yield finished(None)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(key, start long, n_tokens long, ids_crc32 long): every document as the files hold it, END_ID included."""
    table = spark.read.parquet(path)
    sizes = table.groupBy("part").agg(F.sum("n_ids").alias("ids"))  # one row per part
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    docs = table.repartitionByRange("part").sortWithinPartitions("part", "chunk").mapInArrow(_documents, _READ)
    return docs.join(F.broadcast(offsets), "part").select(
        "key", (F.col("before") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents below the shared folder, and return what they hold."""
    path = fresh_work_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path).withColumnRenamed("key", "doc_id")
