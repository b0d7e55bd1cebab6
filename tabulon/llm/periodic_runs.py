"""Find stretches of words that repeat with a short period, and keep one period of each.

A run is a maximal stretch that agrees with itself ``period`` words earlier and is at least REPEATS periods long. The words of
a batch are read as one sequence. A word's earlier occurrences continue diagonals: a diagonal is a lag whose words have
matched without a break. One that ends long enough is a run.

Frequent words would have far too many earlier occurrences in a long text. So for lags above NEAR, a word counts as the same
only if the next ``size`` words are the same too. Within a run such a sequence, when at least a period long, was last seen
exactly one period earlier, so that only its latest occurrence matters. Sizes double up to a quarter of the longest text:
the work is n log n whatever the text, and no run is lost.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A run has at least so many periods and so many words.
REPEATS, LEAST = 4, 6
#: Lags up to this one are followed word by word.
NEAR = 16
#: Words of different texts that are searched together.
BLOCK_WORDS = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _stretches(on: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, on, False].astype(np.int8)))
    return edges[::2], edges[1::2]


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) by start and period, of all runs in ``words``.

    ``words`` holds word numbers of texts of the given ``sizes``, each text ended by a number that occurs nowhere else.
    """
    found = []
    most = int(sizes.max(initial=0)) // REPEATS
    for lag in range(1, min(NEAR, most) + 1):
        start, end = _stretches(words[lag:] == words[:-lag])
        long = end - start >= max(REPEATS * lag, LEAST) - lag
        found.append(np.stack([start[long], end[long] + lag, np.full(long.sum(), lag)], axis=1))
    codes, size = words.astype(np.uint64) * _MIX, 1
    room = np.repeat(sizes, sizes + 1)
    while size < most:  # codes[i] stands for the ``size`` words from i on
        codes = codes[:-size] * _MIX + (codes[size:] ^ codes[size:] >> np.uint64(29))
        size *= 2
        if size <= NEAR:
            continue
        at = np.flatnonzero(room[:len(codes)] > REPEATS * (size // 2))
        order = at[np.argsort(codes[at], kind="stable")]
        lags = np.zeros(len(codes), np.int64)
        again = codes[order[1:]] == codes[order[:-1]]
        lags[order[1:][again]] = (order[1:] - order[:-1])[again]
        lags[(lags <= max(size // 2, NEAR)) | (lags > size)] = 0
        change = np.flatnonzero(np.diff(np.r_[0, lags, 0]))
        start, end = change[:-1], change[1:]
        lag = lags[start] if len(start) else start
        long = (lag > 0) & (end + size - start >= (REPEATS - 1) * lag)
        for a, b, period in zip(start[long].tolist(), (end[long] + size - 1).tolist(), lag[long].tolist()):
            if np.array_equal(words[a:b], words[a - period:b - period]) and b - a + period >= REPEATS * period:
                found.append(np.array([[a - period, b, period]]))
    runs = np.concatenate([*found, np.empty((0, 3), np.int64)])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][:len(runs)]]  # the others: multiples of a period
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return np.stack([runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)


def _described(texts: list[list[bytes]]):
    """(runs, text without repeats) of each text, given as words."""
    number = defaultdict(count().__next__)
    sizes = np.array([len(words) for words in texts], np.int64)
    parts = []
    for at, words in enumerate(texts):
        parts += [np.fromiter(map(number.__getitem__, words), np.int64, len(words)), np.array([-1 - at])]
    runs = find_runs(np.concatenate(parts), sizes)
    first = np.cumsum(sizes + 1) - sizes - 1
    owner = np.searchsorted(first, runs[:, 0], "right") - 1
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for at, words in enumerate(texts):
        own = runs[bounds[at]:bounds[at + 1]] - [first[at], 0, 0]
        if len(own):
            keep = np.zeros(len(words) + 1, np.int64)
            np.add.at(keep, own[:, 0] + own[:, 2], 1)
            np.add.at(keep, own[:, 0] + own[:, 1], -1)
            words = [w for w, inside in zip(words, np.cumsum(keep).tolist()) if not inside]
        yield own.tolist(), b" ".join(words)


_FOUND = pa.schema([
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
    ("runs_sha256", pa.string()), ("collapsed", pa.string()), ("collapsed_sha256", pa.string())])


def _search(batches):
    def found(texts, rows):
        made = [([dict(zip(("start", "length", "period"), run)) for run in runs],
                 hashlib.sha256("".join("%d,%d,%d\n" % tuple(run) for run in runs).encode()).hexdigest(),
                 kept.decode(), hashlib.sha256(kept).hexdigest()) for runs, kept in _described(texts)]
        return pa.RecordBatch.from_arrays([rows.column("document"), *(pa.array(c, f.type) for c, f in zip(zip(*made), _FOUND))],
                                          names=["document", *_FOUND.names])

    for batch in batches:
        held, size, first = [], 0, 0
        for at, text in enumerate(batch.column("text").cast(pa.binary()), 1):
            held.append(text.as_py().split())
            size += len(held[-1])
            if size >= BLOCK_WORDS or at == len(batch):
                yield found(held, batch.slice(first, at - first))
                held, size, first = [], 0, at


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """(document struct, runs, runs_sha256, collapsed, collapsed_sha256): every row of ``docs`` with its periodic runs.

    Words end at ASCII white space and are compared unchanged. ``runs`` are (start, length, period) in words from 0, by start
    and period; ``collapsed`` has one period of each, its words joined by single spaces. Runs may overlap: a word goes if any
    run holds it after that run's first period. Null, empty and blank texts have no runs and collapse to "". Every row is
    judged alone, so repeated rows and ids stay, and an empty table gives no rows. The whole row travels in ``document``.
    """
    rows = docs.select(F.struct("*").alias("document"), F.coalesce(text, F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["document"], *T.StructType.fromDDL(
        "runs array<struct<start: long, length: long, period: long>>, runs_sha256 string, collapsed string, collapsed_sha256 string").fields])
    return rows.mapInArrow(_search, schema)


def longest_run(found: DataFrame) -> DataFrame:
    """Add ``n_runs`` and the ``start``, ``length``, ``period`` and ``exponent_milli`` of the longest run (null without any)."""
    first = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    best = found.withColumn("best", first)
    length, period = F.col("best.length"), -F.col("best.period")
    return best.select(*found.columns, F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), length.alias("length"),
                       period.alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"))
