"""Isolation forest (Liu, Ting and Zhou, 2008) as Spark jobs.

Each tree is grown from its own random sample of at most ``sample_size`` rows: rows are drawn per tree by a
key hash, the bounded sample of every tree is grouped by tree id and grown with NumPy in ``applyInPandas``
(one small task per tree), and the grown trees (a few hundred nodes each) are broadcast to score every row in
Arrow batches. Scores: 2^(-E[h(x)] / c(m)).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import cut_lineage

EULER = 0.5772156649015329


def average_path(m: float) -> float:
    """c(m): mean path length of an unsuccessful search in a binary search tree of m points."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER) - 2.0 * (m - 1.0) / m


def _grow(x: np.ndarray, rng: np.random.Generator, limit: int) -> list[tuple]:
    """Nodes as (feature, threshold, left, right, size); leaves have feature -1."""
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([-1, 0.0, -1, -1, int(idx.size)])
        if depth >= limit or idx.size <= 1:
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        spread = np.flatnonzero(hi > lo)
        if spread.size == 0:
            return me
        f = int(rng.choice(spread))
        t = float(rng.uniform(lo[f], hi[f]))
        left = idx[sub[:, f] < t]
        right = idx[sub[:, f] >= t]
        nodes[me][0], nodes[me][1] = f, t
        nodes[me][2] = build(left, depth + 1)
        nodes[me][3] = build(right, depth + 1)
        return me

    build(np.arange(x.shape[0]), 0)
    return [tuple(n) for n in nodes]


def _path_lengths(x: np.ndarray, tree: list[tuple]) -> np.ndarray:
    feat = np.array([n[0] for n in tree])
    thr = np.array([n[1] for n in tree])
    left = np.array([n[2] for n in tree])
    right = np.array([n[3] for n in tree])
    size = np.array([n[4] for n in tree])
    node = np.zeros(x.shape[0], dtype=np.int64)
    depth = np.zeros(x.shape[0])
    active = feat[node] >= 0
    while active.any():
        rows = np.flatnonzero(active)
        f = feat[node[rows]]
        go_left = x[rows, f] < thr[node[rows]]
        node[rows] = np.where(go_left, left[node[rows]], right[node[rows]])
        depth[rows] += 1
        active = feat[node] >= 0
    leaf_adj = np.array([average_path(s) for s in size])
    return depth + leaf_adj[node]


def grow_forest(df: DataFrame, key: str, features: list[str], trees: int = 100, sample_size: int = 256, seed: int = 11) -> DataFrame:
    """(tree, node, feature, threshold, left, right, size): a forest grown on ``df`` (one row per key expected), stored as a table.

    Work is linear in rows: every row is offered to every tree by a hash of its own, so that a tree accepts about
    2m rows and keeps its ``sample_size`` lowest hashes (a bounded group). Only accepted pairs of row and tree are
    ever made.
    """
    x = df.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    n = x.count()
    m = int(min(sample_size, max(n, 1)))
    frac = min(1.0, 2.0 * m / max(n, 1)) if n > m else 1.0

    def draw(tree):
        return F.xxhash64(F.col(key), tree, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))

    accepting = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda tree: draw(tree) < frac)
    picked = x.withColumn("tree", F.explode(accepting)).withColumn("_u", draw(F.col("tree")))
    ranked = picked.withColumn("_r", F.row_number().over(Window.partitionBy("tree").orderBy("_u", key)))
    sample = ranked.where(F.col("_r") <= m).drop("_r", "_u")
    limit = int(math.ceil(math.log2(max(m, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed * 100003 + t)
        nodes = _grow(pdf[features].to_numpy(dtype=float), rng, limit)
        return pd.DataFrame({"tree": t, "node": range(len(nodes)), "feature": [nd[0] for nd in nodes],
                             "threshold": [nd[1] for nd in nodes], "left": [nd[2] for nd in nodes],
                             "right": [nd[3] for nd in nodes], "size": [nd[4] for nd in nodes]})

    schema = "tree int, node int, feature int, threshold double, left int, right int, size int"
    return cut_lineage(df.sparkSession, sample.groupBy("tree").applyInPandas(grow, schema), "isolation-forest")


def score_forest(df: DataFrame, key: str, features: list[str], forest: DataFrame) -> DataFrame:
    """(key, score): the anomaly score in (0, 1] of every row of ``df`` under a forest, whatever rows that was grown on.

    The forest is sent to all tasks, at most a few hundred nodes for each tree, and rows stream past it in batches.
    """
    trees: dict[int, list] = {}
    for row in forest.orderBy("tree", "node").collect():
        trees.setdefault(row["tree"], []).append(tuple(row)[2:])
    bc = df.sparkSession.sparkContext.broadcast(list(trees.values()))
    cm = average_path(max((nodes[0][4] for nodes in trees.values()), default=1))  # a root holds the tree's whole sample

    def score(batches):
        trees_local = bc.value
        for pdf in batches:
            xs = pdf[features].to_numpy(dtype=float)
            total = np.zeros(xs.shape[0])
            for tree in trees_local:
                total += _path_lengths(xs, tree)
            mean = total / max(len(trees_local), 1)
            s = np.power(2.0, -mean / cm) if cm > 0 else np.ones(xs.shape[0])
            yield pd.DataFrame({key: pdf[key].to_numpy(), "score": s})

    x = df.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    return x.mapInPandas(score, f"{key} bigint, score double")


def isolation_scores(df: DataFrame, key: str, features: list[str], trees: int = 100, sample_size: int = 256,
                     seed: int = 11) -> DataFrame:
    """Anomaly score in (0, 1] for every row of ``df``, under a forest grown on the same rows."""
    return score_forest(df, key, features, grow_forest(df, key, features, trees, sample_size, seed))
