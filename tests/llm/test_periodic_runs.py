"""Periodic runs against a brute-force search, on word sequences made up for the tests."""

import hashlib
import random

from tabulon.llm.periodic_runs import collapse_runs, longest_run


def runs_of(words):
    """(start, length, period) of all runs, by trying every period from every start."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                found.setdefault((at - period, end), period)
            at = max(end, at + 1)
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda run: (run[0], run[2]))


def made_up(draw):
    words = [f"w{draw.randint(0, draw.choice([1, 3, 60]))}" for _ in range(draw.randint(0, 500))]
    for _ in range(draw.randint(0, 4) if len(words) > 8 else 0):
        at = draw.randrange(len(words))
        period = draw.randint(1, (len(words) - at) // draw.randint(2, 8) + 1)
        for i in range(at + period, min(len(words), at + period * draw.randint(2, 7) + draw.randint(0, period))):
            words[i] = words[i - period]
    return words


def test_runs_match_brute_force(spark):
    draw = random.Random(8)
    texts = [" ".join(made_up(draw)) for _ in range(400)]
    texts += [None, "", " \t\n ", "a " * 5, "a " * 6, "a  b\na b a b\ta b ", "A a " * 9, "é ü é ü é ü é ü", texts[0], "x " * 40_000,
              " ".join(str(i % 9000) for i in range(50_000))]
    rows = [(i if i % 50 else None, text, "clash") for i, text in enumerate(texts)]
    found = longest_run(collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))).collect()
    assert sorted(map(repr, rows)) == sorted(repr(tuple(r.document)) for r in found)
    for row in found:
        words = (row.document.text or "").split()
        small = len(words) < 1000
        runs = runs_of(words) if small else [tuple(r) for r in row.runs]
        assert [tuple(r) for r in row.runs] == runs and row.n_runs == len(runs)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row.collapsed_sha256 == hashlib.sha256(row.collapsed.encode()).hexdigest()
        assert row.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        assert (row.start, row.length, row.period) == best
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    long = {len(r.document.text): [tuple(x) for x in r.runs] for r in found if r.document.text and len(r.document.text) > 70_000}
    assert sorted(long.values()) == [[(0, 40_000, 1)], [(0, 50_000, 9000)]]


def test_no_documents(spark):
    assert longest_run(collapse_runs(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
