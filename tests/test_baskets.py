import itertools
from collections import Counter

import pytest

from conftest import ODD, SMALL, duck, same_rows
from tabulon.operators import baskets as ops
from tabulon.plans import cafeteria

# Made-up tickets: a planted rule (cafe + pan -> leche), a redundant superset and a repeated item.
TICKETS = ([["cafe", "pan", "leche"]] * 12 + [["cafe", "pan", "leche", "jugo"]] * 3 + [["cafe", "jugo"]] * 5
           + [["te"]] * 4 + [["pan", "pan", "queso"]] * 2 + [["cafe"]] * 4)


def brute_rules(bs, min_support, min_conf, max_items=10):
    n = len(bs)
    cnt = Counter()
    for b in bs:
        s = sorted(set(b))
        for k in range(1, min(len(s), max_items) + 1):
            for sub in itertools.combinations(s, k):
                cnt[sub] += 1
    out = {}
    for s, c in cnt.items():
        if c * 1000 < min_support * 1000 * n:
            continue
        for y in s:
            x = tuple(v for v in s if v != y)
            cx = cnt[x] if x else n
            if c >= min_conf * cx - 1e-12:
                out[(x, y)] = (c / n, c / cx, (c / cx) / (cnt[(y,)] / n), c)
    return out


@pytest.fixture()
def basket_df(spark):
    return spark.createDataFrame([(i, sorted(set(t))) for i, t in enumerate(TICKETS)], "id int, items array<string>")


def test_rules_match_brute_force(spark, basket_df):
    got = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift, r["count"])
           for r in ops.association_rules(basket_df, 0.05, 0.6).collect()}
    want = brute_rules(TICKETS, 0.05, 0.6)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_pruning_drops_supersets_and_equal_sets(spark, basket_df):
    rules = ops.association_rules(basket_df, 0.05, 0.6)
    got = {(tuple(r.antecedent), r.consequent) for r in ops.prune_redundant(rules).collect()}
    want = brute_rules(TICKETS, 0.05, 0.6)
    sets = {k: frozenset(k[0]) | {k[1]} for k in want}
    keep = {k for k in want if not any(o != k and sets[o] <= sets[k] for o in want)}
    assert got == keep


def test_pruning_keeps_all_when_nothing_is_redundant(spark):
    rules = spark.createDataFrame([(["a"], "b", 0.1, 0.9, 1.0, 1), (["c"], "d", 0.1, 0.9, 1.0, 1)],
                                  "antecedent array<string>, consequent string, support double, confidence double, "
                                  "lift double, count bigint")
    assert ops.prune_redundant(rules).count() == 2


def test_itemsets_threshold_is_exact(spark):
    # 200 baskets, 0.5% support = exactly 1 basket
    bs = spark.createDataFrame([(i, ["x"] if i == 0 else [f"i{i % 7}"]) for i in range(200)], "id int, items array<string>")
    sets, _ = ops.frequent_itemsets(bs, 0.005)
    assert ["x"] in [r["items"] for r in sets.collect()]


def test_dayparts(spark):
    lines = spark.createDataFrame([(1, "10:59:59"), (2, "11:00:00"), (3, " 13:59:00"), (4, "14:00:00"), (5, "sin hora"),
                                   (6, None)], "Id long, Hora string")
    got = {r.Id: (r.hour, r.daypart) for r in ops.with_dayparts(lines).collect()}
    assert got == {1: (10, "Manana"), 2: (11, "MedioDia"), 3: (13, "MedioDia"), 4: (14, "Tarde"), 5: (None, ""),
                   6: (None, "")}


def test_basket_file_round_trip(spark, scratch):
    bs = spark.createDataFrame([(["a", "b"],), (["c, d", "e"],), (["f"],)], "items array<string>")
    ops.write_basket_file(bs, scratch + "/b")
    ops.write_basket_file(bs, scratch + "/b")
    got = sorted(tuple(r["items"]) for r in ops.read_basket_file(spark, scratch + "/b").collect())
    assert got == [("a", "b"), ("e",), ("f",)]


@pytest.mark.parametrize("data", [SMALL, ODD])
@pytest.mark.parametrize("fn,sql", [
    (cafeteria.line_dayparts, cafeteria.LINE_DAYPARTS_SQL), (cafeteria.product_value_counts, cafeteria.VALUE_COUNTS_SQL),
    (cafeteria.cafeteria_baskets, cafeteria.BASKETS_SQL), (cafeteria.basket_file_export, cafeteria.BASKET_FILE_SQL),
])
def test_basket_queries_match_sql(spark, data, fn, sql):
    assert same_rows(fn(spark, data).collect(), duck(data).sql(sql).fetchall())


def test_table_rules_match_brute_force(spark):
    bs = [tuple(r["items"]) for r in cafeteria.cafeteria_baskets(spark, ODD).collect()]
    want = brute_rules(bs, 0.001, 0.85)
    got = {(tuple(r.antecedent), r.consequent) for r in cafeteria.association_rules(spark, ODD).collect()}
    assert got == set(want)
    top = cafeteria.top_rules(spark, ODD).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
