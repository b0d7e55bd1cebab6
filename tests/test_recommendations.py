"""Recommendations against trying every rule on every basket, on baskets and rules made up for the tests."""

import random

from conftest import ODD
from tabulon.operators import baskets as ops
from tabulon.plans import cafeteria


def recommended(baskets, rules):
    for *key, items in baskets:
        met = {}
        for antecedent, product, confidence in rules:
            if set(antecedent) <= set(items) and product not in items:
                met.setdefault(product, []).append(confidence)
        yield from ((*key, product, max(found), len(found)) for product, found in met.items())


def test_recommendations_match_trying_every_rule(spark):
    draw = random.Random(7)
    items = ["a", "b", "c", "d", "A", "b ", "", "è"]
    baskets = [(f"s{i % 3}", None if i % 7 == 0 else str(i), sorted(draw.sample(items, draw.randint(1, 6)))) for i in range(300)]
    rules = {(tuple(sorted(draw.sample(items, draw.randint(0, 3)))), draw.choice(items + ["rare"])) for _ in range(60)}
    rules = [(list(a), y, draw.random()) for a, y in sorted(rules) if y not in a] + [(["never seen"], "a", 1.0)]
    baskets = list({b[:2]: b for b in baskets}.values())
    found = ops.recommend(spark.createDataFrame(baskets, "store string, time string, items array<string>"),
                          spark.createDataFrame(rules, "antecedent array<string>, consequent string, confidence double"), ["store", "time"])
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, recommended(baskets, rules)))


def test_tickets_get_products_they_lack(spark, monkeypatch):
    monkeypatch.setattr(cafeteria, "RULE_CONFIDENCE", 0.3)
    rules = [r for r in cafeteria.association_rules(spark, ODD).collect() if r.consequent not in ("Manana", "MedioDia", "Tarde")]
    baskets = [tuple(r) for r in cafeteria.cafeteria_baskets(spark, ODD).collect()]
    found = cafeteria.basket_recommendations(spark, ODD).collect()
    want = recommended(baskets, [(r.antecedent, r.consequent, r.confidence) for r in rules])
    assert rules and sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))


def test_basket_file_leaves_out_what_would_split_a_line(spark, scratch):
    rows = [(["x\ny", "tea"],), (["a,b"],), (["x\r"],), ([" bun ", "bun"],)]
    ops.write_basket_file(spark.createDataFrame(rows, "items array<string>"), scratch + "/baskets")
    assert sorted(r["items"] for r in ops.read_basket_file(spark, scratch + "/baskets").collect()) == [["bun"], ["tea"]]


def test_summary_of_three_baskets(spark):
    rows = ops.basket_summary(spark.createDataFrame([(["a", "b"],), (["a"],), (["a", "c", "d"],)], "items array<string>"), top=2).collect()
    assert {(r.statistic, r.detail): r.value for r in rows} == {
        ("baskets", None): 3, ("items", None): 4, ("density", None): 0.5, ("mean_size", None): 2, ("max_size", None): 3,
        ("size_1", None): 1, ("size_2", None): 1, ("size_3", None): 1, ("top_1", "a"): 3, ("top_2", "b"): 1}


def test_rules_for_targets_and_from_given_items(spark, scratch):
    """Ten made-up tickets: eight mornings with coffee and bread, two afternoons with coffee alone."""
    lines = [(2 * i + k, "s", f"2020-01-{i + 1:02}", "09:00:00" if i < 8 else "17:00:00", product)
             for i in range(10) for k, product in enumerate(["Cafe", "Pan"][:2 if i < 8 else 1])]
    spark.createDataFrame(lines, "Id long, Local string, Fecha string, Hora string, Producto string").write.parquet(scratch + "/cafeteria_lines.parquet")
    found = {(r.target, *r.antecedent): round(r.confidence, 9) for r in cafeteria.rules_for_consequent(spark, scratch).collect()}
    assert found == {("Cafe",): 1, ("Cafe", "Pan"): 1, ("Cafe", "Manana"): 1, ("Cafe", "Tarde"): 1, ("Cafe", "Manana", "Pan"): 1,
                     ("Manana",): 0.8, ("Manana", "Cafe"): 0.8, ("Manana", "Pan"): 1, ("Manana", "Cafe", "Pan"): 1}
    found = {(*r.antecedent, r.consequent): round(r.confidence, 9) for r in cafeteria.rules_for_antecedent(spark, scratch).collect()}
    assert found == {("Cafe", "Manana"): 0.8, ("Cafe", "Pan"): 0.8, ("Cafe", "Tarde"): 0.2, ("Manana", "Cafe"): 1, ("Manana", "Pan"): 1,
                     ("Tarde", "Cafe"): 1, ("Cafe", "Manana", "Pan"): 1}


def test_rules_are_mined_on_early_days_and_tried_on_late_ones(spark, scratch):
    """Made-up tickets over ten days; bread follows coffee on the first eight, and only now and then later."""
    draw = random.Random(5)
    lines = [(0, "s", f"2020-01-{day:02}", f"{hour:02}:00:00", product) for day in range(1, 11) for hour in range(6, 20)
             for product in ["Cafe"] + ["Pan"] * (day < 9 or draw.random() < 0.3) + ["Te"] * (draw.random() < 0.5)]
    spark.createDataFrame(lines, "Id long, Local string, Fecha string, Hora string, Producto string").write.parquet(scratch + "/cafeteria_lines.parquet")
    baskets = [(r.Fecha, set(r["items"])) for r in cafeteria.cafeteria_baskets(spark, scratch).collect()]
    rows = cafeteria.basket_rule_backtest(spark, scratch).collect()
    assert ((), "Pan") in {(tuple(r.antecedent), r.consequent) for r in rows}
    for r in rows:
        held = [items for day, items in baskets if day > "2020-01-08" and set(r.antecedent) <= items]
        early = [items for day, items in baskets if day <= "2020-01-08" and set(r.antecedent) <= items]
        hits = sum(r.consequent in items for items in held)
        assert (r.late_baskets, r.late_hits) == (len(held), hits) and r.late_confidence == (hits / len(held) if held else None)
        assert abs(r.confidence - sum(r.consequent in items for items in early) / len(early)) < 1e-9 and r.confidence >= 0.85
