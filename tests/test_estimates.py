"""Jobs without an exact result: sketches within their error bounds, the model on held-out rows."""

import datetime as dt
import random

from tests.rows import duck_rows
from tidemark.operators import model as M
from tidemark.plans import snapshot as ps
from tidemark.plans import transactions as pt


def test_distinct_skus_within_five_percent(spark, sf001):
    got = {r["date"]: r["skus"] for r in pt.approx_distinct_skus_per_date(spark, sf001).collect()}
    _, exact = duck_rows(sf001, """SELECT "date", count(DISTINCT CASE WHEN trim(sku) <> '' THEN trim(sku) END)
        FROM store_txns WHERE "date" IS NOT NULL GROUP BY "date\"""")
    assert set(got) == {d for d, _ in exact}
    for d, n in exact:
        assert abs(got[d] - n) <= 0.05 * n, d


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r["dt"]: r for r in ps.approx_bar_quantiles(spark, sf001).collect()}
    _, exact = duck_rows(sf001, """SELECT dt, list_sort(list(bar)) FROM snapshot_rows
        WHERE bar IS NOT NULL AND NOT isnan(bar) GROUP BY dt""")
    assert set(got) == {d for d, _ in exact}
    for d, values in exact:
        n = len(values)
        assert got[d]["rows"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            lo = max(1, round(q * n - 0.01 * n))
            hi = min(n, round(q * n + 0.01 * n))
            assert values[lo - 1] <= got[d][col] <= values[hi - 1], (d, col)


def test_top_skus_per_store_bounds(spark, sf001):
    got = {}
    for r in pt.approx_top_skus_per_store(spark, sf001).collect():
        got.setdefault(r["store"], {})[r["sku"]] = (r["rank"], r["lines"])
    _, exact = duck_rows(sf001, """SELECT upper(trim(store)) s, trim(sku) k, count(*) FROM store_txns
        WHERE trim(store) <> '' AND trim(sku) <> '' GROUP BY s, k""")
    per_store = {}
    for s, k, n in exact:
        per_store.setdefault(s, {})[k] = n
    assert set(got) == set(per_store)
    for s, counts in per_store.items():
        total = sum(counts.values())
        tenth = sorted(counts.values(), reverse=True)[:10][-1]
        listed = got[s]
        assert sorted(rank for rank, _ in listed.values()) == list(range(1, len(listed) + 1))
        for sku, (_, est) in listed.items():
            assert abs(est - counts[sku]) <= 0.01 * total
        for sku, n in counts.items():
            if n > tenth + 0.02 * total:
                assert sku in listed, (s, sku)


def test_units_model_predicts_held_out_lines(spark):
    # Transaction lines made up for this test: units follow the amount.
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        units = rnd.randint(1, 9)
        price = 2.5 if i % 2 else 4.0
        rows.append(("451", "S20" + str(1 + i % 3), f"{units * price:.2f}", str(units),
                     (dt.date(2023, 1, 2) + dt.timedelta(days=i % 28)).strftime("%Y%m%d")))
    df = spark.createDataFrame(rows, "sku string, store string, sales string, units string, date string")
    df = df.selectExpr("*", "'f.csv' AS source_file", "CAST(0 AS BIGINT) AS line_no")
    train, test = M.training_rows(df).randomSplit([0.8, 0.2], seed=11)
    fitted = M.fit_units_model(train, 200, 0.05, 1e-6)
    from pyspark.ml.evaluation import RegressionEvaluator
    held_out = RegressionEvaluator(labelCol="label", metricName="rmse").evaluate(fitted.model.transform(test))
    baseline = test.agg({"label": "stddev"}).first()[0]
    assert held_out < 0.5 * baseline


def test_quantiles_of_large_and_small_groups(spark):
    from tidemark.operators.sketches import group_quantiles
    rnd = random.Random(5)
    rows = [("big", rnd.random()) for _ in range(3000)] + [("small", float(i)) for i in range(1, 20)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in group_quantiles(df, "g", "v", [0.5, 0.95], ["p50", "p95"], slices=5).collect()}
    big = sorted(v for g, v in rows if g == "big")
    for q, col in ((0.5, "p50"), (0.95, "p95")):
        rank = big.index(got["big"][col]) + 1
        assert abs(rank - q * 3000) <= 0.01 * 3000
    assert got["small"]["p50"] == 10.0 and got["small"]["p95"] == 18.0
