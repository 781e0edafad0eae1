"""Table comparison laws, fingerprints, allow lists, parsing rules and physical plans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions import text as X
from tidemark.functions.dates import parse_run_date, resolve_run_date
from tidemark.operators import batch as B
from tidemark.operators import compare as C
from tidemark.operators.schema import SchemaMismatch
from tidemark.plans import snapshot as ps
from tidemark.plans import transactions as pt

D = dt.date(2024, 1, 1)
SCHEMA = "bar double, foo string, dt date"


def test_shuffled_copy_has_no_differences(spark):
    rows = [(1.0, "a", D), (None, "b", D), (float("nan"), "c", D), (1.0, "a", D)]
    a = spark.createDataFrame(rows, SCHEMA)
    b = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(3)
    assert C.compare_tables(a, b).count() == 0


def test_repeats_count(spark):
    a = spark.createDataFrame([(1.0, "a", D), (1.0, "a", D)], SCHEMA)
    b = spark.createDataFrame([(1.0, "a", D)], SCHEMA)
    out = C.compare_tables(a, b).collect()
    assert [(r["diff"], r["expected_rows"], r["actual_rows"]) for r in out] == [(-1, 2, 1)]


def test_compare_rejects_other_schemas(spark):
    a = spark.createDataFrame([(1.0, "a", D)], SCHEMA)
    b = spark.createDataFrame([("1.0", "a", D)], "bar string, foo string, dt date")
    with pytest.raises(SchemaMismatch):
        C.compare_tables(a, b)


def test_keyed_comparison_with_tolerance(spark):
    e = spark.createDataFrame([(D, 1.0), (dt.date(2024, 1, 2), float("nan")), (dt.date(2024, 1, 3), 5.0)],
                              "dt date, v double")
    a = spark.createDataFrame([(D, 1.0005), (dt.date(2024, 1, 2), float("nan")), (dt.date(2024, 1, 4), 5.0)],
                              "dt date, v double")
    got = {r["dt"]: r["status"] for r in C.compare_keyed(e, a, ["dt"], "v").collect()}
    assert got == {dt.date(2024, 1, 3): "missing", dt.date(2024, 1, 4): "extra"}


def test_fingerprints_ignore_order_and_see_changes(spark):
    rows = [(1.0, "a", D), (float("nan"), "b", D), (None, "c", D), (1.0, "a", D)]

    def fp(rs):
        df = spark.createDataFrame(rs, SCHEMA).repartition(4)
        return C.partition_fingerprints(df).first()["fingerprint"]

    base = fp(rows)
    assert fp(list(reversed(rows))) == base
    assert fp(rows[:-1]) != base
    assert fp(rows + [(2.0, "a", D)]) != base
    assert fp([(1.0, "A", D)] + rows[1:]) != base


def test_allow_lists(spark):
    # Codes with stray blanks, zeros and case, made up for this test.
    df = spark.createDataFrame([("451", "S201"), (" 451", "S201"), ("0451", "S201"), (None, "S201"),
                                ("451", "s201"), ("451", None)], "sku string, store string")
    assert B.filter_allow_lists(df, None, None).count() == 6
    assert B.filter_allow_lists(df, ["451"], None).count() == 3
    assert B.filter_allow_lists(df, ["451"], ["S201"]).count() == 1
    assert B.filter_allow_lists(df, [], None).count() == 0


def test_run_date_rules(spark):
    assert parse_run_date("2023-3-7") == dt.date(2023, 3, 7)
    for bad in ("2023-02-30", "07/03/2023", "2022-%-m-%-d"):
        with pytest.raises(ValueError):
            parse_run_date(bad)
    df = spark.createDataFrame([("2023-3-7", None), ("2023-02-30", None), (None, dt.datetime(2023, 5, 1, 23))],
                               "e string, r timestamp_ntz")
    got = [r[0] for r in df.select(resolve_run_date("e", "r")).collect()]
    assert got == [dt.date(2023, 3, 7), None, dt.date(2023, 5, 1)]


def test_text_parsing_rules(spark):
    # Deliberately dirty delivery values, made up for this test.
    df = spark.createDataFrame([(" 0451 ", " s201", "1,234.50", "2.0", "20230105"),
                                ("451", "S201", "N/A", "", "2023-01-05"),
                                ("451", "S201", "-12", "-3", "20230230"),
                                ("", None, "12,34", "2.5", "2023013")], "sku string, store string, sales string, "
                                                                       "units string, date string")
    cols = X.parsed_txn_columns()
    got = [tuple(r) for r in df.select(*[c.alias(n) for n, c in cols.items()]).collect()]
    assert got[0][0] == "0451" and got[0][1] == "S201" and float(got[0][2]) == 1234.5 and got[0][3] == 2
    assert got[0][4] == dt.date(2023, 1, 5)
    assert got[1][2] is None and got[1][3] is None and got[1][4] == dt.date(2023, 1, 5)
    assert float(got[2][2]) == -12 and got[2][3] == -3 and got[2][4] is None
    assert got[3] == (None, None, None, None, None)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_allow_list_reaches_the_scan(spark, sf001):
    txns = spark.read.parquet(f"{sf001}/store_txns.parquet").select("sku", "store")
    one = _plan(B.filter_allow_lists(txns, ["451"], ["S201"]))
    assert "EqualTo(sku,451)" in one and "EqualTo(store,S201)" in one
    many = _plan(B.filter_allow_lists(txns, ["451", "31"], ["S201", "S202"]))
    pushed = many[many.index("PushedFilters"):]
    assert "In(sku" in pushed and "In(store" in pushed


def test_window_scan_prunes_partitions(spark, sf001):
    plan = _plan(pt.scan_table(spark, f"{sf001}"))
    assert "PartitionFilters: [isnotnull(date" in plan
    assert "20230101" in plan and "20230131" in plan


def test_no_python_evaluation_in_plans(spark, sf001):
    for job in (pt.parse_store_txns, pt.dedupe_store_txns, ps.compare_tables, ps.partition_fingerprints):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_sequence_in_groups_matches_a_plain_window(spark):
    import random

    from pyspark.sql import Window
    from tidemark.operators.ordering import sequence_in_groups

    rnd = random.Random(2)
    # Rows made up for this test. One hot group of most rows, a few small ones, ties on the first order column.
    rows = [("hot" if i % 10 else f"g{i % 7}", rnd.randint(0, 50), f"r{i:05d}", float(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t int, id string, v double")
    got = sequence_in_groups(df, "g", ["t", "id"], ["id", "v"], slices=16)
    w = Window.partitionBy("g").orderBy("t", "id")
    want = df.select("g", "t", "id", "v", F.row_number().over(w).alias("seq"),
                     F.lag("id").over(w).alias("prev_id"), F.lag("v").over(w).alias("prev_v"))
    cols = ["g", "t", "id", "v", "seq", "prev_id", "prev_v"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.collect())


def test_partition_pruned_comparison_equals_full_comparison(spark):
    import random
    rnd = random.Random(9)
    days = [dt.date(2024, 1, d) for d in range(1, 11)]
    base = [(float(rnd.randint(0, 5)), rnd.choice("abc"), rnd.choice(days)) for _ in range(400)]
    other = list(base[:380]) + [(9.0, "z", days[0]), (float("nan"), "a", days[3]), (None, "b", days[3])]
    e = spark.createDataFrame(base, SCHEMA)
    a = spark.createDataFrame(other, SCHEMA)
    full = sorted((tuple(r) for r in C.compare_tables(e, a).collect()), key=repr)
    pruned = sorted((tuple(r) for r in C.compare_tables(e, a, partition_col="dt").collect()), key=repr)
    assert len(full) > 0 and repr(full) == repr(pruned)


def test_partition_differences_count_rows_both_ways(spark):
    a = spark.createDataFrame([(1.0, "a", D), (1.0, "a", D), (float("nan"), "b", D),
                               (2.0, "c", dt.date(2024, 1, 2))], SCHEMA)
    b = spark.createDataFrame([(1.0, "a", D), (float("nan"), "b", D), (None, "x", D),
                               (2.0, "c", dt.date(2024, 1, 2)), (3.0, "d", dt.date(2024, 1, 3))], SCHEMA)
    got = {r["dt"]: (r["rows_a"], r["rows_b"], r["differing"])
           for r in C.partition_differences(a, b, "dt").collect()}
    assert got == {D: (3, 3, 2), dt.date(2024, 1, 2): (1, 1, 0), dt.date(2024, 1, 3): (0, 1, 1)}


def test_changed_values_cover_all_columns_with_a_tolerance(spark):
    schema = "k long, n double, i int, t string, d date, s struct<x int, y string>"
    nan, inf, day = float("nan"), float("inf"), dt.date(2023, 1, 1)
    expected = [(1, 100.0, 1, "a", day, (1, "x")), (2, nan, None, "A", None, None), (3, inf, 5, None, day, (1, "x")),
                (None, 0.0, 0, "", None, (None, None)), (5, 1.0, 1, "gone", None, None)]
    actual = [(1, 100.0009, 1, "a", day, (1, "x")), (2, nan, None, "A", None, None), (3, 1.0, 6, "b", None, (1, "z")),
              (None, 0.0, None, " ", None, None), (6, 1.0, 1, "new", None, None)]
    frames = [spark.createDataFrame(rows, schema).repartition(2) for rows in (expected, actual)]
    found = {(r.k, r.status, r.field, r.expected_number, r.actual_number, r.expected_text, r.actual_text)
             for r in C.changed_values(*frames, ["k"]).collect()}
    assert found == {
        (3, "changed", "n", inf, 1.0, None, None), (3, "changed", "i", 5.0, 6.0, None, None),
        (3, "changed", "t", None, None, None, "b"), (3, "changed", "d", None, None, "2023-01-01", None),
        (3, "changed", "s", None, None, '{"x":1,"y":"x"}', '{"x":1,"y":"z"}'),
        (None, "changed", "i", 0.0, None, None, None), (None, "changed", "t", None, None, "", " "),
        (None, "changed", "s", None, None, "{}", None),
        (5, "missing", None, None, None, None, None), (6, "extra", None, None, None, None, None)}
    with pytest.raises(SchemaMismatch):
        C.changed_values(frames[0], frames[1].withColumn("i", F.col("i").cast("long")), ["k"])
