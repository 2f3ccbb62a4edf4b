"""Keys, lookups, percentiles and forecasts against brute-force versions."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.operators import ranks
from starmart.operators.keys import dense_keys
from starmart.operators.lookups import last_wins_lookup, left_enrich
from starmart.operators.ranks import nearest_rank_percentiles
from starmart.operators.trend import forecast


def test_dense_keys_are_1_to_n_in_order_under_any_partitioning(spark):
    rows = [(random.randint(0, 50), i) for i in range(400)]
    for parts in (1, 3, 16):
        df = spark.createDataFrame(rows, "a int, b int").repartition(parts)
        got = dense_keys(df, "k", ["a", "b"]).orderBy("k").collect()
        assert [r.k for r in got] == list(range(1, 401))
        assert [(r.a, r.b) for r in got] == sorted(rows)


def test_lookup_never_fans_out_and_last_wins(spark):
    left = spark.createDataFrame([(1, "A"), (2, "Z"), (3, None)], "id int, code string")
    mapping = spark.createDataFrame([("A", 10, 1), ("A", 20, 2)], "code string, v int, o int")
    got = last_wins_lookup(left, "code", mapping, "code", ["v"], "o").orderBy("id").collect()
    assert [(r.id, r.v) for r in got] == [(1, 20), (2, None), (3, None)]
    right = mapping.withColumnRenamed("code", "rcode")
    assert left_enrich(left, right, "code", "rcode").where(F.col("id") == 1).count() == 2


def _brute_rank(values, pct):
    values = sorted(values)
    r = (pct * len(values) + 99) // 100
    return values[r - 1]


@pytest.mark.parametrize("broadcast_groups", [ranks.BROADCAST_GROUPS, 0])
def test_nearest_rank_percentiles_match_brute_force(spark, monkeypatch, broadcast_groups):
    monkeypatch.setattr(ranks, "BROADCAST_GROUPS", broadcast_groups)
    random.seed(7)
    rows = []
    for g, n in (("a", 1), ("b", 10), ("c", 997), (None, 55)):
        rows += [(g, float(random.randint(0, 40))) for _ in range(n)]
    rows += [("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in nearest_rank_percentiles(df, ["g"], "v", {"p50": 50, "p90": 90, "p99": 99}).collect()}
    for g in ("a", "b", "c", None):
        vals = [v for gg, v in rows if gg == g and v is not None]
        assert got[g].n == len(vals)
        assert (got[g].p50, got[g].p90, got[g].p99) == tuple(_brute_rank(vals, p) for p in (50, 90, 99))


def test_forecast_closes_gaps_and_floors_at_zero(spark):
    s = spark.createDataFrame([("2024-01", 10), ("2024-02", 20), ("2024-05", 30)], "month string, y long")
    got = {r.month: r.f for r in forecast(s, "y", 2025, 12, "f").collect()}
    assert abs(got["2025-01"] - 40) < 1e-9 and abs(got["2025-12"] - 150) < 1e-9
    down = spark.createDataFrame([("2024-01", 30), ("2024-02", 20), ("2024-03", 10)], "month string, y long")
    assert all(abs(r.f) < 1e-9 for r in forecast(down, "y", 2025, 12, "f").collect())
    single = spark.createDataFrame([("2024-01", 30)], "month string, y long")
    assert forecast(single, "y", 2025, 12, "f").count() == 0


def test_date_key_lookup_equals_computed_keys(spark, data_dir):
    from starmart.operators.lookups import date_key_lookup
    from starmart.plans.warehouse import Warehouse

    wh = Warehouse(spark, f"{data_dir}/odd")
    fact = wh.fact_play_session
    looked = date_key_lookup(fact.select("play_session_key", "start_datetime", "start_datetime_date_key"),
                             wh.dim_date, {"start_datetime": "looked_up"})
    assert looked.count() == fact.count()
    assert looked.where(~F.col("looked_up").eqNullSafe(F.col("start_datetime_date_key"))).count() == 0


def test_conform_columns_renames_aliases_and_fills_missing(spark):
    from starmart.operators.conform import conform_columns, project_available

    df = spark.createDataFrame([("W", "Weekly")], "frequency_code string, english_description string")
    out = conform_columns(df, {"payment_frequency_code": (["frequency_code"], 0),
                               "french_description": ((), None)})
    assert out.columns == ["payment_frequency_code", "english_description", "french_description"]
    assert out.first().french_description is None
    assert project_available(out, ["english_description", "ip_address"]).columns == ["english_description"]


def test_next_by_key_matches_a_window_with_a_hot_key(spark):
    from pyspark.sql import Window

    from starmart.operators.windows import next_by_key

    random.seed(3)
    rows = [(1, random.randint(0, 5000), i) for i in range(1500)]          # one hot key
    rows += [(k, random.randint(0, 5000), 10_000 + i) for i, k in enumerate(random.choices(range(2, 40), k=300))]
    rows += [(None, 5, 20_000), (None, 6, 20_001), (7, 1, 20_002)]           # null keys, a single-row key
    df = spark.createDataFrame(rows, "k int, t int, id int")
    got = {r.id: r.next_t for r in next_by_key(df, "k", ["t", "id"], ["t"]).collect()}
    w = Window.partitionBy("k").orderBy("t", "id")
    expected = {r.id: (r.nt if r.k is not None else None)
                for r in df.withColumn("nt", F.lead("t").over(w)).collect()}
    assert got == expected
