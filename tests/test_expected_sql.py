"""Each query equals its DuckDB expected-result SQL on the shared and the odd tables."""

import decimal

import duckdb
import pytest

from starmart.plans import capacity, charges, history, holdings, people, players, quality, sessions, subscriptions, tables
from starmart.sources.raw import RAW_TABLES

MODULES = (sessions, subscriptions, tables, quality, players, people, charges, holdings, capacity, history)
# every query function with an expected-result SQL constant named after it
CASES = [
    (m, n[: -len("_SQL")].lower())
    for m in MODULES for n in dir(m)
    if n.endswith("_SQL") and not n.startswith("_") and callable(getattr(m, n[: -len("_SQL")].lower(), None))
]


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_expected_sql(spark, tables, module, name):
    folder, con = tables
    expected = sorted((tuple(_norm(x) for x in r) for r in con.execute(getattr(module, name.upper() + "_SQL")).fetchall()), key=_key)
    got = sorted((tuple(_norm(x) for x in r) for r in getattr(module, name)(spark, folder).collect()), key=_key)
    assert got == expected


ZONE_SENSITIVE = ["fact_play_session", "session_duration_percentiles", "weekend_vs_weekday_sessions",
                  "hourly_session_profile", "weekly_return_rate", "monthly_sessions", "dim_date"]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    module = next(m for m in MODULES if hasattr(m, name.upper() + "_SQL"))
    expected = sorted((tuple(_norm(x) for x in r) for r in con.execute(getattr(module, name.upper() + "_SQL")).fetchall()),
                      key=_key)
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = sorted((tuple(_norm(x) for x in r) for r in getattr(module, name)(spark, folder).collect()), key=_key)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected
