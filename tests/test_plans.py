"""Physical plans: no Python evaluation, and year filters reach the Parquet scan."""

import contextlib
import io

import pytest

from starmart.plans import players, quality, sessions, subscriptions, tables

QUERIES = [
    sessions.sessions_by_channel, sessions.monthly_sessions, sessions.sessions_forecast, sessions.sessions_by_status,
    sessions.session_outcome_rates, sessions.session_duration_by_channel, sessions.sessions_per_user,
    sessions.daily_active_users, sessions.top_users_by_playtime, sessions.weekend_vs_weekday_sessions,
    sessions.hourly_session_profile, sessions.new_vs_returning_players, sessions.approx_monthly_active_users,
    sessions.weekly_return_rate, sessions.session_duration_percentiles, subscriptions.subscription_churn_by_cohort,
    subscriptions.plan_mix, subscriptions.monthly_revenue, subscriptions.revenue_forecast, subscriptions.plan_switches,
    subscriptions.revenue_by_payment_method, subscriptions.subscription_lengths_by_plan_type,
    tables.fact_play_session, tables.fact_payments, tables.dim_date, tables.clean_play_sessions,
    quality.foreign_key_coverage, quality.raw_column_coverage, quality.duplicate_session_ids,
    players.user_activity_summary, players.registration_cohort_activity, players.email_domain_registrations,
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, data_dir, query):
    plan = plan_of(query(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_year_reports_push_the_text_prefix_into_the_session_scan(spark, data_dir):
    plan = plan_of(sessions.monthly_sessions(spark, f"{data_dir}/sf0.001"))
    assert "StringStartsWith(start_datetime,2024-)" in plan
    assert "ReadSchema: struct<play_session_id:bigint,start_datetime:string>" in plan


def test_year_range_reaches_the_scan_of_a_published_fact(spark, data_dir, scratch):
    from starmart.plans import job

    out = f"{scratch}/plans-publish"
    job.publish_star_tables(spark, f"{data_dir}/sf0.001", out)
    fact = spark.read.parquet(f"{out}/parquet/fact_play_session")
    plan = plan_of(sessions.monthly_sessions_report(fact, 2024))
    assert "GreaterThanOrEqual(start_datetime,2024-01-01T00:00)" in plan
    assert "LessThan(start_datetime,2025-01-01T00:00)" in plan
