"""The full job with optional inputs missing: only dependent tables switch off."""

import shutil
import tempfile

import pytest

from starmart.plans import job, quality
from starmart.plans.warehouse import Warehouse

ALL = ["channel_code", "status_code", "plan_payment_frequency", "subscription_plan", "app_user",
       "user_registration", "user_plan", "user_payment_detail", "user_play_session"]


def _subset(data_dir, scratch, missing):
    folder = tempfile.mkdtemp(prefix="missing-", dir=scratch)
    for t in ALL:
        if t not in missing:
            shutil.copyfile(f"{data_dir}/sf0.001/{t}.parquet", f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("missing,absent", [
    (["user_play_session"], {"fact_play_session"}),
    (["plan_payment_frequency"], set()),
    (["user_registration"], {"dim_user"}),
])
def test_build_skips_only_dependent_tables(spark, data_dir, scratch, missing, absent):
    folder = _subset(data_dir, scratch, missing)
    rows = {r.table_name: r.rows for r in job.build_star_warehouse(spark, folder, f"{folder}-out").collect()}
    expected = {"dim_date", "dim_channel", "dim_status", "dim_plan", "dim_user", "fact_play_session",
                "fact_subscription", "fact_payments"} - absent
    assert set(rows) == expected
    assert all(n > 0 for n in rows.values())


def test_summary_without_sessions(spark, data_dir, scratch):
    folder = _subset(data_dir, scratch, ["user_play_session"])
    summary = {(r.metric, r.label): r.value for r in job.etl_run_summary(spark, folder, f"{folder}-etl").collect()}
    assert sum(1 for m, _ in summary if m == "input_loaded") == 8
    assert summary[("checks_run", None)] == 8
    assert not any(m == "sessions_2024" for m, _ in summary)
    assert ("gross_revenue_2024", None) in summary


def test_plan_labels_fall_back_to_codes(spark, data_dir, scratch):
    folder = _subset(data_dir, scratch, ["plan_payment_frequency"])
    wh = Warehouse(spark, folder)
    plans = wh.dim_plan.collect()
    assert all(r.payment_frequency_desc_en is None for r in plans)
    assert [r.plan_key for r in plans] == list(range(1, len(plans) + 1))
    dims = {n: wh.table(n) for n in ("dim_date", "dim_channel", "dim_status", "dim_plan", "dim_user")}
    assert len(quality.data_quality_checks(dims, wh.fact_play_session).collect()) == 11


def test_star_queries_are_empty_with_their_columns_when_inputs_miss(spark, data_dir, scratch):
    from starmart.plans import tables

    folder = _subset(data_dir, scratch, ["user_registration", "user_play_session"])
    for name in ("dim_user", "fact_play_session"):
        df = getattr(tables, name)(spark, folder)
        assert df.count() == 0
        assert df.schema.simpleString() == spark.createDataFrame([], tables.STAR_SCHEMAS[name]).schema.simpleString()
    built = tables.fact_payments(spark, f"{data_dir}/sf0.001")
    assert built.schema.simpleString() == spark.createDataFrame([], tables.STAR_SCHEMAS["fact_payments"]).schema.simpleString()


def test_built_star_tables_have_the_declared_types(spark, data_dir):
    from starmart.plans import tables

    for name, ddl in tables.STAR_SCHEMAS.items():
        built = getattr(tables, name)(spark, f"{data_dir}/sf0.001")
        assert built.schema.simpleString() == spark.createDataFrame([], ddl).schema.simpleString(), name


def test_checks_on_an_empty_channel_table_are_left_out(spark, data_dir, scratch):
    folder = _subset(data_dir, scratch, ["channel_code"])
    spark.read.parquet(f"{data_dir}/sf0.001/channel_code.parquet").limit(0).write.parquet(f"{folder}/channel_code.parquet")
    rows = quality.data_quality_report(spark, folder).collect()
    assert [r.position for r in rows] == list(range(1, 9)) and not any("channel" in r.check for r in rows)
    job.build_star_warehouse(spark, folder, f"{folder}-out")
    written = spark.read.option("header", True).csv(f"{folder}-out/data_quality_checks").collect()
    assert [r.check for r in written] == [r.check for r in rows]
