"""Tasks stay small on large tables: what the plans and files that bound them look like."""

import re

from starmart.plans import holdings, incremental, job
from starmart.plans.sessions import distinct_sessions
from starmart.sources import raw
from starmart.streaming import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def small_source(spark, folder):
    """A table with a line break, a quote and a repeated row, made up for the test."""
    rows = [("WEB", 'a "b"\nc', "x"), ("APP", None, ""), ("APP", None, "")]
    columns = "play_session_channel_code string, english_description string, french_description string"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/channel_code.parquet")
    return folder


def test_csv_files_have_a_limited_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(raw, "CSV_FILE_ROWS", 10)
    df = spark.range(0, 35, 1, 1).selectExpr("cast(id as string) id", "concat('a\n', id) text")
    raw.csv_sink(df, f"{tmp_path}/t")
    back = raw.csv_scan(spark, f"{tmp_path}/t")
    assert len(back.inputFiles()) == 4
    assert sorted(back.collect()) == sorted(df.collect())


def test_copies_of_sessions_are_found_after_dealing_rows_by_key(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "b"), (None, "b")], "play_session_key int, code string")
    found = distinct_sessions(rows)
    assert "Aggregate" not in plan(found).split("Exchange", 1)[1]
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.distinct().collect()))


def test_exported_rows_are_compared_after_dealing_them_out(spark, tmp_path):
    out = job.csv_export_reload(spark, small_source(spark, f"{tmp_path}/in"), f"{tmp_path}/out")
    assert "Aggregate" not in plan(out).split("REPARTITION_BY_NUM", 1)[1]
    assert [tuple(r) for r in out.collect()] == [("channel_code", 3, 0)]


def test_columns_are_described_one_at_a_time(spark, tmp_path):
    out = job.warehouse_columns(spark, small_source(spark, f"{tmp_path}/in"), f"{tmp_path}/out")
    assert "Expand" not in plan(out)
    assert {tuple(r) for r in out.collect()} == {
        ("dim_channel", "channel_key", 2, 2, 2), ("dim_channel", "channel_code", 2, 2, 2), ("dim_channel", "channel_name", 2, 1, 1)}


def test_a_delivery_meets_only_stored_rows_with_its_keys(spark, tmp_path, monkeypatch):
    table, asked = incremental.StoredTable(spark, f"{tmp_path}/t", "id"), []
    table.load(spark.createDataFrame([(i, "a") for i in range(50)], "id int, v string"))
    current = table._current
    monkeypatch.setattr(table, "_current", lambda folders, keys=None: asked.append(current(folders, keys).count()) or current(folders, keys))
    assert table.load(spark.createDataFrame([(3, "b"), (4, "a"), (60, "c")], "id int, v string")) == (1, 1, 51)
    assert asked == [2]


def test_state_entries_are_written_without_looking_them_up(spark):
    jobs.use_rocksdb_state(spark)
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows") == "false"


def test_sessions_of_held_plans_are_dealt_by_key_first(spark, data_dir):
    found = plan(holdings.sessions_by_plan_held(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"hashpartitioning\(play_session_key#\d+L?, \d+\), REPARTITION_BY_COL", found)


def test_more_sessions_and_days_are_shared_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(holdings, "TASK_SESSIONS", 2)
    tables = {
        "user_play_session": spark.range(45).selectExpr(
            "id AS play_session_id", "id % 20 AS user_id", "'2024-03-01T10:00:00' AS start_datetime", "'2024-03-01T10:30:00' AS end_datetime",
            "'WEB' AS channel_code", "'DONE' AS status_code"),
        "user_registration": spark.range(10).selectExpr("id AS user_registration_id", "id AS user_id"),
        "user_plan": spark.range(10).selectExpr(
            "id AS user_registration_id", "id AS payment_detail_id", "1L AS plan_id", "'2024-01-01' AS start_date", "'9999-01-01' AS end_date"),
        "subscription_plan": spark.sql("SELECT 1L AS plan_id, 'M' AS payment_frequency_code, '5.00' AS cost_amount"),
        "plan_payment_frequency": spark.sql("SELECT 'M' AS payment_frequency_code, 'Monthly' AS english_description, 'Mensuel' AS french_description"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    out = holdings.sessions_by_plan_held(spark, str(tmp_path))
    shared = re.findall(r"hashpartitioning\(([^)]*), 23\), REPARTITION_BY_NUM", plan(out))
    assert {re.sub(r"#\d+L?", "", columns) for columns in shared} == {"play_session_key", "user_id, day", "user_id"}
    assert {tuple(r) for r in out.collect()} == {("2024-03", None, 20, 10, 600.0), ("2024-03", "Subscription (Monthly)", 25, 10, 750.0)}
