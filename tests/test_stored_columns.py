"""Raw tables are read with the columns they have, whatever an export calls them."""

import tempfile

from pyspark.sql import functions as F

from starmart.plans import job, tables
from starmart.plans.warehouse import Warehouse


def test_renamed_missing_and_extra_columns(spark, scratch):
    # Made-up code tables: other names, no description, an extra column.
    folder = tempfile.mkdtemp(prefix="renamed-", dir=scratch)
    statuses = spark.createDataFrame([("DONE", "Done", "x"), ("STOP", "Stopped", "x")], ["Status_Code", " English_Description", "note"])
    statuses.coalesce(1).write.parquet(f"{folder}/status_code.parquet")
    spark.createDataFrame([("WEB",), ("APP",)], ["play_session_channel_code"]).coalesce(1).write.parquet(f"{folder}/channel_code.parquet")
    assert [tuple(r) for r in tables.dim_status(spark, folder).orderBy("status_key").collect()] == [(1, "DONE", "Done"), (2, "STOP", "Stopped")]
    assert [tuple(r) for r in tables.dim_channel(spark, folder).orderBy("channel_key").collect()] == [(1, "WEB", "WEB"), (2, "APP", "APP")]
    names = [tuple(r) for r in tables.normalize_column_names(spark, folder).collect()]
    assert ("status_code", 2, " English_Description", "english_description") in names and len(names) == 4
    assert {r.source_table: r.columns for r in tables.load_raw_sources(spark, folder).collect()} == {"status_code": 3, "channel_code": 1}
    exported = {r.source_table: r for r in job.csv_export_reload(spark, folder).collect()}
    assert set(exported) == {"status_code", "channel_code"}


def test_csv_exports_give_the_same_star_tables(spark, data_dir, scratch):
    source, folder = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="csv-", dir=scratch)
    for name in ("channel_code", "status_code", "user_play_session", "app_user", "user_registration"):
        spark.read.parquet(f"{source}/{name}.parquet").coalesce(1).write.option("header", True).option("escape", '"').csv(f"{folder}/{name}.csv")
    for name in ("dim_channel", "dim_status", "fact_play_session"):
        a, b = (Warehouse(spark, d).table(name) for d in (source, folder))
        assert a.schema.simpleString() == b.schema.simpleString()
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name


def test_a_rerun_leaves_no_stale_rows(spark, data_dir, scratch):
    folder, out = (tempfile.mkdtemp(prefix="rerun-", dir=scratch) for _ in range(2))
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
    for name in ("channel_code", "status_code"):
        read(name).write.parquet(f"{folder}/{name}.parquet")
    read("user_play_session").write.parquet(f"{folder}/user_play_session.parquet")
    first = {r.table_name for r in job.build_star_warehouse(spark, folder, out).collect()}
    read("user_play_session").where(F.lit(False)).write.mode("overwrite").parquet(f"{folder}/user_play_session.parquet")
    second = {r.table_name for r in job.build_star_warehouse(spark, folder, out).collect()}
    assert "fact_play_session" in first - second
    left = {r.output for r in job.stored_outputs(spark, out).collect()}
    assert left == second | {"data_quality_checks"}
    assert job.stored_output(spark, f"{out}/csv/fact_play_session", "csv") is None
