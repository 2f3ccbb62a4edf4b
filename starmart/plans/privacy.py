"""Requests to be forgotten: personal data goes, totals of play and revenue stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.plans.job import WarehouseRun
from starmart.sources.raw import normalize_columns, parquet_sink, read_raw, table_path, work_dir


def _asked(df: DataFrame, email: Column | str, requests: DataFrame, how: str) -> DataFrame:
    """Rows whose email was named in a request (``left_semi``) or wasn't (``left_anti``)."""
    return df.join(requests, C.comparable_email(email) == requests["_asked"], how)


def forget(tables: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """The four tables with personal data, without that of the people who ask.

    ``requests`` has a column ``email``; case and outer white space don't count.  Someone
    is forgotten in all their accounts' rows if any account or profile of a user id has
    such an email.  Their profiles, accounts and payment methods go; their sessions stay
    without a user id.
    """
    asked = requests.select(C.comparable_email("email").alias("_asked")).where(F.col("_asked").isNotNull()).distinct()
    users, profiles, details = (tables[n] for n in ("app_user", "user_registration", "user_payment_detail"))
    emails = users.select("user_id", "email").unionByName(profiles.select("user_id", "email"))
    people = _asked(emails, "email", asked, "left_semi").select(F.col("user_id").alias("_who")).distinct().checkpoint(eager=True)
    not_theirs = lambda df: df.join(people, df["user_id"] == people["_who"], "left_anti")
    theirs = profiles.join(people, profiles["user_id"] == people["_who"], "left_semi").select(F.col("user_registration_id").alias("_reg"))
    plans = tables["user_plan"]
    paid = plans.join(theirs, plans["user_registration_id"] == theirs["_reg"], "left_semi").select(F.col("payment_detail_id").alias("_paid")).distinct()
    sessions = tables["user_play_session"]
    played = sessions.join(people, sessions["user_id"] == people["_who"], "left")
    return {
        "app_user": not_theirs(users),
        "user_registration": not_theirs(profiles),
        "user_payment_detail": _asked(
            details.join(paid, details["payment_detail_id"] == paid["_paid"], "left_anti"), "payment_method_value", asked, "left_anti"),
        "user_play_session": played.withColumn("user_id", F.when(F.col("_who").isNull(), F.col("user_id"))).drop("_who"),
    }


def forget_players(spark: SparkSession, source_dir: str, requests: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the tables anew without the people who ask, and rebuild the warehouse from them.

    New raw tables go to ``source`` and the warehouse to ``warehouse`` in the output
    folder.  Returns per new table its rows before, those removed, and those that lost
    their user id.
    """
    out = output_dir or work_dir(spark, "forget")
    names = ("app_user", "user_registration", "user_plan", "user_payment_detail", "user_play_session")
    tables = {n: normalize_columns(read_raw(spark, source_dir, n)) for n in names}
    parts = []
    for name, rows in forget(tables, requests).items():
        path = table_path(f"{out}/source", name)
        parquet_sink(rows, path)
        held = F.count("user_id") if "user_id" in rows.columns else F.lit(0)
        before, after = (df.agg(F.count("*").alias("n"), held.alias("held")).first() for df in (tables[name], spark.read.parquet(path)))
        removed = before["n"] - after["n"]
        parts.append((name, before["n"], removed, before["held"] - after["held"] - removed if name == "user_play_session" else 0))
    WarehouseRun(spark, source_dir, f"{out}/warehouse", newer_dir=f"{out}/source").run()
    return spark.createDataFrame(parts, "table_name string, rows bigint, removed bigint, emptied bigint")
