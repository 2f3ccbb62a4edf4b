"""People behind accounts: which accounts belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.operators.components import components
from starmart.plans.warehouse import Warehouse, star_sql


def usable_address(email: Column | str) -> Column:
    """An email address in comparable form; null if it can't tell people apart.

    Case and outer white space don't count.  An address without ``@``, or with
    nothing or only a null token before it, belongs to nobody.
    """
    address = C.comparable_email(email)
    owner = F.substring_index(address, "@", 1)
    nobody = [t.lower() for t in C.NULL_TOKENS]
    return F.when(address.contains("@") & ~owner.isin(*nobody), address)


def linked_accounts_report(users: DataFrame, registrations: DataFrame | None) -> DataFrame:
    """One row per account with its person: all accounts that addresses connect.

    Each account is linked to the smallest account of every address it has, so an
    address that very many accounts share adds one link per account, not one per pair.
    """
    accounts = users.select("user_id").distinct()
    held = users.select("user_id", usable_address("email").alias("address"))
    if registrations is not None:
        others = registrations.select("user_id", usable_address("email").alias("address"))
        held = held.unionByName(others.join(accounts, "user_id", "left_semi"))
    held = held.where(F.col("address").isNotNull()).distinct()
    firsts = held.groupBy("address").agg(F.min("user_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    people = components(held.join(firsts, "address").select("user_id", "first"))
    named = accounts.join(people, F.col("user_id") == F.col("node"), "left").select(
        "user_id", F.coalesce("component", "user_id").alias("person_id"))
    # only people with several accounts have a row here
    sizes = people.groupBy(F.col("component").alias("person_id")).agg((F.count("*") + 1).alias("accounts"))
    return named.join(sizes, "person_id", "left").select(
        "user_id", "person_id", F.coalesce("accounts", F.lit(1)).cast("long").alias("accounts"))


def linked_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts grouped into people by the email addresses they share, also through other accounts."""
    wh = Warehouse(spark, source_dir)
    return linked_accounts_report(wh.clean("app_user"), wh.registrations)


_ADDRESS = "lower(regexp_replace(email, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))"

# Reachability by repeated joins: only for the small tables of tests.
LINKED_ACCOUNTS_SQL = star_sql(f"""
, held AS (SELECT user_id, address FROM (
    SELECT user_id, {_ADDRESS} AS address FROM clean_users
    UNION SELECT user_id, {_ADDRESS} FROM clean_registrations WHERE user_id IN (SELECT user_id FROM app_user))
  WHERE address LIKE '%@%' AND split_part(address, '@', 1) NOT IN ('', 'n/a', 'na', 'null', 'nan', 'none', '<na>', '#n/a')),
pairs AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM held a JOIN held b USING (address)),
reached AS (
  WITH RECURSIVE r(a, b) AS (SELECT DISTINCT user_id, user_id FROM app_user
    UNION SELECT r.a, p.b FROM r JOIN pairs p ON r.b = p.a) SELECT a, b FROM r)
SELECT a AS user_id, min(b) AS person_id, count(*) AS accounts FROM reached GROUP BY 1""".lstrip("\n"))
