"""Fact tables kept current from deliveries of new and changed rows.

A stored table is a set of folders with changed rows and a list of commits.  Loading a
delivery writes only the rows that are new or differ from the stored ones, and then one
commit that names all folders which now make up the table.  Readers follow the newest
commit, so a load that stops halfway leaves the table as it was, and loading a delivery
again changes nothing.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.warehouse import Warehouse, build_fact_play_session, build_fact_subscription
from starmart.sources.raw import read_if_present

COMMIT = "version int, folders array<string>, total long"

#: Tables loaded from deliveries, with the column that identifies their rows.
KEYS = {"fact_play_session": "play_session_key", "fact_subscription": "payment_detail_id"}


#: So many keys are sent to every executor at most.
BROADCAST_KEYS = 1_000_000


class Loaded(NamedTuple):
    """What a load did: keys not stored before, keys stored with other values, and keys stored now."""

    inserted: int
    updated: int
    total: int


class StoredTable:
    """A table at ``path`` with one current row for each value of ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key

    def _newest(self) -> tuple[int, list[str], int]:
        commits = read_if_present(lambda: self.spark.read.schema(COMMIT).parquet(f"{self.path}/commits"))
        newest = None if commits is None else commits.orderBy(F.col("version").desc()).first()
        return (newest["version"], list(newest["folders"]), newest["total"]) if newest else (0, [], 0)

    def _commit(self, version: int, folders: list[str], total: int) -> None:
        self.spark.createDataFrame([(version, folders, total)], COMMIT).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def current(self) -> DataFrame | None:
        """The latest row of every key; ``None`` before the first load."""
        _, folders, _ = self._newest()
        return self._current(folders) if folders else None

    def _stored(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.path}/{f}" for f in folders))

    def _known(self, delivery: DataFrame, folders: list[str]) -> DataFrame:
        """The keys of a delivery that are stored already; only keys are shuffled for it."""
        known = delivery.select(self.key).join(self._stored(folders).select(self.key), self.key, "left_semi").distinct().checkpoint()
        return F.broadcast(known) if known.count() <= BROADCAST_KEYS else known

    def _current(self, folders: list[str], keys: DataFrame | None = None) -> DataFrame:
        """The latest row of every key, or of those in ``keys``."""
        rows = self._stored(folders)
        if keys is not None:
            rows = rows.join(keys, self.key, "left_semi")
        if len(folders) > 1:
            values = F.struct(*[F.col(c) for c in rows.columns])
            rows = rows.groupBy(self.key).agg(F.max_by(values, "_version").alias("_row")).select("_row.*")
        return rows.drop("_version", "_is_new")

    def load(self, delivery: DataFrame) -> Loaded:
        """Take over the rows of a delivery; repeated rows count once."""
        version, folders, total = self._newest()
        rows = delivery.repartition(self.key).dropDuplicates([self.key])
        if not folders:
            changed = rows.withColumn("_is_new", F.lit(True))
        else:
            stored = self._current(folders, self._known(delivery, folders))
            values = F.struct(*[F.col(c) for c in delivery.columns])
            old = stored.select(F.col(self.key).alias("_key"), F.struct(*[F.col(c) for c in delivery.columns]).alias("_old"))
            joined = rows.join(old, rows[self.key] == old["_key"], "left")
            changed = joined.where(F.col("_key").isNull() | ~F.col("_old").eqNullSafe(values))
            changed = changed.withColumn("_is_new", F.col("_key").isNull()).drop("_key", "_old")
        folder = f"changes/{version + 1:06d}-{uuid.uuid4().hex[:12]}"
        changed.withColumn("_version", F.lit(version + 1)).write.parquet(f"{self.path}/{folder}")
        written = self.spark.read.parquet(f"{self.path}/{folder}")
        inserted, updated = written.agg(F.count_if("_is_new"), F.count_if(~F.col("_is_new"))).first()
        if inserted or updated or not folders:
            self._commit(version + 1, [*folders, folder], total + inserted)
        return Loaded(inserted, updated, total + inserted)

    def compact(self) -> None:
        """Store the current rows in one folder, so that later reads need not compare versions."""
        version, folders, total = self._newest()
        if len(folders) > 1:
            folder = f"changes/{version + 1:06d}-{uuid.uuid4().hex[:12]}"
            whole = self.current().withColumn("_is_new", F.lit(False)).withColumn("_version", F.lit(version + 1))
            whole.write.parquet(f"{self.path}/{folder}")
            self._commit(version + 1, [folder], total)


def load_delivery(wh: Warehouse, store_dir: str, sessions: DataFrame, subscriptions: DataFrame) -> dict[str, Loaded]:
    """Bring both stored facts up to date with cleaned rows of a delivery."""
    facts = {
        "fact_play_session": build_fact_play_session(sessions, wh.dim_channel, wh.dim_status),
        "fact_subscription": build_fact_subscription(subscriptions, wh.dim_plan),
    }
    return {name: stored_fact(wh.spark, store_dir, name).load(rows) for name, rows in facts.items()}


def stored_fact(spark: SparkSession, store_dir: str, name: str) -> StoredTable:
    """The stored table of a fact in ``store_dir``."""
    return StoredTable(spark, f"{store_dir}/{name}", KEYS[name])
