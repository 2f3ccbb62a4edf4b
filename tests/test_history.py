"""The latest earlier row of a key, and stored tables that follow deliveries."""

import random
import tempfile
from datetime import date, datetime

from starmart.operators.windows import latest_by_key
from starmart.plans.history import build_user_history
from starmart.plans.incremental import StoredTable


def test_latest_earlier_value_with_a_hot_key(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 1, 1, 2, 3, None]), i, rng.choice([None, None, None, i])) for i in range(4000)]
    rows = [(k, i, v if i > 1500 or k != 1 else None) for k, i, v in rows]
    expected, last = {}, {}
    for k, i, v in rows:
        last[k] = v if v is not None else last.get(k)
        expected[i] = last[k] if k is not None else None
    df = spark.createDataFrame(rows, "k long, i long, v long").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {r.i: r.v for r in latest_by_key(df, "k", ["i"], "v").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == expected


def test_sessions_belong_to_the_profile_of_their_time(spark):
    day = lambda d: date(2024, 1, d)
    profiles = [(3, 7, day(10)), (1, 7, day(20)), (2, 7, day(10)), (2, 7, day(10)), (9, 8, None), (8, 8, None), (7, 8, day(5))]
    regs = spark.createDataFrame(
        [(r, u, "n", "m", "f", None, d) for r, u, d in profiles],
        "user_registration_id long, user_id long, username string, email_masked string, first_name string, last_name string, registration_date date")
    at = lambda d: d and datetime(2024, 1, d, 9)
    played = [(1, 7, at(1)), (2, 7, at(10)), (3, 7, at(19)), (4, 7, at(20)), (5, 7, None), (5, 7, None), (6, 8, at(1)), (7, 8, at(5)), (8, 99, at(5)), (9, None, at(5))]
    fact = spark.createDataFrame(played, "play_session_key long, user_id long, start_datetime timestamp_ntz")
    dim, linked = build_user_history(regs, fact)
    got = {r.user_registration_id: (r.version, r.valid_to, r.is_current, r.sessions) for r in dim.collect()}
    assert got == {2: (1, day(10), False, 1), 3: (2, day(20), False, 2), 1: (3, None, True, 2),
                   8: (1, None, False, 0), 9: (2, day(5), False, 1), 7: (3, None, True, 1)}
    owners = {r.play_session_key: r.user_registration_id for r in linked.collect()}
    assert owners == {1: 2, 2: 3, 3: 3, 4: 1, 5: 1, 6: 9, 7: 7, 8: None, 9: None}


def test_a_repeated_or_broken_load_changes_nothing(spark):
    rows = lambda *r: spark.createDataFrame(list(r), "id long, v string")
    table = StoredTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "id")
    now = lambda: sorted(map(tuple, table.current().collect()))
    assert table.current() is None
    assert table.load(rows((1, "a"), (1, "a"), (2, None))) == (2, 0, 2)
    for _ in range(2):
        done = table.load(rows((1, "a"), (2, "b"), (3, None)))
    assert done == (0, 0, 3) and now() == [(1, "a"), (2, "b"), (3, None)]
    # rows written by a load that never got to its commit
    rows((1, "lost")).selectExpr("*", "true AS _is_new", "9 AS _version").write.parquet(f"{table.path}/changes/000009-stopped")
    assert now() == [(1, "a"), (2, "b"), (3, None)]
    table.compact()
    assert table.load(rows((2, None))) == (0, 1, 3) and now() == [(1, "a"), (2, None), (3, None)]
    assert table.load(rows()) == (0, 0, 3)
