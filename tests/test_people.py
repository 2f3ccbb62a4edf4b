"""Accounts linked by shared addresses."""

import random

from starmart.operators.components import components
from starmart.plans.people import linked_accounts_report


def brute(pairs):
    """Components by merging sets."""
    of = {}
    for a, b in pairs:
        both = of.get(a, {a}) | of.get(b, {b})
        for n in both:
            of[n] = both
    return {n: min(group) for n, group in of.items() if n != min(group)}


def found(spark, pairs, parts=4):
    df = spark.createDataFrame(pairs, "x long, y long").repartition(parts)
    rows = components(df).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_components_equal_merged_sets(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    hub = [(1000 + i, 999) for i in range(500)] + [(5, 5), (7, None), (None, None)]
    assert found(spark, pairs + hub) == brute([p for p in pairs + hub if None not in p])


def test_long_chains_in_any_order(spark):
    names = list(range(3000))
    random.Random(1).shuffle(names)
    chain = list(zip(names, names[1:]))
    assert set(found(spark, chain).values()) == {0}


def test_no_links(spark):
    assert found(spark, [(1, 1)]) == {}


def test_addresses_that_link_nobody(spark):
    # made-up accounts; the first two differ only in case and outer white space
    users = [(1, " A@x.io\t"), (2, "a@X.IO"), (3, "n/a@x.io"), (4, "N/A@x.io"), (5, "@x.io"), (6, "@x.io"), (7, "none"), (8, "none"),
             (9, None), (9, None), (10, "b@x.io")]
    profiles = [(100, 9, "b@x.io"), (101, 2, "c@x.io"), (102, 10, "c@x.io "), (103, 77, "n@x.io"), (104, 3, "n@x.io")]
    out = linked_accounts_report(
        spark.createDataFrame(users, "user_id long, email string"),
        spark.createDataFrame(profiles, "user_registration_id long, user_id long, email string"))
    got = {r.user_id: (r.person_id, r.accounts) for r in out.collect()}
    assert got == {1: (1, 4), 2: (1, 4), 9: (1, 4), 10: (1, 4)} | {i: (i, 1) for i in range(3, 9)}


def test_a_common_address_links_all_without_pairs(spark):
    users = spark.range(1, 20_001).selectExpr("id AS user_id", "'same@x.io' AS email")
    row = linked_accounts_report(users, None).selectExpr("min(accounts)", "max(person_id)", "count(*)").first()
    assert tuple(row) == (20_000, 1, 20_000)
