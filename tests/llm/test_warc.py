import base64
import hashlib
import random
import uuid

import pytest

from starmart.llm import warc

FAKE = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def expected(pages, least=0):
    out = []
    for key, _, html in pages:
        body = (html or "").encode()
        same = [k for k, _, h in pages if (h or "") == (html or "")]
        first = max(same)
        revisit = len(body) >= least and key != first
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        out.append((key, len(body), digest, "revisit" if revisit else "response", first if revisit else None))
    return sorted(out)


# Made-up pages, some of which contain text that looks like archive records.
PAGES = [
    (1, "http://a/", "x"), (2, "http://a/\r\nX: y", "x"), (3, None, None), (4, "u", ""), (5, "u", "é" * 500), (6, "u", FAKE), (7, "u", "a" + FAKE * 3 + "b"),
    (8, "u", "WARC/1.0\r\n"), (9, "u", "\r\n\r\nWARC/1.0\r\n\r\nContent-Length: 5"), (10, "u", FAKE[:-4]), (11, "u", "WARC/1.0\r\nContent-Length: 99999\r\n\r\n"), (12, "u", "tail"),
]


@pytest.mark.parametrize("split_bytes", ["128m", "900"])
def test_round_trip(spark, scratch, split_bytes):
    folder = f"{scratch}/{uuid.uuid4().hex}"
    rng = random.Random(1)
    pages = PAGES + [(i, "u", f"{rng.randint(0, 30)} " * rng.randint(0, 90)) for i in range(20, 120)]
    spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2).write.parquet(f"{folder}/pages.parquet")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        for least in (0, 2):
            assert sorted(map(tuple, warc.archived_pages(spark, folder, least_bytes=least).collect())) == expected(pages, least)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_empty_and_repeated(spark, scratch):
    folder = f"{scratch}/{uuid.uuid4().hex}"
    df = spark.createDataFrame([(1, "u", "x"), (1, "u", "x"), (None, "u", "x"), (None, None, "z")], "page_id long, url string, html string")
    df.limit(0).write.parquet(f"{folder}/none/pages.parquet")
    df.write.parquet(f"{folder}/some/pages.parquet")
    assert warc.archived_pages(spark, f"{folder}/none").count() == 0
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in warc.archived_pages(spark, f"{folder}/some").collect()]
    assert sorted(got, key=str) == sorted([(1, "response", None, 1)] * 2 + [(None, "revisit", 1, 1), (None, "response", None, 1)], key=str)
