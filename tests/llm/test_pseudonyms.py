import re

from pyspark.sql import functions as F

from starmart.llm import pseudonyms as P

# All personal data here is made up for the test.
CASES = {
    "mail": "anes.09@mail5.example.com", "date": "1987-02-28", "phone": "+1 (323) 555-9830",
    "address": "108.51.216.133", "card": "4111 1111 1111 1111",
}


def luhn(s):
    d = [int(c) for c in reversed(re.sub(r"\D", "", s))]
    return sum(x if i % 2 == 0 else (2 * x - 9 if x > 4 else 2 * x) for i, x in enumerate(d)) % 10 == 0


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, value int")
    out = P.with_pseudonyms(docs, key)
    assert out.columns == docs.columns
    return [r.text for r in out.orderBy("doc_id").collect()]


def test_values_keep_their_format_and_stay_linked(spark):
    texts = [f"a {v}, b {v}." for v in CASES.values()] + [f"x {v}" for v in CASES.values()]
    out = replaced(spark, texts)
    for i, (kind, old) in enumerate(CASES.items()):
        new = out[5 + i][2:]
        assert new != old and re.fullmatch(P.KINDS[kind].replace("++", "+"), new), (kind, new)
        assert out[i] == f"a {new}, b {new}."
        if kind != "mail":
            assert re.sub(r"\d+", "9", new) == re.sub(r"\d+", "9", old)
    assert luhn(out[9]) and all(int(o) < 256 for o in out[8][2:].split("."))
    assert replaced(spark, texts, "other")[5:] != out[5:]


def test_invalid_values_and_odd_texts_stay(spark):
    texts = [None, "", "4111 1111 1111 1112", "1987-02-31", "300.1.2.3", "+1 22", "1.2.3.4.5", "version 2.0.", "@ a@b", "7" * 50, "é" * 9, "a" * 200_000]
    assert replaced(spark, texts) == texts


def test_cards_beside_other_numbers(spark):
    texts = [
        "4111111111111111 123", "4111 1111 1111 1111 12/27", "2024 4111 1111 1111 1111", "77 3782 822463 10005",
        "4111-1111-1111-1111 5500 0000 0000 0004", "4111 1111 1111 1111 2024-01-02",
    ]
    out = replaced(spark, texts)
    for old, new in zip(texts, out):
        assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", old)
        assert not re.search("4111.?1111.?1111|822463|0000 0000|2024-01-02", new), (old, new)
    assert out[0].endswith(" 123") and out[1].endswith(" 12/27") and out[2].startswith("2024 ") and out[3].startswith("77 ")


def test_other_dates_and_national_phone_numbers(spark):
    texts = ["03/28/1987", "28/03/1987", "28.3.1987", "1987/03/28", "28 March 1987", "Mar 28, 1987", "(323) 555-9830", "323-555-9830", "030 1234567", "01 23 45 67 89"]
    out = replaced(spark, [f"on {t}, then" for t in texts])
    for old, new in zip(texts, out):
        assert new.startswith("on ") and new.endswith(", then") and old not in new, (old, new)
    days = [re.findall(r"\d+", t) for t in out[:4]]
    assert int(days[1][0]) > 12 and days[0] == [days[3][1], days[3][2], days[3][0]]
    assert replaced(spark, ["31/02/1987", "13/13/1987", "31 June 1987"]) == ["31/02/1987", "13/13/1987", "31 June 1987"]


def test_permutations_are_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert numbers.select(P.permute_digits(F.col("d"), "k", "t").alias("n")).distinct().count() == 1000
    days = spark.range(189 * 773).select(F.date_format(F.expr("date_add(date'1800-01-01', cast(id as int))"), "yyyy-MM-dd").alias("d"))
    new = days.select(P.pseudonym(F.col("d"), "k").alias("n")).distinct()
    assert new.count() == 189 * 773 and new.agg(F.min("n"), F.max("n")).first()[:] == ("1800-01-01", "2199-12-31")


def test_all_documents_of_the_corpus(spark, data_dir):
    rows = P.pseudonymised_documents(spark, f"{data_dir}/sf0.01").collect()
    before = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    assert len(rows) == 1000 and sum(r.n_replaced for r in rows) > 50
    for r in rows:
        assert (r.text == before[r.doc_id]) == (r.n_replaced == 0)
        for mail in re.findall(r"[\w.]+@[\w.]+\w", before[r.doc_id]):
            assert mail not in r.text


def test_long_repeated_matches(spark):
    # Made-up texts whose matches repeat a group very often.
    mail = "a@b" + ".b" * 100_000
    texts = [mail, "1234 " * 50_000, "1." * 90_000, "+1 " + "22 " * 50_000]
    out = replaced(spark, texts)
    assert out[0].endswith(mail[1:]) and out[0] != mail and [len(t) for t in out[1:]] == [len(t) for t in texts[1:]]
