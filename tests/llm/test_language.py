import numpy as np
from pyspark.sql import functions as F

from starmart.llm import language


def brute_vector(text):
    codes = [0, *(int(language.letter_codes()[ord(c)]) for c in text.lower()), 0]
    codes = [c for i, c in enumerate(codes) if c or i == 0 or codes[i - 1]]
    a, b, c = language.letter_vectors().astype(int)
    total = sum((a[x] * b[y] * c[z] for x, y, z in zip(codes, codes[1:], codes[2:])), np.zeros(language.DIMENSIONS))
    return total / (np.linalg.norm(total) or 1)


def test_vectors_match_window_by_window_sums(monkeypatch):
    texts = ["", None, "a", "...", "The cat, the dog!", "ñandú über große Straße 123", "語学", "ab " * 50, "z"]
    want = np.array([brute_vector(t or "") for t in texts])
    assert np.allclose(language.text_vectors(texts), want, atol=1e-5)
    monkeypatch.setattr(language, "BLOCK", 11)
    assert np.allclose(language.text_vectors(texts), want, atol=1e-5)


def test_held_out_accuracy(spark, data_dir):
    rows = language.languages(spark, f"{data_dir}/sf0.01")
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    tested = rows.join(docs, "doc_id").where("held_out and lang is not null")
    share = tested.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert tested.count() > 200 and share > 0.97, share


def test_odd_rows(spark):
    # Made-up texts with null, letterless and repeated rows.
    rows = [("the house and the garden", "en"), ("das haus und der garten", "de"), (None, "en"), ("123 !", "de"), ("the garden", None), ("the garden", None)]
    docs = spark.createDataFrame([(i, *r, 9) for i, r in enumerate(rows)], "doc_id int, text string, lang string, score int")
    profiles = language.learn_profiles(docs)
    got = [r.p for r in docs.select(language.predicted(F.col("text"), profiles).alias("p")).collect()]
    assert [p.lang for p in got] == ["en", "de", "und", "und", "en", "en"]
    assert all(0 <= p.score <= 1 for p in got) and got[2].score == got[3].score == 0
    kept = language.in_known_language(docs)
    assert kept.columns == docs.columns and kept.count() == 4
    unlabelled = language.in_known_language(docs.withColumn("lang", F.lit(None).cast("string")))
    assert unlabelled.columns == docs.columns and sorted(r.doc_id for r in unlabelled.collect()) == [0, 1, 4, 5]
    nothing = language.learn_profiles(docs.limit(0))
    assert nothing == {} and {r.p.lang for r in docs.select(language.predicted(F.col("text"), nothing).alias("p")).collect()} == {"und"}


def test_texts_in_no_known_language_go(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    # Made-up rows of random letters.
    noise = ["zxq qqq wvw 1", "xkcd zzz qqq www vvv bbb jjj kkk", "zxq " * 300]
    made = spark.createDataFrame([(-i - 1, t, None) for i, t in enumerate(noise)], docs.schema)
    kept = {r.doc_id for r in language.in_known_language(docs.unionByName(made)).collect()}
    assert not any(i < 0 for i in kept) and len(kept) >= 0.995 * docs.count()
