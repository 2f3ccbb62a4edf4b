import hashlib
import random

import pytest

from starmart.llm import pieces


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel(pieces.default_model())


def odd_texts():
    rng = random.Random(3)
    texts = [None, "", " ", "  a  b ", "a▁b", "\x00a", "\ta\nb\r\n", "ﬁ é é", "<s>x</s> <0x41> <unk>", "\U0001d518\U0001f600 x"]
    texts += ["a" * 700, " " * 99, "x y" * 200, "\n\n \n", "thing" * 40 + "　語", "ab" * 5000]
    letters = ["the", "ing", "er", " ", "  ", "\n", "é", "ñ", "1", "23", "$$", ".", "語", "\U0001f600", "Q", "▁", "\t", "aaa"]
    return texts + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(1500)]


def test_encoding_and_decoding_equal_the_library(model):
    texts = odd_texts()
    got, want = model.encode(texts), model.library.encode([t or "" for t in texts], num_threads=1)
    assert got == want
    assert [model.decode(i) for i in got] == [model.library.decode(i) for i in want]


def test_heap_and_shared_agenda_agree(model, monkeypatch):
    texts = odd_texts()[16:400]
    want = model.encode(texts)
    model.known.clear()
    monkeypatch.setattr(pieces, "SHARED_LENGTH", 0)
    assert model.encode(texts) == want


def test_digests_of_documents(spark, data_dir, model):
    rows = {r.doc_id: r for r in pieces.encoding_digests(spark, f"{data_dir}/sf0.001").collect()}
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    assert len(rows) == len({d.doc_id for d in docs})
    for d in docs:
        ids = model.library.encode(d.text or "")
        want = (len(ids), ",".join(map(str, ids)), model.library.decode(ids))
        r = rows[d.doc_id]
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (want[0], *(hashlib.sha256(x.encode()).hexdigest() for x in want[1:]))


def test_added_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, "clash"), (2, "a b", "clash"), (2, "a b", "clash")], "doc_id int, text string, n_pieces string")
    out = pieces.with_pieces(docs)
    assert out.columns == ["doc_id", "text", "piece_ids", "n_pieces"]
    assert sorted(r.n_pieces for r in out.collect()) == [0, 2, 2]
    assert pieces.with_pieces(docs.limit(0)).count() == 0


def test_remembered_strings_take_four_bytes_an_id(model):
    model.known.clear()
    model.encode(["the thing 語 \U0001d518"])
    assert {s: len(ids) for s, ids in model.known.items()} == {
        s: 4 * len(model.library.encode(s[1:])) for s in ("▁the", "▁thing", "▁語", "▁\U0001d518")}
