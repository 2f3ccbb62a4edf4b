import hashlib
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from starmart.llm import alignment as A

TEXTS = [
    None, "", " ", "  ", "a", "Hello there,  world.\n  Next line\n\nand\tmore ", "It's 3.14 — naïve café 日本語 😀",
    "<s> plain <|endoftext|> marks <0x0A> </s>", "holds a ▁ mark", "x \n y  z  w \x1c  v", "trailing  ",
    "\nstart", "the the the the the", "of the of", "é" * 300, " ".join(f"word{i}" for i in range(400)), "of the of",
]


def brute(texts):
    """The same counts from whole texts encoded by the two libraries, link by link."""
    a_file, b_file = A.default_files()
    a = Tokenizer.from_file(a_file)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=b_file)
    byte = A.byte_of_letter()
    piece = lambda i: bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    docs = []
    for text in texts:
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_bytes = [bytes(byte[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [piece(i) for i in b_ids]
        whole = (" " + text).encode() if text else b""
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            a_ids, b_ids = [], []
        links, groups, i, j, x, y, start = [], [], 0, 0, 0, 0, (0, 0)
        while i < len(a_ids):
            links.append((a_ids[i], b_ids[j]))
            a_end, b_end = x + len(a_bytes[i]), y + len(b_bytes[j])
            if a_end <= b_end:
                i, x = i + 1, a_end
            if b_end <= a_end:
                j, y = j + 1, b_end
            if a_end == b_end:
                groups.append(",".join(map(str, a_ids[start[0] : i])) + "|" + ",".join(map(str, b_ids[start[1] : j])))
                start = (i, j)
        docs.append((len(a_ids), len(b_ids), groups, links))
    count = Counter(pair for *_, links in docs for pair in set(links))
    best = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    return [
        (n_a, n_b, len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
         sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links))
        for n_a, n_b, groups, links in docs
    ]


def result(spark, texts, parts=3):
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id long, text string, pair int").repartition(parts)
    return [tuple(r)[1:] for r in sorted(A.aligned(docs, "id", *A.default_files()).collect(), key=lambda r: int(r.key))]


def test_equals_aligning_whole_texts_link_by_link(spark):
    assert result(spark, TEXTS) == brute(TEXTS)


def test_documents_of_the_tables(spark, data_dir):
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("text").collect()]
    assert result(spark, texts) == brute(texts)


def test_blocks_of_any_size_give_the_same_result():
    aligner = A.Aligner(*A.default_files())
    whole = aligner.align(TEXTS)
    aligner.forget()
    for i, text in enumerate(TEXTS):
        counts, digest, _, pair = aligner.align([text])
        assert counts[:, 0].tolist() == whole[0][:, i].tolist() and digest[0] == whole[1][i]
        assert pair.tolist() == whole[3][whole[2] == i].tolist()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "id long, text string")
    assert A.aligned(docs, "id", *A.default_files()).count() == 0
