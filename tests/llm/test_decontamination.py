import random

from starmart.llm import decontamination as D

QUESTION = "On Monday Anna Lee drives 120 km in 2 hours and then 60 km more, so how many km does Anna Lee drive on Monday in all?"
PLAIN = "the of and to that in was for on are with as his they at be this from have or by one had not but what all were when we"
FILLER = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))


def leaks(spark, texts, items=(QUESTION, PLAIN)):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, item string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    return docs, bench, {(int(r.key), int(r.item)): r for r in D.leaks(docs, bench, "doc_id", "text", "item_id", "text").collect()}


def test_exact_edited_and_reparameterised_questions(spark):
    other = QUESTION.replace("Anna Lee", "Bo").replace("120", "75").replace("60", "15").replace("Monday", "Friday")
    mixed = QUESTION.replace("120", "60").replace("then 60", "then 75")
    inconsistent = other.replace("does Bo", "does Cy").replace("on Friday in", "on Sunday in")
    texts = [f"{FILLER}. {QUESTION} {FILLER}", f"{FILLER}. {other} {FILLER}", inconsistent, FILLER, None, "", "the of and to", f"{FILLER} {PLAIN} {FILLER}", PLAIN.upper().replace(" ", "*** "), mixed]
    docs, bench, got = leaks(spark, texts * 2)
    assert set(got) == {(i + k, j) for i, j in ((0, 0), (1, 0), (7, 1), (8, 1), (9, 0)) for k in (0, 10)}
    assert got[0, 0].n_changed == 0 and got[1, 0].n_changed >= 4
    kept = D.without_leaks(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i + k for k in (0, 10) for i in (2, 3, 4, 5, 6)]


def test_copies_survive_headings_wrapped_lines_and_single_edits(spark):
    wrapped = QUESTION.replace("Anna Lee drives", "Anna\nLee drives")
    long = "A box holds 5 red and 5 blue balls while the other box on the table holds nothing but sand, " + PLAIN
    texts = [f"{FILLER}\nExercise\n{QUESTION}\n{FILLER}", f"{FILLER}. {wrapped} {FILLER}", long.replace("5 blue", "7 blue")]
    _, _, got = leaks(spark, texts, [QUESTION, long])
    assert set(got) == {(0, 0), (1, 0), (2, 1)}
    assert got[0, 0].share == got[1, 0].share == 1 and got[0, 0].n_changed == 0


def test_names_that_start_sentences(spark):
    item = "Tom has 5 apples. Tom gives 2 apples to Anna. How many apples does Tom have left?"
    texts = [item.replace("Tom", "Sara"), f"{FILLER}\n{item.replace('Tom', 'Sara').replace('5', '9')}", item.replace("apples", "words")]
    _, _, got = leaks(spark, texts, [item])
    assert set(got) == {(0, 0), (1, 0)} and got[0, 0].share == 1


def test_short_items_and_empty_tables(spark):
    docs, bench, got = leaks(spark, ["two words", "other", None], ["two words", None, ""])
    assert set(got) == {(0, 0)}
    assert D.leaks(docs.limit(0), bench, "doc_id", "text", "item_id", "text").count() == 0
    assert D.leaks(docs, bench.limit(0), "doc_id", "text", "item_id", "text").count() == 0


def test_planted_passages_of_the_corpus(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    planted = {(d.doc_id, i.item_id) for d in docs for i in items if i.text in d.text}
    got = {(r.doc_id, r.item_id) for r in D.leaked_items(spark, folder).collect()}
    assert planted and planted <= got
    assert len(got - planted) <= len(planted), got - planted


def test_numbers_alone_leak_only_if_equal(spark):
    item = "What number comes next in 2 4 8 16 32 64 128 256 512 1024 2048 4096 8192 16384 ?"
    table = " ".join(str(n) for n in range(1000, 1400))
    _, _, got = leaks(spark, [table, f"{FILLER} {item} {FILLER}", f"{table}\n{item}"], [item])
    assert set(got) == {(1, 0), (2, 0)}


def test_short_questions_are_found_in_long_texts(spark):
    items = ["Who painted Guernica?", "Paris", "How tall is it"]
    texts = [f"{FILLER}. Who painted Guernica? {FILLER}", f"{FILLER} Paris {FILLER}", "Who painted Sunflowers?", "paris", f"{FILLER}, how tall is it? {FILLER}"]
    _, _, got = leaks(spark, texts, items)
    assert set(got) == {(0, 0), (3, 1), (4, 2)}


def test_equals_comparing_words_for_plain_texts(spark):
    """Without numbers and names, an item leaks by its share of five-word windows, or by a run of them."""
    rng = random.Random(2)
    word = lambda: f"w{rng.choice('abcdefghijkl')}{rng.choice('abcdefghijkl')}x"
    items = [" ".join(word() for _ in range(rng.choice([6, 12, 30]))) for _ in range(8)]
    texts = []
    for _ in range(60):
        part = rng.choice(items).split()
        cut = part[rng.randrange(3) :][: rng.randrange(5, 31)]
        if rng.random() < 0.4:
            cut[rng.randrange(len(cut))] = word()
        texts.append(" ".join([word() for _ in range(20)] + cut + [word() for _ in range(20)]))
    expected = set()
    for i, text in enumerate(texts):
        held = {tuple(w) for w in zip(*(text.split()[k:] for k in range(5)))}
        for j, item in enumerate(items):
            found = [tuple(w) in held for w in zip(*(item.split()[k:] for k in range(5)))]
            longest = max(len(run) for run in "".join("x" if f else " " for f in found).split(" "))
            if sum(found) >= D.LEAST_SHARE * len(found) or longest >= D.LEAST_RUN:
                expected.add((i, j))
    _, _, got = leaks(spark, texts, items)
    assert expected and set(got) == expected
