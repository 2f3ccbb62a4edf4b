import corpus_pipeline


def stages_of(spark, folder):
    """Rows after each stage, by its name."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("text is not null")
    # Made-up text of random letters.
    made = {"text": "'zxq qqq wvw' AS text", "doc_id": "-1L AS doc_id", "lang": "CAST(null AS string) AS lang"}
    odd = docs.limit(1).selectExpr(*(made.get(c, c) for c in docs.columns))
    docs = docs.unionByName(odd)
    out = {"": {r.doc_id: r.text for r in docs.collect()}}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, folder)
        rows = docs.collect()
        out[name] = {r.doc_id: r.text for r in rows}
        assert len(out[name]) == len(rows)
        assert docs.columns == (columns if name != "pieces" else [*columns, "piece_ids", "n_pieces"])
        assert name != "pieces" or all(r.piece_ids or not r.text for r in rows)
    return out


def test_every_stage_takes_effect(spark, data_dir):
    out = stages_of(spark, f"{data_dir}/sf0.01")
    assert set(out[""]) - set(out["language"]) == {-1}
    assert len(out["near_duplicates"]) < len(out["language"])
    assert len(set(out["near_duplicates"].values())) == len(out["near_duplicates"])
    leaked = set(out["near_duplicates"]) - set(out["benchmark_leaks"])
    items = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet").collect()]
    assert leaked >= {k for k, t in out["near_duplicates"].items() if any(i in t for i in items)} != set()
    changed = [k for k, t in out["secrets"].items() if t != out["benchmark_leaks"][k]]
    assert changed and all("<secret>" in out["secrets"][k] for k in changed) and out["secrets"].keys() == out["benchmark_leaks"].keys()
    assert out["pieces"] == out["secrets"]


def test_whole_run_and_odd_rows(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/odd").count() > 0


def test_empty_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
        assert docs.count() == 0
