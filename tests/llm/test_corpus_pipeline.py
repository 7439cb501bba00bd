"""The whole pipeline on invented documents: what must go goes, clean documents stay."""

import corpus_pipeline
from test_quality_classifier import invented


def test_stages_in_order(spark, tmp_path):
    docs, truth = invented(5, 600)
    clean = [i for i, k in truth.items() if k == "clean"]
    texts = dict(docs)
    passage = " ".join(f"passage{i}" for i in range(60))
    item = " ".join(f"question{i}" for i in range(30))
    extra = [(1000, texts[clean[0]]), (1001, texts[clean[1]] + " more"), (1002, texts[clean[2]][::-1] + " " + passage),
             (1003, texts[clean[3]][::-1] + " " + passage), (1004, texts[clean[4]][::-1] + " " + item), (1005, None)]
    rows = [(i, t, "xx", "made up", len(t or "")) for i, t in docs + extra]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(k != "junk"), int(k == "toxic")) for i, k in truth.items() if i % 2], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    state, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, state, folder)
        assert out.schema.simpleString() == state.schema.simpleString()
        out.write.parquet(f"{folder}/{number}")
        state = spark.read.parquet(f"{folder}/{number}")
        seen.append({r.doc_id: r.text for r in state.collect()})
    assert sum(i in seen[0] for i in clean) > 0.97 * len(clean)
    assert sum(i in seen[0] for i, k in truth.items() if k != "clean") < 0.05 * len(docs)
    assert {1000, 1001} & set(seen[0]) and not {1000, 1001} & set(seen[1])
    assert all(passage in seen[1][i] for i in (1002, 1003) if i in seen[1])
    assert passage in seen[2][1002] and "passage30" not in seen[2][1003]
    assert 1004 in seen[2] and set(seen[2]) - set(seen[3]) == {1004}

    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(seen[3])


def test_one_row_of_each_document_stays(spark):
    """Made-up rows: repeated ones, a copy under another id, and rows without an id."""
    text, other = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    rows = [(1, text)] * 3 + [(2, text)] * 2 + [(3, other), (4, None), (4, None), (None, text), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == [(0, text), (0, text), (1, text), (3, other), (4, "")]


def test_columns_named_like_results_keep_their_values(spark, tmp_path):
    """Made-up documents with columns that the stages' operators add themselves."""
    names = ["low_quality", "toxic", "component_id", "kept", "removed", "n_bytes", "kept_sha256", "overlap"]
    docs, truth = invented(6, 100)
    rows = [(i, text, *[f"{name}{i}" for name in names]) for i, text in docs]
    state = spark.createDataFrame(rows, ["doc_id", "text", *names])
    spark.createDataFrame([(i, int(k != "junk"), int(k == "toxic")) for i, k in truth.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "no such text")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, state, str(tmp_path))
        assert out.columns == state.columns
        got = out.collect()
        assert got and all(x[name] == f"{name}{x.doc_id}" for x in got for name in names)
