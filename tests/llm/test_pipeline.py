"""Stages of the corpus pipeline on rows whose ids repeat or are null. The texts are made up."""

from __future__ import annotations

import corpus_pipeline


def text(name: str) -> str:
    return " ".join(f"{name}{i}" for i in range(80))


def test_one_row_of_each_group_stays(spark):
    rows = [(1, text("a")), (1, text("a")), (None, text("b")), (None, text("b")), (7, text("c")), (7, text("d")), (3, text("d")),
            (None, text("e")), (5, text("e"))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars int")
    for stage in (corpus_pipeline.without_near_copies, corpus_pipeline.without_repeated_passages):
        docs = stage(spark, docs, "")
    got = {(r.text[0], r.doc_id) for r in docs.collect()}
    assert docs.count() == 5
    assert got == {("a", 1), ("b", None), ("c", 7), ("d", 3), ("e", 5)}


def test_all_stages(spark, tmp_path):
    secret = "password = abcdefghijklmnop"
    japanese = "".join(chr(0x3042 + i * 7 % 80) + chr(0x4E00 + i * 37 % 5000) for i in range(800))
    shared = " ".join(f"passage{i}" for i in range(60))
    texts = {1: text("a"), 2: text("a") + " end", 3: "too short", 4: None, 5: "", 6: f"{text('b')} {shared}", 7: f"{text('c')} {shared}", 8: f"{text('d')} {secret}", 9: japanese}
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], schema).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    left = {r.doc_id: r.text for r in docs.collect()}
    assert {i: t.split() for i, t in left.items()} == {i: t.split() for i, t in {1: texts[1], 6: text("b"), 7: text("c"), 8: f"{text('d')} [SECRET]", 9: japanese}.items()}
    batches = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in batches.select("doc_id").distinct().collect()} == set(left)
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "empty" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
