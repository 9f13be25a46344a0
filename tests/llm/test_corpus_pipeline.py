"""Stages of the corpus pipeline on documents with missing and repeated ids."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import keep_one_of_similar, remove_contaminated, remove_shared_lines, run
from tests.llm.texts import LONG_LINE, documents


def test_missing_and_repeated_ids(spark):
    own = [f"the words of text {i} are {'abcdefgh'[i] * 9} and {'stuvwxyz'[i] * 7}" for i in range(8)]
    rows = [(None, own[0], "a"), (None, own[1], "b"), (5, f"{LONG_LINE}\n{own[2]}", "c"), (5, f"{own[3]}\n{LONG_LINE}", "d")]
    rows += [(6, own[4], "e")] * 20 + [(7, LONG_LINE, "f"), (8, LONG_LINE, "g")]
    docs = spark.createDataFrame([(i, text, source, len(text)) for i, text, source in rows], "doc_id long, text string, source string, n_chars long")
    lines = remove_shared_lines(spark, docs, "")
    assert lines.columns == docs.columns
    expected = [(None, own[0], "a"), (None, own[1], "b"), (5, own[2], "c"), (5, own[3], "d"), *rows[4:24], (7, "", "f"), (8, LONG_LINE, "g")]
    assert Counter(map(tuple, lines.collect())) == Counter((i, text, source, len(text)) for i, text, source in expected)
    kept = keep_one_of_similar(spark, lines, "").collect()
    assert Counter(r.doc_id for r in kept) == {None: 2, 5: 1, 6: 1, 7: 1, 8: 1}


def test_passages_in_documents_without_an_id(spark, tmp_path):
    spark.createDataFrame([(1, "a question of the benchmark")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, "here is a question of the benchmark"), (None, "harmless"), (None, None), (2, "a question of the benchmark"), (3, "fine")]
    kept = remove_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, "harmless"), (None, None), (3, "fine")])


def test_documents_with_clashing_columns_keep_them(spark, tmp_path):
    kind = "doc_id long, text string, rows string, digest string, doc long"
    rows = [(1, "one text", "r", "d", 9), (2, "another text", "s", "e", 8), (None, "a third text", "t", "f", 7), (2, "a different text", "u", "g", 6)]
    docs = spark.createDataFrame(rows, kind)
    kept = keep_one_of_similar(spark, docs, "")
    assert set(map(tuple, kept.collect())) == {rows[0], rows[2], rows[3]}
    spark.createDataFrame([(1, "nothing of this")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = remove_contaminated(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and set(map(tuple, clean.collect())) == set(rows)


def test_whole_pipeline(spark, tmp_path):
    """Documents made up for the test: toxic, copied, leaked and clean ones, a shared line, and odd ones."""
    passage = "which of these twelve words stands in the test that nobody may read before"
    own = {i: " ".join(f"{a}{i}{b}" for a in "xyzuvw" for b in "abcdef") for i in range(9)}
    texts = [(1, f"{own[1]} You are a worthless idiot."), (2, own[2]), (3, own[2]), (4, f"{own[4]} {passage}")]
    texts += [(i, f"{own[i]}\n{LONG_LINE}") for i in (5, 6, 7)] + [(8, None), (9, "")]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = run(spark, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in packed) == Counter([2, 5, 6, 7, 8])
    length = {r.doc_id: r.length for r in packed}
    assert length[8] == 1 and length[7] > length[5]
    assert {r.sequence_id for r in packed} == {packed[0].sequence_id}
