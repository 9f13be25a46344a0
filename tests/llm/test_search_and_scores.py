"""Benchmark search against its plain definition, and trained scores on held-out rows."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardrisk.llm.folds import about_each
from cardrisk.llm.language_id import learn_languages, predict_language
from cardrisk.llm.positional_index import benchmark_matches, build_index
from cardrisk.llm.queries import languages, toxicity
from cardrisk.llm.secret_scan import candidate_spans, common_words, find_secrets
from cardrisk.llm.toxicity import DENIED, DIRECTED, GRAMMAR, INSULT, NOT, PLAIN, REPORTED, SAID, TARGET, THREAT, THREATENED, learn_toxicity, toxicity_score
from tests.llm import brute_force
from tests.llm.texts import SCHEMA, documents, made_up_texts


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_benchmark_matches(spark, part_bytes):
    rows, draw = made_up_texts(), random.Random(7)
    items = [(100, None), (7, ""), (20, "kata LOSEL"), (3, "never seen words"), (5, "loop " * 12), (6, "loop " * 12)]
    for i in range(12):
        words = (rows[draw.randrange(len(rows))][1] or "").split()[: draw.randint(4, 30)]
        items.append((30 + i, " ".join(words).upper() if i % 2 else ",".join(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_matches(documents(spark, rows), benchmark, part_bytes=part_bytes).collect()
    expected = brute_force.benchmark_hits(rows, items)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected
    assert sum(hit > 0 for _, hit, _ in expected.values()) > 10
    assert all(set(r["items"]) <= set(r.near_items) for r in found)


def test_rarest_terms_near_each_other_match(spark):
    item = [(1, "common words around the zebra eats blue quinoa today")]
    texts = [(1, "the blue one with zebra and quinoa"), (2, "zebra " + "the " * 30 + "blue quinoa"), (3, "the words around common today eats")]
    found = benchmark_matches(
        documents(spark, texts + [(9 + i, "common words around the eats today") for i in range(5)]),
        spark.createDataFrame(item, "item_id long, text string"),
    )
    assert {r.doc_id for r in found.collect() if r.near_items} == {1}


def test_words_that_two_parts_of_the_benchmark_hit_count_once(spark):
    """Two overlapping passages, and one without an id."""
    items = [("x", "a b c d"), ("y", "c d e"), (None, "e f")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for part_bytes in (1 << 20, 1):
        found = benchmark_matches(documents(spark, [(1, "z a b c d e f z"), (2, "z")]), benchmark, part_bytes=part_bytes).collect()
        assert {(r.doc_id, r.n_hit, *r["items"]) for r in found} == {(1, 6, "x", "y"), (2, 0)}


def test_index_is_stored_in_small_row_groups(spark):
    """A reader holds a whole row group in memory, however many shards one task has written."""
    text = F.repeat(F.lit("a b c d e f g h "), 1 << 18)
    index = build_index(spark.range(8, numPartitions=1).select(F.col("id").alias("doc_id"), text.alias("text")))
    stored = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in index.inputFiles()]
    groups = [file.row_group(i) for file in stored for i in range(file.num_row_groups)]
    assert sum(group.num_rows for group in groups) == 8
    assert max(group.total_byte_size for group in groups) < 32 << 20


def test_benchmark_search_without_documents_or_items(spark):
    no_items, no_docs = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], SCHEMA)
    assert benchmark_matches(no_docs, spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0
    found = benchmark_matches(documents(spark, [(1, "a b"), (1, "a b"), (2, None)]), no_items).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit) for r in found) == [(1, 2, 0), (1, 2, 0), (2, 0, 0)]


@pytest.mark.parametrize(
    ("clause", "said"),
    [
        ([INSULT], [INSULT]),
        ([TARGET, PLAIN, INSULT], [DIRECTED]),
        ([NOT, PLAIN, INSULT], [DENIED]),
        ([NOT, PLAIN, PLAIN, PLAIN, INSULT], [INSULT]),
        ([SAID, TARGET, INSULT], [REPORTED]),
        ([THREAT], []),
        ([THREAT, TARGET], [THREATENED]),
        ([TARGET, PLAIN, THREAT], [THREATENED]),
    ],
)
def test_grammar(clause, said):
    state, written = GRAMMAR.start, []
    for symbol in clause:
        state, out = GRAMMAR.step(state, symbol)
        written.append(out)
    assert [x for x in written if x in (INSULT, DENIED, REPORTED, DIRECTED, THREATENED)] == said


def test_untrained_toxicity_of_made_up_sentences(spark):
    """The general word lists alone, on sentences made up for the test."""
    texts = [(1, "You are a worthless idiot."), (2, "I will kill you."), (3, "She is not an idiot."), (4, "A fine day."), (5, None), (6, "")]
    docs = documents(spark, texts)
    model = learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    score = {r.doc_id: r.score for r in docs.select("doc_id", toxicity_score(model, F.col("text")).alias("score")).collect()}
    assert min(score[1], score[2]) > 0.5 > 0.1 > max(score[i] for i in (3, 4, 5, 6))


def test_held_out_toxicity(spark, data_dir):
    scored = toxicity(spark, f"{data_dir}/sf0.1").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
    rows = scored.where("held_out").select("predicted", "toxic").collect()
    right = sum(r.predicted == r.toxic for r in rows) / len(rows)
    assert right > 0.97 and sum(r.predicted for r in rows if r.toxic) > 0.8 * sum(r.toxic for r in rows)


def test_held_out_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "lang")
    rows = languages(spark, f"{data_dir}/sf0.1").join(docs, "doc_id").where("held_out and lang_pred != 'und'").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_languages_of_odd_texts(spark):
    known = documents(spark, [(i, text * 3) for i, text in enumerate(["the cat and the dog ", "le chat et le chien "] * 5)])
    known = known.withColumn("lang", F.when(F.col("text").startswith("the"), "en").otherwise("fr"))
    odd = documents(spark, [(1, None), (2, ""), (3, "42 + 1!"), (4, "漢"), (5, "The Dog"), (6, "LE CHIEN"), (6, "LE CHIEN")])
    found = odd.select("doc_id", predict_language(odd, learn_languages(known)).alias("x")).select("doc_id", "x.*").collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "und", 3: "und", 4: "en", 5: "en", 6: "fr"}
    assert len(found) == 7 and all(0 <= r.score <= 1 for r in found)
    unknown = learn_languages(known.where("false"))
    assert {r[0].lang_pred for r in odd.select(predict_language(odd, unknown)).collect()} == {"und"}


def test_secrets_made_up_for_the_test(spark):
    draw = random.Random(3)
    hex_ = lambda n: "".join(draw.choices("0123456789abcdef", k=n))
    findings = [("the api token = ", hex_(40), " in use", True) for _ in range(60)] + [("see commit ", hex_(40), " of the tree", False) for _ in range(60)]
    findings += [(None, hex_(20), None, False), ("x", None, "y", True), ("x", hex_(20), "y", None)]
    docs = documents(spark, [(1, f"a token = {hex_(40)} here"), (2, f"the commit {hex_(40)} of"), (3, None), (4, ""), (5, "no candidates")])
    found = find_secrets(docs, spark.createDataFrame(findings, "before string, candidate string, after string, is_secret boolean")).collect()
    assert {(r.doc_id, r.start, r.length, r.is_secret) for r in found} == {(1, 10, 40, True), (2, 11, 40, False)}


def test_secrets_without_documents_or_findings_of_both_kinds(spark):
    """Findings made up for the test."""
    kind = "before string, candidate string, after string, is_secret boolean"
    findings = spark.createDataFrame([("x = ", "abc123", "", True), ("y = ", "def456", "", False)] * 5, kind)
    assert find_secrets(spark.createDataFrame([], SCHEMA), findings).count() == 0
    docs = documents(spark, [(1, "password: abc123")])
    for some, score in [("false", 0), ("is_secret", 1), ("not is_secret", 0)]:
        assert [(r.start, r.score, r.is_secret) for r in find_secrets(docs, findings.where(some)).collect()] == [(10, score, score == 1)]


def test_secrets_of_every_length_and_character_mix(spark):
    """Keys and passwords without a digit, short or with punctuation; all are made up for the test."""
    draw = random.Random(4)
    make = lambda: ["".join(draw.choices("bcdfghkmpqrtvwxzBCDFGHKMPQRTVWXZ", k=14)), "".join(draw.choices("bcdxz2345", k=7)), "k7!" + "".join(draw.choices("xq#9$", k=6))]
    findings = [("my password: ", secret, " is new", True) for _ in range(60) for secret in make()]
    findings += [("the colour: ", word, " is new", False) for word in ("green", "ultramarine", "red") for _ in range(60)]
    secrets = make()
    docs = documents(spark, [*((i, f"my password: {secret} is new") for i, secret in enumerate(secrets)), (9, "the colour: green is new")])
    found = find_secrets(docs, spark.createDataFrame(findings, "before string, candidate string, after string, is_secret boolean")).collect()
    assert {(r.doc_id, r.start, r.length) for r in found if r.is_secret} == {(i, 13, len(secret)) for i, secret in enumerate(secrets)}
    assert {(r.doc_id, r.length) for r in found if not r.is_secret} == {(9, 5)}


def test_candidates_in_settings_and_addresses():
    """Passwords made up for the test."""
    found = lambda text: {text[a:b] for a, b in candidate_spans(text)}
    assert "p w:1" in found('{"n":1,"password":"p w:1"}')
    assert "a\"b'c" in found("password=a\"b'c.")
    assert "s!x" in found("http://example.com/?user=me&password=s!x&lang=en")
    assert found("no such values here") == set()


def test_dictionary_has_the_words_of_small_languages_and_sources(spark):
    """25,000 words of one language, each more frequent than any word of the others."""
    word = lambda n: F.translate(F.lpad((n % 25_000).cast("string"), 5, "0"), "0123456789", "abcdefghij")
    text = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(99)), lambda i: word(F.col("id") * 100 + i)), " ")
    large = spark.range(5_000).select(text.alias("text"), F.lit("en").alias("lang"), F.lit("web").alias("source"))
    small = spark.createDataFrame([("petite parole", "fr", "web"), ("rare manual", "en", "handbook"), ("no language", None, None)] * 4, large.schema.names)
    words = common_words(large.union(small), "text", ["lang", "source"])
    assert all(word in words for word in ["petite", "parole", "rare", "manual", "language", "abcde"])
    assert sum(f"zz{i}qq" in words for i in range(1000)) < 20
    assert "parole" in common_words(small, "text", ["no such column"])


def test_samples_keep_rare_languages_and_labels(spark):
    text = F.when(F.col("id") % 1000 == 7, "le chat et le chien").otherwise("the cat and the dog")
    docs = spark.range(4_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.when(text.startswith("le"), "fr").otherwise("en").alias("lang"))
    assert learn_languages(docs, rows=20).languages == ["en", "fr"]
    sample, counts = about_each(docs, 200, "doc_id", "lang")
    found = {r.lang: r["count"] for r in sample.groupBy("lang").count().collect()}
    assert counts == {"en": 3996, "fr": 4} and found["fr"] == 4 and 120 < found["en"] < 280


def test_more_than_64_languages(spark):
    """Seventy languages made up for the test, with one word each."""
    draw = random.Random(8)
    rows = [(i, "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=12)), f"l{i}") for i in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = docs.select("lang", predict_language(docs, learn_languages(docs)).alias("x")).collect()
    assert len(found) == 70 and all(r.lang == r.x.lang_pred for r in found)
