"""Token files and packed sequences: exact round trips against the tokenizers themselves."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardrisk.llm import encoder as encoder_module
from cardrisk.llm.encoder import WordEncoder, tokenizer_json
from cardrisk.llm.packing import fullest_combination, pack_documents, packing_plan
from cardrisk.llm.token_files import ids_crc32, read_token_files, write_token_files
from cardrisk.session import scratch_dir
from tests.llm.texts import SCHEMA, documents, made_up_texts

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", TOKENIZERS)
def test_word_encoder_equals_the_tokenizer(name):
    draw = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "B", "é", "É", ".", ",", "!", "1", "23", "'s", "'re", "Σ", "\x85", "漢", "😀", "-", "\x1c", "　", "İ"]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|StartOfText|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(3000)]
    flat, counts = WordEncoder(tokenizer_json(name)).encode(texts)
    found = [part.tolist() for part in np.split(flat, np.cumsum(counts)[:-1])]
    plain = Tokenizer.from_str(tokenizer_json(name))
    assert found == [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_word_encoder_puts_words_together_from_known_parts(name, monkeypatch):
    encoder, plain, asked = WordEncoder(tokenizer_json(name)), Tokenizer.from_str(tokenizer_json(name)), []
    monkeypatch.setattr(encoder, "_encode", lambda text: asked.append(text) or plain.encode(text, add_special_tokens=False).ids)
    words = ["river", "Été", "мост", "λόγος", "1848"]
    texts = [f"{a}{mark}{b}. {a}{mark}{b}" for a in words for b in words for mark in ("-", ",\n", "\n\n", "\n\n\n", "/", "...")]
    flat, _ = encoder.encode(texts)
    assert flat.tolist() == [i for x in plain.encode_batch(texts, add_special_tokens=False) for i in x.ids]
    assert len(asked) < 30  # of 300 different words


@pytest.mark.parametrize("name", TOKENIZERS)
def test_word_encoder_takes_new_words_apart_together(name, monkeypatch):
    calls, pattern = [], encoder_module.PARTS
    monkeypatch.setattr(encoder_module, "PARTS", SimpleNamespace(findall=lambda *args: calls.append(args) or pattern.findall(*args)))
    words = ["river", "Été", "мост", "1848", "漢字", "don't"]
    texts = [f"{a}{mark}{b} {b}{mark}{a}" for a in words for b in words for mark in ("-", ",\n", "/", "...")]
    flat, _ = WordEncoder(tokenizer_json(name)).encode(texts)
    plain = Tokenizer.from_str(tokenizer_json(name))
    assert flat.tolist() == [i for x in plain.encode_batch(texts, add_special_tokens=False) for i in x.ids]
    assert len(calls) < 30  # not one for each of over 200 words


@pytest.mark.parametrize("name", TOKENIZERS)
def test_word_encoder_with_a_small_cache_and_characters_that_combine(name, monkeypatch):
    monkeypatch.setattr("cardrisk.llm.encoder.CACHED_WORDS", 200)
    draw, plain, encoder = random.Random(2), Tokenizer.from_str(tokenizer_json(name)), WordEncoder(tokenizer_json(name))
    # Made up for the test: marks that join the letter or sign before them, contractions, and runs of white space.
    parts = [" "] * 12 + ["H", "h", "\u0331", "\u0301", "=", "\u0338", "ß", "Ÿ", "ĳ", "ŉ", "ſ", "Й", "и", "\u0306", "Ώ", "ς", "·", "²", "½", "ª", "×"]
    parts += ["'", "'S", "'ll", "\n", "\n\n", "\r\n", "\t", "\xa0", "\x1f", "\x00", "\x7f", "_", "[", "]", "\\", "^", "`", "~", "the", "of", "٣", "7"]
    for _ in range(30):
        texts = ["".join(draw.choices(parts, k=draw.randint(0, 15))) for _ in range(200)]
        flat, counts = encoder.encode(texts)
        found = [part.tolist() for part in np.split(flat, np.cumsum(counts)[:-1])]
        assert found == [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]


def test_word_encoder_keeps_closing_marks_apart_where_only_parts_count():
    encoder, plain = WordEncoder(tokenizer_json(TOKENIZERS[1])), Tokenizer.from_str(tokenizer_json(TOKENIZERS[1]))
    words, marks = ["river", "stone", "été", "мост", "1848"], [",", ".", "...", "!!", ";\n", ":\n\n", "?)"]
    texts = [f"the {word}{mark} {word}{mark}" for word in words for mark in marks]
    for _ in range(2):
        flat, _ = encoder.encode(texts)
        assert flat.tolist() == [i for x in plain.encode_batch(texts, add_special_tokens=False) for i in x.ids]
        assert len(encoder) < 20  # not one for each word with each mark
        encoder.clear()


def test_token_files_round_trip(spark):
    rows, path, name = made_up_texts(), scratch_dir(spark, "test-tokens"), TOKENIZERS[0]
    write_token_files(documents(spark, rows), path, tokenizer_json(name))
    stored = read_token_files(spark, path).select("*", ids_crc32("ids").alias("crc")).collect()
    plain, start = Tokenizer.from_str(tokenizer_json(name)), 0
    assert len(stored) == len(rows)
    for (doc, text), row in zip(sorted(rows), sorted(stored, key=lambda r: r.doc_id)):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens, row.ids, row.crc) == (doc, start, len(ids), ids, crc32(ids))
        start += len(ids)


def test_token_files_without_documents_and_with_repeated_rows(spark):
    for rows in ([], [(4, "same text"), (4, "same text"), (1, None)]):
        path = scratch_dir(spark, "test-tokens")
        write_token_files(documents(spark, rows) if rows else spark.createDataFrame([], SCHEMA), path, tokenizer_json(TOKENIZERS[0]))
        assert sorted(r.start for r in read_token_files(spark, path).collect()) == ([0, 1, 4] if rows else [])


def test_fullest_combination_against_all_combinations():
    draw = random.Random(4)
    for _ in range(200):
        counts = {draw.randint(1, 30): draw.randint(1, 3) for _ in range(4)}
        room, sums = draw.randint(0, 60), {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        chosen = fullest_combination(counts, room)
        assert all(n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)


def test_plan_places_every_piece_once():
    counts = {100: 7, 60: 5, 40: 11, 13: 20, 1: 3}
    plan = packing_plan(counts, 100)
    assert {length: sum(p[2] for p in plan if p[0] == length) for length in counts} == counts


@pytest.mark.parametrize("size", [2048, 50])
def test_packed_documents(spark, size):
    rows, plain = made_up_texts(), Tokenizer.from_str(tokenizer_json(TOKENIZERS[1]))
    packed = pack_documents(documents(spark, rows), tokenizer_json(TOKENIZERS[1]), size=size).collect()
    ids = {doc: [*plain.encode(text or "", add_special_tokens=False).ids, 0] for doc, text in rows}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in packed} == {
        (doc, start // size): (start, len(x[start : start + size]), crc32(x[start : start + size]))
        for doc, x in ids.items()
        for start in range(0, len(x), size)
    }
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= size
    assert len(sequences) <= sum(map(len, ids.values())) / size * 1.02 + 1


def test_packing_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_json(TOKENIZERS[1])).count() == 0
