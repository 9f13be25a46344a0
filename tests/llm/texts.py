"""Small documents, made up for the tests, with the oddities that every corpus job must accept."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, n_chars long, id string, cell long, line string, words string"

LONG_LINE = "This licence text stands in many of the documents"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ro") for b in ("ta", "sel", "vor", "x", "nim", "dé", "ß", "漢")]


def made_up_texts(seed: int = 5, size: int = 60) -> list[tuple[int, str | None]]:
    """Random texts with copies, near copies, shared lines, repeated passages, NULLs and empty ones."""
    draw = random.Random(seed)
    texts: list[str | None] = [None, "", " \n\t ", "one", "\n\n", "A\x1cb\xa0c　d  e"]
    for _ in range(size):
        words = draw.choices(WORDS, k=draw.randint(1, 70))
        for _ in range(len(words) // 12):
            words.insert(draw.randrange(len(words)), draw.choice(["\n", ".", "\t", "  ", "UPPER", "42"]))
        texts.append(" ".join(words))
    for _ in range(size // 3):
        base = (draw.choice(texts[6:]) or "").split(" ")
        base[draw.randrange(len(base))] = "changed"
        texts.append(" ".join(base))
    for i in range(0, len(texts), 4):
        texts[i] = f"{texts[i] or ''}\n  {LONG_LINE.upper() if i % 8 else LONG_LINE}\t\nshort"
    texts += [texts[7], texts[8], None, "loop " * 45, " ".join(WORDS) + " " + " ".join(WORDS)]
    texts.append(" ".join(draw.choices(WORDS, k=5_000)))
    ids = list(range(3, 3 + len(texts)))
    draw.shuffle(ids)
    return list(zip(ids, texts))


def documents(spark: SparkSession, rows: list[tuple[int, str | None]]) -> DataFrame:
    """The texts as documents, with further columns whose names the jobs use inside; all of them are NULL."""
    return spark.createDataFrame([(i, text, *[None] * 6) for i, text in rows], SCHEMA).repartition(3)
