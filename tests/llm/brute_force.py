"""Plain definitions of what the corpus jobs return, for small inputs."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations

import xxhash

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def without_shared_lines(rows, min_documents=3, min_chars=20):
    holders, split = defaultdict(set), {}
    for doc, text in rows:
        split[doc] = [(line, line.strip(" \t\n\x0b\x0c\r").translate(UPPER)) for line in (text or "").split("\n")]
        for _, key in split[doc]:
            holders[key].add(doc)
    out = {}
    for doc, lines in split.items():
        kept = [line for line, key in lines if len(key) < min_chars or len(holders[key]) < min_documents or max(holders[key]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def without_repeated_passages(rows, window=20):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = SPACE.findall(text or "")
        gone = set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                gone.update(range(start, start + window))
            seen.add(passage)
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def simhash_groups(rows, shingle=4, max_bits=4):
    prints = {}
    for doc, text in rows:
        words = SPACE.findall((text or "").translate(UPPER))
        shingles = [words[i : i + shingle] for i in range(max(len(words) - shingle, 0) + 1)] if words else []
        hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= max_bits]
    root = components(prints, links)
    return {doc: (f"{value:016x}", root[doc]) for doc, value in prints.items()}


def benchmark_hits(rows, items, window=10):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrases = defaultdict(set)
    for item, text in items:
        words = word.findall((text or "").translate(UPPER))
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            phrases[tuple(words[start : start + window])].add(item)
    out = {}
    for doc, text in rows:
        words, hit, found = word.findall((text or "").translate(UPPER)), set(), set()
        for size in {len(p) for p in phrases}:
            for start in range(len(words) - size + 1):
                if names := phrases.get(tuple(words[start : start + size])):
                    hit.update(range(start, start + size))
                    found |= names
        out[doc] = (len(words), len(hit), sorted(map(str, found)))
    return out
