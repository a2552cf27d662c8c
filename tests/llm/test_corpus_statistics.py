"""Shared lines, vocabulary divergence and target sampling against plain Python.

All texts here are made up for the tests.
"""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from wonledger.llm import line_repeats, target_sampling, term_divergence

SCHEMA = "doc_id long, text string, lang string, source string, code long, n int, rank int"
LOWER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})


def documents():
    rng = random.Random(5)
    words = ["Ärger", "the", "The", "größe", "river", "日本", "x1", "don't", "STONE", "house", "a", "b2b", "walk", "É"]
    shared = ["Subscribe to our NEWSLETTER today", "\t subscribe to our newsletter today \r", "All rights reserved, all of them.",
              "short menu", "ééééééééééééééééééé", "éééééééééééééééééééé"]
    rows = []
    for k in range(60):
        lines = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 12))) + rng.choice(["", " ", ".", "\x0b", " "])
                 for _ in range(rng.randint(0, 6))]
        lines += rng.choices(shared, k=rng.randint(0, 4))
        rng.shuffle(lines)
        rows.append((k, "\n".join(lines), rng.choice(["en", "de", "de", None]), rng.choice(["web", "book", "news", None, ""])))
    rows += [(60, None, "en", "web"), (61, "", "en", "none"), (62, " \n\n", "fr", "web"), (63, "w" * 300 + " " + "É" * 70_000, "en", "web"),
             (64, "alone here", "it", "web"), (65, "the river " * 40, "de", "web"), (66, "the river " * 40, "de", "web"), (67, rows[3][1], "en", "web")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 7, 8, 9) for r in documents()], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def line_key(line):
    key = line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    return key if len(key) >= 20 else None


def test_shared_lines_match_brute_force(docs, empty):
    holders = collections.defaultdict(set)
    for doc_id, text, *_ in documents():
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(doc_id)
    got = {r.doc_id: r for r in line_repeats.drop_shared_lines(docs).collect()}
    dropped = 0
    for doc_id, text, *_ in documents():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (key := line_key(x)) or len(holders[key]) < 3 or max(holders[key]) == doc_id]
        assert (got[doc_id].n_lines, got[doc_id].n_dropped, got[doc_id].kept) == (len(lines), len(lines) - len(kept), "\n".join(kept))
        dropped += len(lines) - len(kept)
    assert dropped > 20
    assert line_repeats.drop_shared_lines(empty).count() == 0


def test_shared_lines_of_rows_without_or_with_repeated_ids(spark):
    line = "a line that all of these rows have"
    rows = spark.createDataFrame([(None, line), (None, line), (1, line), (2, line), (2, line + "\nmore")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.kept) for r in line_repeats.drop_shared_lines(rows).collect())
    assert got == [(0, ""), (0, ""), (1, ""), (2, line), (2, line + "\nmore")]


def test_full_filters_change_no_result(docs, monkeypatch):
    wanted = sorted(map(tuple, line_repeats.drop_shared_lines(docs).collect()))
    monkeypatch.setattr(line_repeats, "shared_line_filter", lambda *_: np.full(line_repeats.FILTER_BITS // 8, 255, np.uint8))
    assert sorted(map(tuple, line_repeats.drop_shared_lines(docs).collect())) == wanted


def expected_divergence(rows, top):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    found, holders = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source in rows:
        words = term.findall((text or "").translate(LOWER))
        found[lang or "", source or ""].update(words)
        holders[lang or ""].update(set(words))
    out = []
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= 3]
        own = {s: c for (l, s), c in found.items() if l == lang}
        own[None] = sum(own.values(), collections.Counter())

        def share(source, word):
            n = sum(own[source][t] for t in kept)
            return 1 + 10 ** 9 * (own[source][word] + 1) // (n + len(kept))

        def f(p, q):
            return (p - q) ** 2 // q

        for source in own.keys() - {None}:
            pairs = [(other, sum(f(share(source, t), share(other, t)) for t in kept)) for other in own.keys() - {None, source}]
            more = [(t, f(share(source, t), share(None, t))) for t in kept if own[source][t] and share(source, t) > share(None, t)]
            for part, items, limit in ("pair", pairs, None), ("term", more, top):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(items[:limit])]
    return sorted(out)


@pytest.mark.parametrize("fold", [1 << 24, 300])
def test_vocabulary_divergence_matches_brute_force(docs, empty, monkeypatch, fold):
    monkeypatch.setattr(term_divergence, "FOLD_CHARS", fold)
    got = sorted(map(tuple, term_divergence.vocabulary_divergence(docs, top_terms=4).collect()))
    assert got == expected_divergence(documents(), 4)
    assert term_divergence.vocabulary_divergence(empty).count() == 0


def test_shares_are_exact():
    for count, total in [(0, 1), (7, 3), (9 * 10 ** 13 - 1, 9 * 10 ** 13 + 5), (12_345_678_901, 10 ** 13 + 7)]:
        assert term_divergence.shares(np.int64(count), np.int64(total)) == 1 + 10 ** 9 * (count + 1) // total


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return words, [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_target_sampling_matches_brute_force(spark, docs, empty):
    target = spark.createDataFrame([(1, "the river walk, the HOUSE"), (2, None)], "item_id long, text string")
    def bucket(feature):
        return zlib.crc32(feature.encode()) % 10000

    corpus = collections.Counter(bucket(x) for r in documents() for x in features(r[1])[1])
    wanted = collections.Counter(bucket(x) for x in features("the river walk, the HOUSE")[1])
    sizes = sum(corpus.values()) + 10000, sum(wanted.values()) + 10000
    rows = []
    for doc_id, text, *_ in documents():
        words, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * sizes[0] / ((corpus[b] + 1) * sizes[1]))) for b in map(bucket, found))
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None, len(words) >= 20])
    able = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0]))
    for k, row in enumerate(able[:len(able) * 30 // 100]):
        row[4] = k + 1
    got = target_sampling.score_documents(docs, target, percent=30)
    assert sorted(map(tuple, got.collect())) == [tuple(r[:5]) for r in sorted(rows)]
    assert {r.doc_id for r in target_sampling.draw_documents(docs, target, 30).collect()} == {r[0] for r in rows if r[4]}
    assert target_sampling.score_documents(empty, target).count() == 0
