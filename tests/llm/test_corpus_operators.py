"""The corpus operators on small tables that the tests build.

All texts here are made up: junk, insults, control strings and copies included.
"""

import hashlib
import math
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wonledger.llm import chat_format, contamination, html_text, id_coder, license_scan, mixing, quality, toxicity
from wonledger.llm.near_duplicates import (
    BANDS, ROWS, SKETCH_LONGS, _bucket_rows, drop_near_duplicates, max_differing_bits, near_duplicates,
)
from wonledger.llm.repeated_passages import OPEN, SPLIT, WHOLE, known_of, remove_repeats
from wonledger.llm.token_store import tokenized

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, label int"
TOKENIZER = "word_bpe_49k.json"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("the of and river stone light over water small house green walk".split())
                    + rng.choice(["", "s", "er", "ing", "ed"]) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Copies, a repeated row, nulls in every column, empty and very long texts."""
    base = prose(1, 120)
    rows = [
        (0, base), (1, base), (2, base + " more"), (3, prose(2, 120)), (3, prose(2, 120)), (4, None), (5, ""), (6, " \n "),
        (7, "two words"), (8, "two words"), (None, base), (None, None), (9, prose(3, 60_000)), (10, "é" * 80),
    ]
    return spark.createDataFrame([(i, t, None if i == 3 else "en", None if i == 7 else "web", None, "x", None)
                                  for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(odd, empty):
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(odd).collect()}
    assert {(0, 0, True), (1, 0, False), (2, 0, False), (None, 0, False), (3, 3, True), (8, 7, False), (4, 4, True), (5, 5, True)} <= got
    kept = sorted(r.doc_id for r in drop_near_duplicates(odd).collect() if r.doc_id is not None)
    assert kept == [0, 3, 4, 5, 6, 7, 9, 10]
    assert near_duplicates(empty).count() == 0


def test_only_shared_buckets_are_compared(spark):
    classes = spark.createDataFrame([(1, b"a", [10, 11], [1]), (2, b"b", [10, 12], [2]), (2, b"c", [12, 13], [3]), (4, b"d", [14, 10], [4])],
                                    "node long, set_key binary, bands array<long>, sketch array<long>")
    got = {(r.node, r.sketch[0], r.bucket, r.component) for r in _bucket_rows(classes).collect()}
    assert got == {(1, 1, 10, 1), (2, 2, 10, 2), (4, 4, 10, 4)}


@pytest.mark.parametrize("same", [0.8, 0.85])
def test_sketches_lose_less_than_bands(same):
    bits, samples, lost = 64 * SKETCH_LONGS, BANDS * ROWS, 0.0
    odd, k = np.eye(1, bits + 1)[0], np.arange(bits + 1)
    for differing in range(samples + 1):
        chance = math.comb(samples, differing) * (1 - same) ** differing * same ** (samples - differing)
        lost += chance * odd[max_differing_bits(same) + 1:].sum()
        for _ in range(2):  # a differing sample flips one bit for each of its values
            odd = np.append(0, (odd * (bits - k) / bits)[:-1]) + np.append((odd * k / bits)[1:], 0)
    assert lost < (1 - same ** ROWS) ** BANDS / 10


def test_repeated_passages_match_brute_force(odd, empty):
    got = {r.doc_id: r for r in remove_repeats(odd).collect()}
    seen = set()
    for doc_id, text in sorted({(r.doc_id, r.text or "") for r in odd.collect() if r.doc_id is not None}):
        data = text.encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, s in enumerate(strings):
            if s in seen:
                gone[k:k + 50] = True
        seen.update(strings)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        assert (got[doc_id].n_removed, got[doc_id].kept_sha256) == (int(gone.sum()), hashlib.sha256(kept).hexdigest())
    assert remove_repeats(empty).count() == 0


def test_few_blocks_stand_for_a_common_passage():
    doc = np.arange(1000)
    core = np.where(doc < 900, 7, doc)
    varied = known_of(doc, core, doc * 31 % 1000, split=True)
    assert (varied[:900] == OPEN).sum() <= 4 and (varied[900:] == OPEN).all() and not (varied == WHOLE).any()
    same = known_of(doc, core, core, split=True)
    assert same[0] == OPEN and (same[1:900] == WHOLE).all() and not (same == SPLIT).any()
    assert not (known_of(doc, core, doc, split=False) != OPEN).any()


def test_id_coder_round_trip():
    rng = np.random.default_rng(5)
    for ids in ([], [7], [3] * 9000, rng.integers(0, 49408, 12_000), rng.zipf(1.4, 9000) % 40_000):
        ids = np.array(ids, "<u4")
        alphabet, blocks = id_coder.encode(ids)
        assert np.array_equal(id_coder.decode(alphabet, blocks), ids)
    damaged = blocks[0]._replace(crc32=blocks[0].crc32 ^ 1)
    with pytest.raises(ValueError):
        id_coder.decode(alphabet, [damaged, *blocks[1:]])


def test_token_files_match_the_tokenizer(odd, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    plain, start = Tokenizer.from_file(path), 0
    texts = {r.doc_id: r.text or "" for r in odd.collect() if r.doc_id is not None}
    for row in sorted(tokenized(odd, path).collect(), key=lambda r: r.start):
        if row.doc_id is not None:
            ids = np.array([*plain.encode(texts[row.doc_id], add_special_tokens=False).ids, 2], "<u4")
            assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))
        assert row.start == start
        start += row.n_tokens
    assert tokenized(empty, path).count() == 0


def test_mix_meets_targets(spark, odd, empty):
    rng = random.Random(4)
    docs = spark.createDataFrame(
        [(i, "w " * rng.randint(1, 40), None, rng.choice("aaaaaaabc"), None, None, None) for i in range(3000)], SCHEMA)
    rows = mixing.plan_mix(docs).collect()
    assert len(rows) == 3000 and all(r.taken <= 3 * r.size for r in rows)
    for source in "abc":
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == math.floor(own[0].target)
    total = sum(r.size for r in rows)
    assert abs(sum({r.source: r.target for r in rows}.values()) - total) < 1e-6 * total
    assert mixing.plan_mix(odd).count() == odd.count() and mixing.plan_mix(empty).count() == 0
    assert set(mixing.mix_sources(odd).columns) == set(odd.columns)
    named = docs.withColumns({c: F.lit(1) for c in ("copies", "_size", "size", "cut", "row", "row_key")})
    mixed = mixing.mix_sources(named)
    assert mixed.columns == named.columns
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert words == {r.source: math.floor(r.target) for r in rows}


def test_repeated_ids_are_mixed_row_by_row(spark):
    rows = spark.createDataFrame([(1, f"a{k} b c", "x") for k in range(40)] + [(2, "w " * 900, "y")], "doc_id long, text string, source string")
    taken = mixing.mix_sources(rows).filter("source = 'x'")
    target = mixing.plan_mix(rows).filter("source = 'x'").first().target
    assert taken.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == math.floor(target) == 360


def test_first_words(spark):
    text = "  one\t two\n\nthree  "
    got = spark.range(1).select(*[mixing.first_words(F.lit(text), F.lit(n)) for n in (1, 2, 3)]).first()
    assert tuple(got) == ("  one", "  one\t two", "  one\t two\n\nthree")


def test_benchmark_leaks(spark, odd, empty):
    items = [(i, prose(100 + i, 40)) for i in range(30)]
    table = spark.createDataFrame([*items, (98, None), (99, "short one")], "item_id long, text string")
    rows = []
    for i, text in items:
        words = text.split()
        for at in (5, 17, 29):
            words[at] = "changed"
        rows.append((i, prose(500 + i, 90) + " " + " ".join(words) + " " + prose(900 + i, 50), None, None, None, None, None))
    found = {(r.doc_id, r.item_id) for r in contamination.find_leaks(spark.createDataFrame(rows, SCHEMA), table).collect()}
    assert found == {(i, i) for i, _ in items}
    assert contamination.find_leaks(odd, table).count() == 0 and contamination.drop_leaks(odd, table).count() == odd.count()
    assert contamination.find_leaks(empty, table).count() == 0


@pytest.mark.parametrize("n", [6, 20, 40, 100, 200])
@pytest.mark.parametrize("where", ["start", "middle", "end", "spread"])
def test_benchmark_items_with_a_fifth_edited(n, where):
    rng = random.Random(n)
    items = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(n))) for i in range(60)]
    k = n // 5
    first = {"start": 0, "middle": (n - k) // 2, "end": n - k}.get(where)
    places = [i * n // k + 2 for i in range(k)] if first is None else range(first, first + k)
    docs = []
    for i, text in items:
        words = text.split()
        for at in sorted(places, reverse=True):
            words[at:at + 1] = [["new"], [], ["new", words[at]]][i % 3]
        docs.append(" ".join(["before"] * 30 + words + ["after"] * 30))
    found = contamination.Items(items).search(docs)
    assert [[item for item, _ in hits] for hits in found] == [[i] for i, _ in items]


def test_toxicity_learns_from_labels(spark, odd, empty):
    rows = [(i, prose(i, 60) + (" you utter blorgface and snarkwit" if i % 4 == 0 else ""), None, None, None, None, int(i % 4 == 0))
            for i in range(400)]
    score = toxicity.train(spark.createDataFrame(rows, SCHEMA))
    new = spark.createDataFrame([(i, prose(5000 + i, 50) + (" you utter blorgface and snarkwit" if i % 2 else ""), None, None, None, None, i % 2)
                                 for i in range(60)], SCHEMA)
    got = score(new["text"], new).collect()
    assert sum((r.score >= 0.5) == bool(r.label) for r in got) >= 57 and all(0 <= r.score <= 1 for r in got)
    assert score(odd["text"], odd).filter("score BETWEEN 0 AND 1").count() == odd.count()
    assert {r.score for r in toxicity.train(empty)(odd["text"], odd).collect()} == {0.0}


def test_quality_rejects_junk(spark, odd, empty):
    rows = [(i, prose(i, 900), "en", None, None, None, None) for i in range(60)]
    rows += [(100, " ".join("#$%" + w for w in prose(7, 150).split()), "en", None, None, None, None), (101, "few words", "en", None, None, None, None)]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i].kept for i in range(60)) and not got[100].kept and got[101].base_failed
    assert quality.judge_quality(odd).count() == odd.count() and quality.judge_quality(empty).count() == 0


def test_every_language_keeps_its_common_words(spark):
    rows = []
    for lang in range(30):
        rng = random.Random(lang)
        for i in range(40 if lang < 25 else 25):
            rows.append((len(rows), " ".join(f"l{lang}w{rng.randrange(60)}" for _ in range(300)), f"l{lang}"))
    rows.append((-1, " ".join(f"unknown{i}" for i in range(300)), None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert len(quality.common_words(docs)) == 30 * 60
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert got[-1].word_distance > quality.MAX_WORD_DISTANCE and not got[-1].kept


def test_small_and_many_languages_are_kept(spark):
    rows = []
    for lang in range(505):
        for i in range(21 if lang else 5):
            rng = random.Random(f"{lang} {i}")
            rows.append((len(rows), " ".join(f"l{lang}w{rng.randrange(20)}" for _ in range(400)), f"l{lang}"))
    rows.append((-1, "short", "l0"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    got = {r.doc_id: r.kept for r in quality.judge_quality(docs).collect()}
    assert len(got) == len(rows) and [i for i, kept in got.items() if not kept] == [-1]


def test_chats_read_back():
    rng = random.Random(2)
    pieces = ["</s>", "[INST]", "[/INST]", "[\\INST]", "<\\/s>", "</>", "<", "[", "\\", "/s>", "INST]", "ok ", "\n"]
    for _ in range(3000):
        turns = [chat_format.Turn(rng.choice(["user", "assistant", "", "a</>b"]), "".join(rng.choices(pieces, k=rng.randint(0, 6))))
                 for _ in range(rng.randint(0, 4))]
        assert chat_format.parse(chat_format.format_chat(turns))[0] == turns


def test_chats_with_nulls_and_repeats(spark):
    rows = [(1, 0, "user", None), (1, 1, "assistant", "a"), (1, 1, "assistant", "a"), (None, None, None, None)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.read_chats(chat_format.format_chats(chats)).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[None].n_turns) == (3, 2, 1)
    assert chat_format.format_chats(chats.limit(0)).count() == 0


def test_main_text(spark):
    page = ("<nav><a href=x>Menu</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1>"
            "<p>One\n two<br>three<p>Four.<div class=comments><p>Reader text</div></article><script>'<p>no'</script><footer>f</footer>")
    pages = spark.createDataFrame([(1, None, page), (2, "u", None), (3, "u", "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.extract_text(pages).collect()} == {1: "A & B\nOne two three\nFour.", 2: "", 3: ""}


@pytest.mark.parametrize("page", [
    "<head><title>t</title><body><article><p>One.<p>Two.</article>",
    "<article><p>One.<svg/><p>Two.</article>",
    "<article><p>One.<svg><path d='M0'><p>Two.</article>",
    "<article><p>One.<datalist><option>a<option>b</datalist><p>Two.</article>",
    "<article><div>One.<span><option>a</span></div><p>Two.</article>",
    "<article><p>One.<button>a<p>Two.<button><div>b</div></button></article>",
    "<article><p>One.<script src='x'/><p>Two.<script>'<p>no'</script></article>",
    "<article><p>One.<template><template><p>a</template><p>b</template><p>Two.</article>",
    "<article><p>One.<noscript><p>a</p><div>b</div></noscript><iframe src=//x.org/>c</iframe><p>Two.</article>",
])
def test_hidden_elements_end(page):
    assert html_text.main_text(page) == "One.\nTwo."


@pytest.mark.parametrize("opening, text", [
    ("<div class='page has-sidebar'>", "One."), ("<div class='site with-menu'>", "One."), ("<div id=header-page>", "One."),
    ("<form id=f>", "One."), ("<div><form>", "One."), ("<nav>", ""), ("<aside>", ""), ("<footer>", ""),
    ("<div class=comments>", ""), ("<nav><div class=menu>", ""), ("<div class='related posts'>", ""),
])
def test_articles_inside_wrappers(opening, text):
    assert html_text.main_text(f"<body>{opening}<div>Menu</div><article><p>One.</article>") == text


WORDS = " ".join(["word"] * 15)


@pytest.mark.parametrize("page, text", [
    ("<article><header class='entry-header'><h1>Headline</h1></header><p>One.</article>", "Headline\nOne."),
    ("<article><div class=article-header><h1>Headline</h1></div><p>One.<div class=share>Share this</div></article>", "Headline\nOne."),
    (f"<nav><a href=x>Home</a></nav><h1>A headline</h1><p>{WORDS}<p>{WORDS}<p>{WORDS}<footer>Imprint</footer>",
     f"A headline\n{WORDS}\n{WORDS}\n{WORDS}"),
    (f"<div><a href=x>Home</a></div><header class=post-header><h1>A headline</h1></header><p>{WORDS}<h2>More</h2><p>{WORDS}"
     "<div><a href=y>About us</a></div>", f"A headline\n{WORDS}\nMore\n{WORDS}"),
])
def test_headlines_and_pages_without_article(page, text):
    assert html_text.main_text(f"<body>{page}") == text


@pytest.mark.parametrize("broken", ["<a ", "<a '>'", "<a \"", "<!", "<!-- ", "<div>", "<svg>", "<button>", "<script>", "<"])
def test_broken_markup_takes_linear_time(broken):
    def seconds(n):
        start = time.process_time()
        assert html_text.main_text("<article><p>One.</p>" + broken * (n // len(broken))).startswith("One.")
        return time.process_time() - start
    seconds(1000)
    assert seconds(1_000_000) < 10  # quadratic time would be hours


def test_licenses_are_inherited(spark):
    files = spark.createDataFrame([
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "code"), (3, "a/b/d.py", "Licensed under CC BY-NC 4.0."),
        (4, "x/y.py", "code"), (5, None, None), (6, "a/b/e/LICENSE", "This work is licensed under the GNU General Public License, version 3."),
        (7, "a/b/e/f/g.py", ""),
    ], "file_id long, path string, text string")
    got = {r.file_id: r.license for r in license_scan.scan_licenses(files).collect()}
    assert got == {1: "MIT", 2: "MIT", 3: "CC-BY-NC-4.0", 4: None, 5: None, 6: "GPL-3.0", 7: "GPL-3.0"}
    assert license_scan.scan_licenses(files.limit(0)).count() == 0


def test_wrapped_notices_and_full_licenses(spark):
    header = ("{0}This program is free software; you can redistribute it and/or modify\n{0}it under the terms of the GNU {1}General "
              "Public License as published by\n{0}the Free Software Foundation; either version {2} of the License, or\n"
              "{0}(at your option) any later version.\n{0}\n{0}It comes without any warranty.\n")
    rows, wanted = [], {}
    for sign in ("", "# ", " * ", "// "):
        for kind, version, name in (("", "2", "GPL-2.0"), ("", "3", "GPL-3.0"), ("Lesser ", "2.1", "LGPL-2.1"), ("Lesser ", "3", "LGPL-3.0")):
            wanted[len(rows)] = name
            rows.append((len(rows), f"src/{len(rows)}.c", "int x;\n" + header.format(sign, kind, version) + "int y;\n"))
    for name, text in license_scan.full_texts():
        wanted[len(rows)] = name
        rows.append((len(rows), f"{name}/COPYING", text))
    wanted[len(rows)] = "MIT"
    rows.append((len(rows), "a/b.py", "a heading\nReleased under the MIT License.\nand more words after it"))
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "file_id long, path string, text string"))
    assert {r.file_id: r.license for r in got.collect()} == wanted


def test_similar_licenses_and_identifiers(spark):
    terms = ("Redistribution and use in source and binary forms, with or without\n{0}modification, are permitted provided that the following\n"
             "{0}conditions are met:\n{0}1. Redistributions of source code must retain the above copyright notice.\n"
             "{0}2. Redistributions in binary form must reproduce the above copyright notice.\n")
    third = "{0}3. Neither the name of the copyright holder nor the names of its contributors may be used\n{0}to endorse or promote products.\n"
    cases = [
        ("a/x.c", "// " + terms.format("// ") + "int x;", "BSD-2-Clause"),
        ("a/y.c", "# " + (terms + third).format("# ") + "int y;", "BSD-3-Clause"),
        ("b/x.c", "/* SPDX-License-Identifier: GPL-2.0-only */\nint x;", "GPL-2.0"),
        ("b/y.py", "# SPDX-License-Identifier: LGPL-2.1-or-later\n# Copyright 2020 A. Person\n", "LGPL-2.1"),
        ("b/z.py", "# SPDX-License-Identifier: MIT\n# Copyright 2020 A. Person\n", "MIT"),
        ("b/u.py", "# SPDX-License-Identifier: Unheard-Of-1.0\n", None),
        ("c/LICENSE-MIT", "Released under the MIT License.", "MIT"), ("c/d/z.py", "code", "MIT"),
        ("e/license.py", "Released under the MIT License.", "MIT"), ("e/z.py", "code", None),
    ]
    files = spark.createDataFrame([(i, path, text) for i, (path, text, _) in enumerate(cases)], "file_id long, path string, text string")
    got = {r.path: r.license for r in license_scan.scan_licenses(files).collect()}
    assert got == {path: license for path, _, license in cases}
