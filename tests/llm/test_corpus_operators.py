"""Corpus operators against brute force, exact round trips and held-out labels, on rows built here."""

import os
import random
import re
import struct
import time
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from tunestack.llm import (decontaminate, html_extract, language_spans, license_scan, line_dedup, quality_model, sentencepiece_scan, simhash,
                           token_blocks, topk_search)
from tunestack.llm.common import NO_ID
from tunestack.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key string, row int, found string"
SHARED = "This made-up line is long enough to count and many documents hold it."
WORDS = "river stone under bright evening quiet market seven letters walking green paper before winter music table".split()


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_texts():
    """Invented documents: copies, near copies, shared lines, a long one and odd ones."""
    pick = random.Random(5)
    base = [" ".join(pick.choices(WORDS, k=pick.randint(3, 120))) for _ in range(30)]
    shared = [f"{t}\n  {SHARED if i % 2 else SHARED.upper()} \nend {i}" for i, t in enumerate(base[:9])]
    near = [base[20] + " " + " ".join(pick.choices(WORDS, k=1)) for _ in range(6)]
    odd = [None, "", " ", "\n\n", "日本語のテキスト", "Ünï cödé don't <|endoftext|> 🙂", "\x1c a\x00b", "a" * 3000, "Straße ÇA'T Ÿ1ſ ı İ ƗȾ ẞ. né\u0302 ΑΣ",
           " ".join(pick.choices(WORDS, k=4000))]
    return base + shared + near + base[:4] + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", None, "clash", 1, "clash") for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows + [rows[3], (None, "no id", None, None, None, None, None, None)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def texts_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]


def test_top_k_equals_brute_force(spark):
    pick = np.random.default_rng(1)
    vectors = {i: pick.integers(-3, 4, 6).astype(float) / 256 for i in range(120)}
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    bad = [(200, None), (201, [None, 1.0]), (202, [float("nan")]), (203, [float("inf")]), (None, [1.0]), rows[7]]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    found = topk_search.exact_top_k(topk_search.sparse_rows(table, "vec_id", "embedding"), F.col("id") % 10 == 0, 5, row_block=30, query_block=4)
    got = defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = {i: np.floor(256 * v).astype(int) for i, v in vectors.items()}
    want = {q: [(i, -s) for s, i in sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]] for q in range(0, 120, 10)}
    assert got == want


@pytest.mark.parametrize("n", [0, 1, 127, 128, 129, 4000])
def test_token_blocks_round_trip(n):
    pick = np.random.default_rng(n)
    for ids in (pick.zipf(1.2, n) % 50_000, pick.integers(0, 1 << 32, n), np.full(n, 7)):
        data = token_blocks.encode_ids(ids.astype(np.uint32))
        assert (token_blocks.decode_ids(data) == ids).all()
        assert (token_blocks.decode_ids(data, n // 3, n // 2) == ids[n // 3:n // 2]).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, nothing):
    from tokenizers import Tokenizer

    file = tokenizer("word_bpe_49k.json")
    path, whole, at = new_run_dir(spark, "tokens"), Tokenizer.from_file(file), 0
    token_blocks.write_token_blocks(docs, path, file)
    found = sorted(token_blocks.read_checksums(spark, path).collect(), key=lambda r: r["start"])
    ids = {r["start"]: r["ids"] for r in token_blocks.read_token_blocks(spark, path).collect()}
    order = sorted(texts_of(docs), key=lambda r: NO_ID if r[0] is None else r[0])
    assert [r["doc_id"] for r in found] == [i for i, _ in order]
    for row, (_, text) in zip(found, order):
        want = whole.encode(text, add_special_tokens=False).ids + [1]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (at, len(want), zlib.crc32(struct.pack(f"<{len(want)}I", *want)))
        assert ids[at] == want
        at += len(want)
    path = new_run_dir(spark, "tokens")
    token_blocks.write_token_blocks(nothing, path, file)
    assert token_blocks.read_checksums(spark, path).count() == 0


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_repeated_lines_equal_brute_force(spark, docs, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = line_dedup.drop_repeated_lines(docs).select("doc_id", "text", "n_lines", "n_dropped").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    holders = defaultdict(set)
    for i, text in texts_of(docs):
        for line in text.split("\n"):
            holders[line.strip(" \t\n\r\v\f").lower()].add(NO_ID if i is None else i)
    want = []
    for i, text in texts_of(docs):
        lines = text.split("\n")
        keys = [x.strip(" \t\n\r\v\f").lower() for x in lines]
        kept = [x for x, k in zip(lines, keys) if len(k) < 40 or len(holders[k]) < 5 or max(holders[k]) == i]
        want.append((str(i), "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(want)
    assert sum(r["n_dropped"] for r in found) == 8


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain", "plain"), ("<p>a<p>b", "a\nb"), ("a < b &amp; c", "a < b & c"), ("<!-- open", ""),
    ("<nav>menu</nav><article><h1>T</h1><p><b>One,  two<br>three.<p>Four</article><div class='ad'>buy</div><footer>f</footer>", "T\nOne, two three.\nFour"),
    ("<header>h</header><div id=content><p>Long text, with commas, here.</p></div><div id='comments'><p>me, too, thanks</p></div>",
     "Long text, with commas, here."),
    ("<main><form>f</form><ul><li>a<li>b</ul><script>x='</p>'</script></main><aside>s</aside>", "a\nb"),
])
def test_main_text(html, text):
    assert html_extract.main_text(html) == text


PROSE = "<p>The river rose, slowly at first, and the market closed before noon.</p>"
PROSE_TEXT = "The river rose, slowly at first, and the market closed before noon."


def test_main_text_is_not_a_longer_list_of_links():
    links = "".join(f"<li><a href='/{i}'>Another story, number {i}, from elsewhere</a></li>" for i in range(40))
    paragraphs = "".join(f"<p><a href='/{i}'>Another story, number {i}, from elsewhere</a></p>" for i in range(40))
    for others in (f"<ul>{links}</ul>", paragraphs):
        assert html_extract.main_text(f"<div>{others}</div><div>{PROSE * 3}</div>") == "\n".join([PROSE_TEXT] * 3)
    assert html_extract.main_text(f"<div><a name='top'>{PROSE * 3}</a></div><div>{paragraphs}</div>") == "\n".join([PROSE_TEXT] * 3)


@pytest.mark.parametrize("attributes", [
    'href="/hidden-valley"', 'href="/p?id=7&share=1"', "href=/p?id=7&share=1", 'title="Hidden gems"', "data-id='share'", 'data-class="ad"', 'title="a class=ad b"'])
def test_main_text_keeps_elements_whose_values_look_like_attributes(attributes):
    assert html_extract.main_text(f"<article><p>One <a {attributes}>two</a> three.</p><p {attributes}>Four.</p></article>") == "One two three.\nFour."


@pytest.mark.parametrize("attributes", ["hidden", 'title="x" CLASS="ad"', "id = share", "data-x=1 aria-hidden='true'", "style='color:red; display: none'", "role=search"])
def test_main_text_leaves_out_marked_elements(attributes):
    assert html_extract.main_text(f"<article><p>One.</p><p {attributes}>Four.</p></article>") == "One."


@pytest.mark.parametrize("wrapper", ["<form action='/'>", "<div class='layout with-sidebar'>", "<div id=page class='has-comments'>", "<main><div class='with-sidebar'>",
                                     "<form><div class='menu-open'><div class='has-comments'>"])
@pytest.mark.parametrize("article", ["article", "div"])
def test_main_text_of_wrapped_pages(wrapper, article):
    comments = "<div id=comments><article><p>So true, thanks, all of it.</p></article></div>" * 9
    page = f"{wrapper}<nav>Menu</nav><{article}>{PROSE * 3}</{article}><div class=sidebar><p>Buy this.</p></div>{comments}"
    assert html_extract.main_text(page) == "\n".join([PROSE_TEXT] * 3)


@pytest.mark.parametrize("start, end", [("", ""), ("<div><div>", "</div></div>")])
def test_main_text_keeps_what_is_beside_the_longest_section(start, end):
    links = "<ul><li><a href='/1'>One story</a><li><a href='/2'>Another</a></ul><p><a href='/3'>More stories</a></p>"
    page = f"""<div><h1>High water</h1><p>It began at night.</p>{start}<section>{PROSE * 9}</section>{end}
        <section><h2>After</h2><p>It was dry.</p></section>{links}Loose words. <p>The end.</p></div>"""
    assert html_extract.main_text(page).split("\n") == ["High water", "It began at night.", *[PROSE_TEXT] * 9, "After", "It was dry.", "Loose words.", "The end."]


def test_pages_keep_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x</p>"), (1, "u", "<p>x</p>"), (None, None, None)], "page_id long, url string, html string")
    assert sorted(map(str, html_extract.extract_pages(pages).collect())) == sorted(
        ["Row(page_id=1, url='u', text='x', n_chars=1)"] * 2 + ["Row(page_id=None, url=None, text='', n_chars=0)"])


def test_quality_on_held_out_rows(spark, docs, nothing):
    pick = random.Random(2)
    good = [" ".join(pick.choices(WORDS, k=60)) + "." for _ in range(150)]
    bad = [" ".join(w + "%%%" for w in pick.choices(WORDS, k=60)) for _ in range(150)]  # made to look like junk
    rows = [(i, t, int(i % 2 == 0)) for i, t in enumerate(x for pair in zip(good, bad) for x in pair)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality_model.learn_quality(table.where("doc_id >= 60"))
    scores = {r["doc_id"]: r["score"] for r in quality_model.score_quality(table.where("doc_id < 60"), model).collect()}
    assert all((scores[i] >= 0.3) == bool(label) for i, _, label in rows[:60])
    assert quality_model.score_quality(docs, model).where("score between 0 and 1").count() == docs.count()
    assert quality_model.score_quality(nothing, quality_model.learn_quality(table.where("false"))).count() == 0


def test_pairwise_sums_equal_all_pairs():
    pick = np.random.default_rng(3)
    model = quality_model.QualityModel(0.5, pick.normal(size=9), pick.normal(size=(9, 3)))
    numbers, values = np.array([1, 4, 8, 2]), pick.normal(size=4)
    pairs = sum(model.vectors[a] @ model.vectors[b] * x * y for i, (a, x) in enumerate(zip(numbers, values)) for b, y in list(zip(numbers, values))[:i])
    assert np.isclose(model.margins(numbers, values, np.array([0]))[0], 0.5 + model.weights[numbers] @ values + pairs)


def test_passages_equal_brute_force(spark, docs, nothing):
    all_texts = texts_of(docs)
    long = next(t for i, t in all_texts if len(t.split()) == 4000)
    items = [(1, " ".join(long.split()[100:125])), (2, "River, STONE!"), (3, None), (4, "..."), (5, all_texts[0][1][:200]), (5, "market"), (6, "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[a-z0-9\u0080-\U0010ffff]+", (t or "").lower())
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for i in range(max(0, len(words) - 10) + 1 if words else 0):
            windows[tuple(words[i:i + 10])].add(item)
    want = []
    for i, text in all_texts:
        words, hit, names = split(text), set(), set()
        for size in range(1, 11):
            for a in range(len(words) - size + 1):
                if own := windows.get(tuple(words[a:a + size])):
                    hit.update(range(a, a + size))
                    names |= own
        want.append((str(i), len(words), sorted(hit), sorted(names)))
    found = decontaminate.find_passages(docs, benchmark).drop("row").collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["hit_words"], r["items"]) for r in found) == sorted(want)
    assert decontaminate.find_passages(docs, benchmark.where("false")).where("size(hit_words) > 0").count() == 0
    assert decontaminate.find_passages(nothing, benchmark).count() == 0


def test_near_copies_equal_brute_force(docs, nothing):
    def mark(text):
        words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0d]+", text)] if text.isascii() else text.encode().lower().decode().split(" ")
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if any(words) else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [r for r in simhash.near_duplicates(docs).collect()]
    prints = {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in rows if r["doc_id"] is not None}
    plain = {i: t for i, t in texts_of(docs) if i is not None and t.isascii() and "\x1c" not in t}
    assert all(prints[i] == mark(t) for i, t in plain.items())
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == group
    assert len(rows) == docs.count()
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values())) + 1
    assert simhash.near_duplicates(nothing).count() == 0


def test_index_finds_every_close_pair(spark):
    pick = random.Random(4)
    prints = [pick.getrandbits(64) for _ in range(60)]
    close = [p ^ sum(1 << b for b in pick.sample(range(64), 3)) for p in prints]
    rows = spark.createDataFrame([(struct.unpack("<q", struct.pack("<Q", p))[0],) for p in prints + close], "print long")
    links = {frozenset((r["a"] % (1 << 64), r["b"] % (1 << 64))) for r in simhash.link_fingerprints(rows).collect()}
    assert links == {frozenset(pair) for pair in zip(prints, close)}


def test_languages_and_spans(spark, docs, nothing):
    english, german = "the quick brown fox jumps over the lazy dog and then runs away", "der schnelle braune fuchs springt über den faulen hund und läuft weg"
    russian = "быстрая лиса прыгает через ленивую собаку"
    known = spark.createDataFrame([(1, english, "en"), (2, german, "de"), (3, russian, "ru"), (4, None, "en"), (5, english, None)], "doc_id long, text string, lang string")
    model = language_spans.learn_languages(known)
    mixed = f"{english}. {german}! {russian} 123"
    asked = spark.createDataFrame([(1, mixed), (2, "42 ..."), (3, None), (4, "лиса")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language_spans.label_languages(asked, model).collect()}
    assert [mixed[s["start"]:s["stop"]] for s in found[1]["spans"]] == [english, german, russian]
    assert [found[i]["lang_pred"] for i in (2, 3, 4)] == ["und", "und", "ru"] and found[2]["score"] == 0
    assert language_spans.label_languages(docs, model).count() == docs.count()
    assert language_spans.label_languages(docs, language_spans.learn_languages(nothing)).where("lang_pred != 'und'").count() == 0


def test_viterbi_equals_brute_force():
    from itertools import product

    pick = np.random.default_rng(6)
    sizes = np.array([3, 0, 5, 1])
    scores = pick.normal(size=(9, 3)).astype(np.float32)
    labels, at = language_spans.viterbi(scores, sizes, 0.7), 0
    for n in sizes:
        own = scores[at:at + n]
        worth = lambda path: sum(own[i, x] for i, x in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))
        assert tuple(labels[at:at + n]) == max(product(range(3), repeat=int(n)), key=worth)
        at += n


@pytest.mark.parametrize("languages", [1, 3, 40])
def test_long_texts_are_labelled_as_short_ones_are(monkeypatch, languages):
    pick = np.random.default_rng(languages)
    sizes = pick.integers(0, 60, 50)
    sizes[[3, 7]] = 9000, 5000
    scores, found = pick.normal(size=(sizes.sum(), languages)).astype(np.float32), []
    for few in (1, language_spans.FEW, 1 << 30):  # all in arrays, the long ones in plain numbers, all in plain numbers
        monkeypatch.setattr(language_spans, "FEW", few)
        found.append(language_spans.viterbi(scores, sizes, 1.5).tolist())
    assert found[0] == found[1] == found[2] and len(set(found[0])) == languages


def test_ten_million_characters(spark):
    known = spark.createDataFrame([(1, "the quick brown fox", "en"), (2, "der schnelle braune fuchs", "de")], "doc_id long, text string, lang string")
    model, text = language_spans.learn_languages(known), "the quick brown fox der schnelle braune fuchs " * 217_400
    start = time.process_time()
    found = language_spans.label_texts(pd.Series([text]), model)
    assert time.process_time() - start < 20 and found["spans"][0][-1]["stop"] == len(text) - 1


def test_pieces_equal_the_library_and_decode(docs, nothing):
    from sentencepiece import SentencePieceProcessor

    file = tokenizer("piece_bpe_32k.model")
    library, texts = SentencePieceProcessor(model_file=file), defaultdict(list)
    for i, text in texts_of(docs):
        texts[i].append(library.encode(text))
    for size in (64, 1 << 15):  # most documents cut into chunks, and hardly any
        found = sentencepiece_scan.encode_pieces(docs, file, chunk_chars=size).collect()
        assert len(found) == docs.count() and all(r["exact"] for r in found)
        assert all(r["piece_ids"] in texts[r["doc_id"]] for r in found)
    assert sentencepiece_scan.encode_pieces(nothing, file).count() == 0


def test_rare_words_do_not_drive_out_frequent_ones(monkeypatch):
    pieces, searched = sentencepiece_scan.Pieces(tokenizer("piece_bpe_32k.model"), most=20), []
    search = pieces.only_path
    monkeypatch.setattr(pieces, "only_path", lambda text: searched.append(text) or search(text))
    text = " ".join(f"river {'abcdefghij'[i // 10]}{'klmnopqrst'[i % 10]}" for i in range(100))  # each second word comes once
    assert pieces.encode(text).tolist() == pieces.model.encode(text)
    assert len(searched) == 101 and len(pieces.units) + len(pieces.units.older) <= 20


def test_words_whose_longest_pieces_do_not_fit_equal_the_library():
    pieces, pick = sentencepiece_scan.Pieces(tokenizer("piece_bpe_32k.model")), np.random.default_rng(5)
    for size in pick.integers(1, 40, 3000):
        text = "".join(pick.choice(list("aeinorstuéüß字☃"), size))
        assert pieces.encode(text).tolist() == pieces.model.encode(text)


def test_more_than_256_languages_keep_their_names():
    pick = np.random.default_rng(3)
    scores = pick.normal(0, 1, (40, 300)).astype(np.float32)
    scores[:20, 299] += 50
    scores[20:, 43] += 50
    assert language_spans.viterbi(scores, np.array([25, 15]), 12.0).tolist() == [299] * 20 + [43] * 20


def test_licenses(spark, docs):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\n"
           "in the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
           "copies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n\n")
    notice = "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software."
    rows = [(1, mit + notice), (2, "text.\nReleased under the MIT License."), (3, "Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0."),
            (4, "We talked about the MIT license."), (5, None), (6, "This work is licensed under the GNU General Public License, version 3.\n" * 2)]
    found = {r["doc_id"]: r["licenses"] for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: ["MIT"], 3: ["Apache-2.0", "CC-BY-NC-4.0"], 4: [], 5: [], 6: ["GPL-3.0-only"]}
    assert license_scan.scan_licenses(docs).count() == docs.count()


def licenses_of(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["licenses"] for r in sorted(license_scan.scan_licenses(rows).collect(), key=lambda r: r["doc_id"])]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD_3 = BSD_2 + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GPL = """This program is free software%s you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation%s

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
BSD_4 = BSD_3.replace("3. Neither", """3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement: This product includes software
   developed by the copyright holder.

4. Neither""")
HEADERS = {
    MIT: "MIT", BSD_2: "BSD-2-Clause", BSD_3: "BSD-3-Clause", BSD_4: "BSD-4-Clause", APACHE: "Apache-2.0",
    GPL % (":", ", either version 3 of the License, or\n(at your option) any later version."): "GPL-3.0-or-later",
    GPL % (";", "; either version 2 of the License, or\n(at your option) any later version."): "GPL-2.0-or-later",
    GPL % (":", ", version 3."): "GPL-3.0-only", GPL % (";", "; version 2."): "GPL-2.0-only",
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\n"
    "file, You can obtain one at https://mozilla.org/MPL/2.0/.": "MPL-2.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
    "All rights reserved.": "all-rights-reserved",
    **{(GPL % (mark, f"{mark} either version {version} of the License, or\n(at your option) any later version.")).replace("GNU General", f"GNU {kind} General")
       .replace("This program is free", f"This {what} is free"): name
       for mark, version, kind, what, name in ((":", "3", "Affero", "program", "AGPL-3.0-or-later"), (":", "3", "Lesser", "library", "LGPL-3.0-or-later"),
                                               (";", "2.1", "Lesser", "library", "LGPL-2.1-or-later"))},
    **{f"Licensed under the {title}.": name for title, name in (
        ("GNU Affero General Public License v3", "AGPL-3.0-only"), ("GNU Lesser General Public License, version 3", "LGPL-3.0-only"),
        ("LGPL 2.1", "LGPL-2.1-only"), ("GNU LGPL version 2 or later", "LGPL-2.0-or-later"), ("LGPL v2.0", "LGPL-2.0-only"),
        ("Eclipse Public License 2.0", "EPL-2.0"), ("Eclipse Public License, Version 1.0", "EPL-1.0"), ("ISC license", "ISC"), ("zlib license", "Zlib"),
        ("Unlicense", "Unlicense"), ("CC0 1.0", "CC0-1.0"))},
}


def test_every_license_is_found_by_header_and_tag(spark):
    names = list(HEADERS.values())
    assert set(names) == {name for _, name in license_scan.RULES}
    assert licenses_of(spark, HEADERS) == [[name] for name in names]
    tags = [name for name in names if name != "all-rights-reserved"]
    assert licenses_of(spark, [f"// SPDX-License-Identifier: {name}\nint x;" for name in tags]) == [[name] for name in tags]
    assert licenses_of(spark, ["/* SPDX-License-Identifier: GPL-2.0+ OR MIT */", "SPDX-License-Identifier: (Artistic-2.0 OR Apache-2.0)", "SPDX-License-Identifier: MIT-0",
                               "SPDX-License-Identifier: (Zlib OR Apache-2.0)"]) == [
        ["MIT", "GPL-2.0-or-later"], ["Apache-2.0"], [], ["Apache-2.0", "Zlib"]]


@pytest.mark.parametrize("mark", ["", " * ", "# ", "// "])
def test_licenses_in_comments_behind_a_copyright_line(spark, mark):
    notice = "Copyright (c) 2015 Jane Roe\n"  # a made-up holder
    texts = [notice + MIT, notice + "\n" + BSD_2, notice + BSD_3, "Released under the MIT License\n\n" + BSD_2]
    rows = spark.createDataFrame([(i, "\n".join(mark + line for line in t.split("\n"))) for i, t in enumerate(texts)], "doc_id long, text string")
    found = sorted(license_scan.scan_licenses(rows).collect(), key=lambda r: r["doc_id"])
    assert [r["licenses"] for r in found] == [["MIT"], ["BSD-2-Clause"], ["BSD-3-Clause"], ["MIT", "BSD-2-Clause"]]
    assert found[3]["sentence_ids"] == ["MitName", "BsdGrant", "BsdSource", "BsdBinary"]
    mixed = mark + (BSD_2 + "\nAll rights reserved.\n" + MIT).replace("\n", "\n" + mark)
    ids = license_scan.scan_licenses(spark.createDataFrame([(1, mixed)], "doc_id long, text string")).first()["sentence_ids"]
    assert ids == ["BsdGrant", "BsdSource", "BsdBinary", "AllRights", "MitGrant", "MitNotice"]


def test_bsd_licenses_that_name_their_holder(spark):
    names = ["Example Foundation", "University of\n   Exampleton, Inc.", "<organization>"]  # made-up holders
    texts = [BSD_3.replace("copyright holder", name) for name in names]
    author = BSD_2 + "\n3. The name of the author may not be used to endorse or promote products\n   derived from this software without specific prior written permission."
    assert licenses_of(spark, [*texts, author, "\n\n".join(texts), BSD_3 + "\n\n" + BSD_2]) == [["BSD-3-Clause"]] * 5 + [["BSD-3-Clause", "BSD-2-Clause"]]


def test_pipeline_stages_keep_columns(spark, docs, nothing, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([(1, " ".join(WORDS))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for number, rows in enumerate((docs, nothing)):
        for step, (_, stage) in enumerate(corpus_pipeline.STAGES):
            before, columns, path = rows.count(), rows.columns, str(tmp_path / f"{number}-{step}")
            stage(spark, rows, str(tmp_path)).write.parquet(path)
            rows = spark.read.parquet(path)
            assert rows.count() <= before and (rows.columns == columns or step == len(corpus_pipeline.STAGES) - 1)
        assert (rows.count() > 0) == (number == 0)


def test_documents_stay_when_no_language_is_known(spark, docs):
    import corpus_pipeline

    kept = corpus_pipeline.known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert kept.columns == docs.columns
    assert sorted(texts_of(kept), key=str) == sorted(((i, t) for i, t in texts_of(docs) if any(c.isalpha() for c in t)), key=str)
