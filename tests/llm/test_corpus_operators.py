"""Corpus operators against brute force, exact round trips and small built rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from lodgelens.llm import (
    bpe, chat, exact_dedup, language, licenses, mixing, ngram_join, queries, token_counts, url_filters, vectors,
)
from lodgelens.llm.components import components
from lodgelens.session import work_dir

WORDS = "river stone under bright market seven candle window summer paper travel garden silver morning".split()


def sentence(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{j}" for i, j in zip(rng.integers(0, len(WORDS), n), rng.integers(0, 50, n)))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, blanks, ties, a long text and columns with clashing names."""
    base, long = sentence(1, 120), sentence(2, 9000)
    words = base.split()
    texts = [base, base.upper(), "  " + base.replace(" ", "\n"), None, "", " \t\n", "one two", "ONE  two", long,
             long + " end", " ".join(words[:60] + ["changed"] + words[61:]), " ".join(words[:-2]),
             " ".join(w if i % 9 else "x" for i, w in enumerate(words)), sentence(3, 80), "123 456", "é\x0bè", "éè"]
    texts += [" ".join(w if i != k % 118 else f"edit{k}" for i, w in enumerate(words)) for k in range(40)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, 7, "clash", 1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:2], "doc_id long, text string, lang string, source string, "
                                 "n int, name string, component double").cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def shingle_components(rows):
    """Brute force over all pairs."""
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return {(i, len(s), label[i]) for i, s in sets.items()}


def test_ngram_join_equals_brute_force(docs, nothing):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").distinct().collect()]
    got = {tuple(r) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == shingle_components(rows)
    assert len({c for _, _, c in got}) < len(rows)
    assert ngram_join.near_duplicates(nothing).count() == 0


def test_exact_groups_equal_brute_force(docs, nothing):
    groups = defaultdict(set)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", "", r.text or "")].add((-len(r.text or ""), r.doc_id))
    expected = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
                for k, g in groups.items() for _, i in g}
    for size in (5, 4096):
        assert {tuple(r) for r in exact_dedup.exact_groups(docs, size).collect()} == expected
    assert exact_dedup.exact_groups(nothing).count() == 0


def test_encoding_equals_the_tokenizers_library(docs, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, codec = tokenizers.Tokenizer.from_file(path), bpe.BytePairCodec(bpe.read_spec(path))
    odd = ["", "a" * 5000, "don't  stop\n\n now", "x<|endoftext|>y", "½ ² Ⅷ \x1c", "数据🙂 é", "   ", "<|endoftext|>"]
    for text in odd + [r.text or "" for r in docs.collect()]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False) == text
    got = bpe.encode(docs, bpe.read_spec(path)).collect()
    assert len(got) == docs.count()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in got:
        assert r.ids == codec.encode(texts[r.doc_id]) and r.n_tokens == len(r.ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, r.ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert bpe.encode(nothing, bpe.read_spec(path)).count() == 0


def test_language_of_held_out_documents(spark, tables_dir):
    table = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit_sample(table.where(~held_out), sample_docs=400)
    found = language.identify(table.where(held_out), model).join(table.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in found if r.lang]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_code_switched_and_odd_texts(docs, nothing):
    model = language.fit(["the house is on the hill and the dog sleeps"] * 20 + ["das haus ist auf dem berg und der hund"] * 20,
                         ["en"] * 20 + ["de"] * 20)
    langs, scores = language.judge(model, ["the dog is on the hill das haus", None, "12 ½", "", "der hund und das haus"])
    assert langs == ["en", "und", "und", "und", "de"] and scores[1] == 0 and 0.5 < scores[0] < 1
    assert language.identify(docs, model).count() == docs.count()
    untaught = language.fit_sample(nothing)
    assert {r.lang_pred for r in language.identify(docs, untaught).collect()} == {"und"}


def test_mixing_meets_its_targets(spark, nothing):
    rows = [(i, "word " * 120, ("a", "b", "c")[i % 7 % 3], ("x", "y")[i % 5 % 2]) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    share = spark.createDataFrame([("x", 0.5), ("y", 0.5)], "lang string, share double")
    got = mixing.sampling_rates(table, keep_share=0.5, exponents=(0.5, 1.0, 1.0), targets={"lang": share})
    by = {r.lang: r.t for r in got.groupBy("lang").agg(F.sum(F.col("tokens") * F.col("probability")).alias("t")).collect()}
    assert by["x"] == pytest.approx(by["y"], rel=0.01)
    assert sum(by.values()) == pytest.approx(0.5 * 3000 * 120, rel=0.01)
    assert got.where("sampled").count() == pytest.approx(1500, rel=0.1)
    assert mixing.sampling_rates(nothing).count() == 0


def test_mixing_keeps_every_row(docs):
    got = mixing.sampling_rates(docs)
    assert got.count() == docs.count()
    assert got.where("probability IS NULL OR probability < 0 OR probability > 1 OR source IS NULL").isEmpty()


def test_url_rules_and_trust(spark):
    rules = [url_filters.Rule("allow", "good.org/"), url_filters.Rule("block", "good.org/x/"), url_filters.Rule("block", "bad.com/")]
    urls = ["http://GOOD.org/a?b", "https://sub.good.org/x/y#z", "http://notgood.org/", "http://bad.com/1", "http://friend.net/",
            "http://shady.net/", None, "no scheme", "http://good.org", "http://far.net/a://b"]
    html = {4: '<a href="http://bad.com.evil/">', 0: '<a href="http://friend.net/q">', 5: "<a href='http://bad.com/1'>"}
    pages = spark.createDataFrame([(i, u, html.get(i), 1) for i, u in enumerate(urls)], "page_id long, url string, html string, host int")
    got = {r.page_id: r for r in url_filters.judge_pages(pages, rules).collect()}
    assert [got[i].rule for i in range(10)] == ["good.org/", "good.org/x/", None, "bad.com/"] + [None] * 6
    assert [got[i].verdict for i in (0, 1, 3, 4, 5, 6)] == ["allow", "block", "block", "allow", "block", "allow"]
    assert (got[0].host, got[0].path, got[7].host, got[9].path) == ("good.org", "/a", "", "/a://b")
    assert url_filters.judge_pages(pages.where("page_id < 0"), rules).count() == 0


def test_licence_notices_are_confirmed_by_wording(spark):
    texts = ["Intro.\nReleased under the MIT License.\nMore.", "licensed under the Apache License, version 2.0. And so on.",
             "Licensed under the Apache License, Version 1.1.", "The captain lost his fishing license in spring.", None, "",
             "This work is licensed under the GNU General Public License, version 3."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.licence) for r in licenses.find_notices(table).collect()}
    assert got == {(0, "MIT"), (1, "Apache-2.0"), (6, "GPL-3.0")}
    assert licenses.differences("the new MIT licence", "the MIT licence text") == ["+new", "-text"]


MIT = """Copyright (c) 2020 A. Nobody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
APACHE = """Copyright 2020 A. Nobody

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
BSD = """Copyright (c) 2020, A. Nobody

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


def test_licence_headers_are_found_across_line_breaks(spark):
    headers = {"MIT": MIT, "Apache-2.0": APACHE, "BSD-3-Clause": BSD, "GPL-3.0": GPL}
    forms = [lambda t: t, lambda t: " ".join(t.split()), lambda t: "\n".join(f" * {line}" for line in t.split("\n"))]
    rows = [(i, f"Some tool\n{form(text)}\nimport os", name) for i, (form, (name, text)) in
            enumerate((f, h) for f in forms for h in headers.items())]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string, name string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(i, name) for i, _, name in rows]
    assert all(r.saving > 0.5 for r in found)


def test_savings_rank_the_templates_of_a_notice(spark):
    """Made-up licences: the notice is within the allowed differences of both, and only the saving tells them apart."""
    common = "anyone may copy this orchard map and give copies to friends provided that this notice stays with every copy and the "
    templates = {"Pear": [common + "gardener is named on the cover"], "Apple": [common + "publisher gets a letter each spring"]}
    notice = common.replace("friends", "neighbours") + "publisher gets a letter each winter"
    wording = licenses.Wording(templates, tolerance=0.5)
    texts = [item[1] for item in wording.items]
    assert all(wording.confirm(n, notice.split()) for n in range(2))

    def size(text, known=""):
        rules = zstandard.ZstdCompressionDict(known.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) if known else None
        return len(zstandard.ZstdCompressor(level=3, dict_data=rules).compress(text.encode()))

    savings = licenses.Savings(texts)
    assert [wording.items[n][0] for n in savings.ranking(notice)] == ["Apple", "Pear"]
    assert size(notice, texts[0]) < size(notice, texts[1])
    assert [n[2] for n in licenses.notices(f"Map. {notice}.", wording, savings)] == ["Apple"]
    assert savings.ranking("") == []


def test_related_licences_get_their_own_names(spark):
    notices = {
        "Licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        BSD.partition("3. Neither")[0]: ["BSD-2-Clause"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": ["MPL-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
        "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": ["ISC"],
        "The author has waived all copyright and related or neighboring rights to this work.": ["CC0-1.0"],
        "// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT\nint x;": ["GPL-2.0", "MIT"],
        "# SPDX-License-Identifier: EUPL-1.1": ["EUPL-1.1"],
        "Licensed under the Apache License, Version 7.1.": [],
    }
    table = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = defaultdict(list)
    for r in licenses.find_notices(table).collect():
        found[r.doc_id].append(r.licence)
    assert [sorted(found[i]) for i in range(len(notices))] == list(notices.values())


def test_every_participant_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 3, "ann", "Bye"),
             (1, 3, "ann", "Bye"), (2, None, None, None), (3, 0, "system", "alone")]
    got = {(r.conv_id, r.speaker): r for r in chat.perspectives(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (2, "unknown")}
    ann = got[1, "ann"]
    assert [ann.rendered[m.start:m.end] for m in ann.masks] == ["Hi < |im_end|><|im_end|>\n", "Bye<|im_end|>\n"]
    assert "<|im_start|>user name=bob\nHello<|im_end|>\n" in ann.rendered
    assert [got[1, "bob"].rendered[m.start:m.end] for m in got[1, "bob"].masks] == ["Hello<|im_end|>\n"]


def test_parts_of_a_long_dialogue_keep_its_scene(spark):
    turns = [(1, 0, "system", "Be kind."), *((1, i, "ann" if i % 2 else "bob", f"t{i}") for i in range(1, 12)),
             (1, 5, "system", "It rains."), (2, 0, "system", "Short."), (2, 3, "ann", "only")]
    got = {(r.conv_id, r.part, r.speaker): r for r in chat.perspectives(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 4, 2).collect()}
    assert set(got) == {(1, p, s) for p in range(3) for s in ("ann", "bob")} | {(2, 0, "ann")}
    said = lambda r: re.findall(r"\n(.*?)<\|im_end\|>", r.rendered)
    assert said(got[1, 1, "ann"]) == ["Be kind.", "t2", "t3", "t4", "t5", "It rains.", "t6", "t7"]
    assert said(got[1, 2, "ann"]) == ["Be kind.", "It rains.", "t6", "t7", "t8", "t9", "t10", "t11"]
    masked = [got[1, p, "ann"].rendered[m.start:m.end] for p in range(3) for m in got[1, p, "ann"].masks]
    assert masked == [f"t{i}<|im_end|>\n" for i in range(1, 12, 2)]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal((12, 16))
    points = np.concatenate([c + 0.08 * rng.standard_normal((n, 16)) for c, n in zip(centre, [700, *range(1, 12)])])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(points)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0, None]), (9005, []), (9006, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vectors.near_vectors(table).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(points))])
    assert (found <= links).all() and found.sum() >= 0.98 * links.sum()
    assert len(got) == len(points) + 6 and all(got[i].kept and not got[i].n_links for i in range(9001, 9007))
    assert {got[i].component_id for i in range(700)} == {0}


def test_equal_vectors_count_each_other(spark):
    rows = [(i, [3.0, 4.0, 0.0]) for i in range(10, 40)] + [(5, [3.0, 4.0, 0.1]), (1, [0.0, 0.0, 1.0])]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert {(got[i].n_links, got[i].component_id) for i in range(10, 40)} == {(30, 5)}
    assert (got[5].n_links, got[5].kept, got[1].n_links, got[1].kept) == (30, True, 0, True)


def test_token_totals_count_each_batch_once(spark):
    totals = token_counts.TokenTotals(spark, work_dir(spark, "totals-test"))
    make = lambda rows: spark.createDataFrame(rows, "source string, lang string, tokenizer string, change string, tokens long, old_tokens long")
    assert totals.read().count() == 0
    first = make([("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None), (None, "en", "v1", "insert", 3, None)])
    assert totals.commit("day 1", first) and not totals.commit("day 1", first)
    assert totals.commit("day 2", make([("a", "en", "v1", "delete", 5, None), ("a", "en", "v1", "revise", 12, 10)]))
    assert {tuple(r) for r in totals.read().collect()} == {("a", "en", "v1", 1, 12), (None, "en", "v1", 1, 3)}
    with pytest.raises(Exception, match="unknown change"):
        token_counts.signed(make([("a", "en", "v1", "rename", 1, None)])).collect()


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    assert Counter(r.component for r in components(links).collect()) == {1: 60}
    assert components(links.where("a < 0")).count() == 0


def test_zero_targets_leave_documents_out(spark):
    docs = spark.createDataFrame([(i, "some words of text", f"s{i % 3}", "en") for i in range(60)], "doc_id long, text string, source string, lang string")
    share = spark.createDataFrame([("s0", 0.0), ("s1", 1.0)], "source string, share double")
    none = spark.createDataFrame([("en", 0.0)], "lang string, share double")
    rates = {r.source: r.probability for r in mixing.sampling_rates(docs, 0.2, targets={"source": share}).collect()}
    assert rates["s0"] == rates["s2"] == 0 and rates["s1"] == pytest.approx(0.6)
    assert mixing.sampling_rates(docs, 0.2, targets={"lang": none}).where("probability > 0").isEmpty()


def test_repeated_rows_count_once_in_token_totals(spark, tmp_path):
    """The texts are made up for the test."""
    rows = [(1, "five words are in here", "en", "a", 22)] * 3 + [(2, "two words", "en", "a", 9)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(2, 1), (2, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    total, = queries.token_totals(spark, str(tmp_path)).collect()
    assert (total.documents, total.tokens) == (1, 5)


def test_distrust_reaches_hosts_twenty_links_away(spark):
    """Made-up hosts in a chain that leads to a blocked one."""
    pages = [(i, f"http://h{i}.net/", None) for i in range(21)] + [(21, "http://bad.com/", None)]
    links = [(f"http://h{i}.net/", f"http://h{i + 1}.net/" if i < 20 else "http://bad.com/") for i in range(21)]
    found = url_filters.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                    [url_filters.Rule("block", "com/")], spark.createDataFrame(links, "from_url string, to_url string"))
    assert found.where("verdict = 'allow'").isEmpty()


def test_trust_equals_page_rank(spark):
    """Scores on a small made-up graph against plain iteration."""
    edges = [("a", "b", 0.5), ("a", "c", 0.5), ("b", "c", 1.0), ("c", "a", 0.9), ("c", "d", 0.1)]
    seeds = {"a": 1.0, "b": 0.0, "c": 0.0, "d": 0.0}
    scores = dict(seeds)
    for _ in range(200):
        scores = {h: 0.15 * seeds[h] + 0.85 * sum(scores[x] * share for x, y, share in edges if y == h) for h in seeds}
    found = url_filters.spread(spark.createDataFrame(edges, "a string, b string, share double"),
                               spark.createDataFrame([*seeds.items()], "host string, seed double"), tolerance=1e-6)
    assert {r.host: r.score for r in found.collect()} == pytest.approx(scores, abs=1e-5)


def test_language_of_text_without_spaces(spark):
    """Made-up text: one run of letters that starts in one language and goes on in another."""
    model = language.fit(["der und die das nicht ist ein auch " * 60, "the and that with have this from they " * 60], ["de", "en"])
    mixed = "derunddie" + "theandthatwithhavethisfromthey" * 20
    assert language.judge(model, [mixed])[0] == ["en"]
