"""License notices: whole, edited and absent ones."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from texts import SCHEMA, prose

from emberlens.llm.licenses import RUN, TEMPLATES, align, license_notices, plain_words, winnow
from emberlens.llm.words import runs


def test_notices_are_found_with_their_places(spark):
    rng = random.Random(0)
    long = TEMPLATES["MIT"][1]
    edited = long.replace("without restriction", "WITHOUT any restriction").replace("modify, ", "")
    texts = [f"é {prose(rng, 30)}\n{TEMPLATES['MIT'][0]}", f"{prose(rng, 5000)} {edited} {prose(rng, 9)}", long[:200], None, "",
             "This work is good.", f"{TEMPLATES['GPL-3.0'][0]}\n{TEMPLATES['Apache-2.0'][0]} {TEMPLATES['GPL-3.0'][0]}"]
    got = license_notices(spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    found = [(r.doc_id, r.license, texts[r.doc_id][r.start:r.end]) for r in sorted(got, key=lambda r: (r.doc_id, r.start))]
    assert found == [(0, "MIT", "Released under the MIT License"), (1, "MIT", edited[:-1]),
                     (6, "GPL-3.0", TEMPLATES["GPL-3.0"][0][:-1]), (6, "Apache-2.0", TEMPLATES["Apache-2.0"][0][:-1]),
                     (6, "GPL-3.0", TEMPLATES["GPL-3.0"][0][:-1])]
    assert all(0.8 <= r.coverage <= 1 for r in got)


def notices(spark, texts: list[str]) -> list[list[tuple[str, str]]]:
    """License and text of the notices in each text, in order."""
    rows = license_notices(spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    return [[(r.license, texts[i][r.start:r.end]) for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i]
            for i in range(len(texts))]


def test_neighbouring_notices_are_all_found(spark):
    mit = "Released under the MIT License"
    files = [f"{mit}.\n" * 3, "".join(f"{name}.py: {mit}\n" for name in ("a", "b", "c", "d")),
             "".join(f"{mit}. {'x ' * gap}" for gap in range(14)), f"Distributed under the MIT License.\n{mit}."]
    found = notices(spark, files)
    assert found == [[("MIT", mit)] * 3, [("MIT", mit)] * 4, [("MIT", mit)] * 14, [("MIT", mit[9:]), ("MIT", mit)]]


def test_short_notices_may_differ_in_any_word_but_the_name(spark):
    gpl = "This work is licensed under the GNU General Public License, version 3"
    texts = ["Distributed under the MIT License.", "Released under the MIT Licence.", "Released under the terms of the MIT License.",
             "Released under the Foo License.", "Released under the Bar License.", gpl.replace("General", "Generic"),
             gpl.replace("work", "tool").replace("licensed", "offered"), gpl.replace("version 3", "version 9")]
    assert notices(spark, texts) == [[("MIT", "under the MIT License")], [("MIT", "Released under the MIT")],
                                     [("MIT", texts[2][:-1])], [], [], [], [("GPL-3.0", texts[6])], []]


def test_restrictive_and_further_licenses_are_told_apart(spark):
    wanted = {"Licensed under CC BY-NC 4.0.": "CC-BY-NC", "All rights reserved.": "All-Rights-Reserved", "Licensed under CC BY 4.0.": "CC-BY",
              "Licensed under the GNU Lesser General Public License v3.": "LGPL-3.0", "Released under the ISC License.": "ISC",
              "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
              "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
              "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA"}
    assert notices(spark, [f"w1 w2.\n{text}" for text in wanted]) == [[(name, text[:-1])] for text, name in wanted.items()]


def test_whole_license_texts_are_covered_to_their_end(spark):
    whole = {name: TEMPLATES[name][-1].strip() for name in ("MIT", "ISC", "BSD", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0")}
    texts = [f"w1 w2\n{text[:len(text) // 2]} w3 w4 {text[len(text) // 2:]}\nw5" for text in whole.values()]
    for name, text, found in zip(whole, texts, notices(spark, texts)):
        assert [len(t) > 0.98 * len(text) - 12 for n, t in found if n == name] == [True], name
        assert {n for n, _ in found} <= {name, "All-Rights-Reserved"}, name


def test_a_long_text_is_found_by_few_shared_fingerprints(spark):
    # A made-up license whose copy differs in just those words that break all fingerprints but ten.
    words = [f"term{i}" for i in range(600)]
    prints = winnow(runs(plain_words(pa.array([" ".join(words)])).hashes(), RUN)).tolist()
    copy, broken = list(words), -1
    for at in prints[9:-1]:
        if at > broken:
            broken = min(at + RUN - 1, prints[-1] - 1)
            copy[broken] = "other"
    assert copy.count("other") <= 0.2 * len(words)
    docs = spark.createDataFrame([(1, f"w1 {' '.join(copy)} w2", "en", "s", 0), (2, " ".join(words[-90:]), "en", "s", 0)], SCHEMA)
    found = license_notices(docs, templates={"Own": (" ".join(words),)}).collect()
    assert [(r.doc_id, r.coverage) for r in found] == [(1, 1 - copy.count("other") / len(words))]


def test_alignment_equals_a_full_table():
    rng = np.random.default_rng(1)
    for _ in range(50):
        template = rng.integers(0, 9, 20).astype(np.uint64)
        words = np.concatenate([np.delete(template, rng.integers(0, 20, 3)), rng.integers(0, 9, 2).astype(np.uint64)])
        table = np.zeros((21, len(words) + 1), int)
        for i in range(20):
            for j in range(len(words)):
                table[i + 1, j + 1] = max(table[i, j] + (template[i] == words[j]), table[i, j + 1], table[i + 1, j])
        assert align(template, words, 0, band=25)[0] == table[-1, -1]


def test_empty_table(spark):
    assert license_notices(spark.createDataFrame([], SCHEMA)).count() == 0
