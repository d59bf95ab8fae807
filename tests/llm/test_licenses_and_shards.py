"""Licence texts and notices, and shards that keep copies together."""

from __future__ import annotations

import random

import pytest

from batchworks.llm.licenses import license_notices, license_templates
from batchworks.llm.sharding import kd_shards
from batchworks.llm.suffix_dedup import remove_repeats

NOTICES = {
    # Made-up sentences around licence names.
    "Licensed under the BSD License.": ["BSD"],
    "It is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
    "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
    "This work is licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
    "Text. Licensed under CC BY-ND 4.0. More text.": ["CC-BY-ND-4.0"],
    "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
    "licensed  under the apache licence, version 2.0": ["Apache-2.0"],
    "Licensed under the Apache License, Version 1.1.": [],
    "Licensed under the WIT License.": [],
    "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.": ["LGPL-3.0"],
    "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.": ["GPL-3.0"],
    "Released under the MIT License. And licensed under CC BY-SA 4.0.": ["MIT", "CC-BY-SA-4.0"],
}


def _documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_short_notices_name_their_licence_exactly(spark):
    found = license_notices(_documents(spark, list(NOTICES))).orderBy("doc_id", "start_byte").collect()
    assert {t: [r["license"] for r in found if r["doc_id"] == i] for i, t in enumerate(NOTICES)} == NOTICES


def test_whole_texts_are_one_find(spark):
    whole = [t for t in license_templates() if len(t.wording) > 700]
    changed = [t.wording.replace("copyright holder", "Example Project").replace(". ", ".\n # ") for t in whole]
    found = license_notices(_documents(spark, [f"Copyright 2020 Ann\n{t}\nint main() {{}}" for t in changed])).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(i, t.license) for i, t in enumerate(whole)]
    assert all(r["coverage"] > 0.9 for r in found)


def test_copies_share_a_shard(spark):
    pick = random.Random(3)
    texts = ["".join(pick.choice("abc ") for _ in range(pick.randrange(5, 60))) for _ in range(400)]
    texts += [texts[i % 90] for i in range(200)] + ["hot " * 8] * 300 + [None, ""]
    rows = [(i, t, pick.choice(["en", "de", None]), pick.choice(["web", "books", None])) for i, t in enumerate(texts)]
    got = kd_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 5).collect()
    total = sum(r["size"] for r in got)
    shards: dict[str, set] = {}
    for r in got:
        shards.setdefault(texts[r["doc_id"]] or "", set()).add(r["shard"])
    assert all(len(own) == 1 for text, own in shards.items() if not text.startswith("hot"))
    sizes = [sum(r["size"] for r in got if r["shard"] == s) for s in range(5)]
    assert max(sizes) < 1.1 * total / 5 and min(sizes) > 0.9 * total / 5
    assert kd_shards(spark.createDataFrame([], "doc_id long, text string, lang string, source string"), 5).count() == 0


@pytest.mark.parametrize("doc_id", [None, 7])
def test_repeats_in_a_document_without_an_id(spark, doc_id):
    text = "".join(map(str, range(400)))
    rows = spark.createDataFrame([(doc_id, text + "-" + text), (1, "short")], "doc_id long, text string")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"]) for r in remove_repeats(rows, 400).collect()}
    assert got == {doc_id: (2 * len(text) + 1, 2 * len(text)), 1: (5, 0)}
