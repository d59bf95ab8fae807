"""Each operator against a brute-force version, a round trip or held-out
texts, over small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from batchworks.llm import bpe, language, pii, queries, toxicity
from batchworks.llm.decontaminate import benchmark_matches
from batchworks.llm.licenses import license_notices
from batchworks.llm.sharding import kd_shards
from batchworks.llm.simhash import fingerprint, near_duplicate_groups, plan_probes
from batchworks.llm.suffix_dedup import COVER, PERIOD, remove_repeats
from batchworks.llm.top_k import quantized, top_k_neighbours

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, bits string"


def documents(spark, texts):
    """Rows of made-up texts, with extra columns whose names operators use."""
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "s", 1, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def prose(rng, words):
    return " ".join("".join(rng.choice("abdeilnorstu") for _ in range(rng.randrange(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    out = [None, "", " ", "word", "é😀", "x" * 50_000, *[prose(rng, rng.randrange(3, 200)) for _ in range(60)]]
    shared, chapter = prose(rng, 120), prose(rng, 700)
    out += [prose(rng, 30) + shared + prose(rng, 30) for _ in range(5)]
    out += [prose(rng, 10 + i) + chapter[i * 300 :] + prose(rng, i) for i in range(5)]
    return [*out, chapter, chapter + chapter, chapter[450:1000], *out[10:14], out[20] + " end"]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(0, 0.3, 8).round(1).tolist()) for i in range(120)]
    rows += [(200, None), (201, [None] * 8), (202, [float("nan")] * 8), (203, [float("inf")] * 8), (204, rows[3][1]), (205, rows[3][1])]
    vectors = quantized(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = top_k_neighbours(vectors.where("vec_id % 10 = 4"), vectors, 5).collect()
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows if i < 200 or i > 203}
    want = []
    for q in [i for i in whole if i % 10 == 4]:
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert top_k_neighbours(vectors.limit(0), vectors, 5).count() == 0


def test_bpe_equals_the_tokenizers_library(spark, texts):
    file = queries.tokenizer_file()
    library = Tokenizer.from_str(file)
    odd = [*texts, "a<|endoftext|>b", "aaaaaaa  \n\n x's", "　\x1c\x85é"]
    got = {r["doc_id"]: r for r in bpe.decode(bpe.encode(documents(spark, odd), file), file).collect()}
    for i, text in enumerate(odd):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids
        assert got[i]["text"] == (text or "")


def test_license_notices_are_found_with_small_changes(spark):
    rows = [None, "", "a released plan", "x Released under the MIT License. y", "Licensed under the  Apache Licence, Version 2.0."]
    got = {(r["doc_id"], r["license"]) for r in license_notices(documents(spark, rows)).collect()}
    assert got == {(3, "MIT"), (4, "Apache-2.0")}


def test_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER.tolist() for b in COVER.tolist()} == set(range(PERIOD))


def test_repeats_equal_brute_force(spark, texts):
    data = [(t or "").encode() for t in texts]
    starts: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 399):
            starts[d[i : i + 400]] = starts.get(d[i : i + 400], 0) + 1
    got = {r["doc_id"]: r for r in remove_repeats(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for n, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if starts[d[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        assert bytes(got[n]["kept"]) == bytes(c for c, g in zip(d, gone, strict=True) if not g)
        assert got[n]["n_spans"] == len(re.findall(b"\1+", gone))
    assert remove_repeats(documents(spark, texts).limit(0)).count() == 0


def test_personal_data(spark):
    # Made-up addresses and numbers; the card and the account pass their checks.
    text = "é a@b.cd, 10.0.0.1 300.1.1.1, 4111 1111-1111 1111, 4111111111111112, +49 (30) 1234567 GB82 WEST 1234 5698 7654 32"
    rows = documents(spark, [text, None, "", "1 " * 50_000, "a" * 100_000, "1.1" * 30_000])
    found = {r["doc_id"]: [(s["kind"], text[s["start"] : s["end"]]) for s in r["pii"]] for r in pii.find_personal_data(rows).collect()}
    assert found[0] == [
        ("email", "a@b.cd"),
        ("ip", "10.0.0.1"),
        ("card", "4111 1111-1111 1111"),
        ("phone", "+49 (30) 1234567"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert not found[1] and not found[2] and not found[4]
    masked = {r["doc_id"]: r for r in pii.mask_personal_data(rows).collect()}
    assert masked[0]["text"] == "é [email], [ip] 300.1.1.1, [card], 4111111111111112, [phone] [iban]"
    assert masked[0]["n_chars"] == len(masked[0]["text"])
    assert masked[1]["text"] is None and masked[4]["text"] == "a" * 100_000


def test_accounts_before_other_capitals(spark):
    # Made-up accounts that pass their checks.
    texts = ["IBAN BE68 5390 0754 7034 BIC GKCCBEBB", "ES91 2100 0418 4502 0005 1332 BIC X", "BE68539007547034 AT61 1904 3002 3457 3201"]
    got = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(documents(spark, texts)).collect()}
    assert got == {0: "IBAN [iban] BIC GKCCBEBB", 1: "[iban] BIC X", 2: "[iban] [iban]"}


def test_context_on_both_sides_and_from_neighbours(spark):
    # Made-up numbers.
    column = "\n".join(f"{100 + i}-45-6789" for i in range(50))
    texts = ["SSN: 123-45-6789, 987-65-4321", "123-45-6789 (SSN)", f"SSN\n{column}", "part 123-45-6789", "ssn 123-45-6789" + " x" * 30 + " 987-65-4321"]
    got = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(documents(spark, texts)).collect()}
    assert got[0] == "SSN: [ssn], [ssn]" and got[1] == "[ssn] (SSN)"
    assert got[2] == "SSN" + "\n[ssn]" * 50
    assert got[3] == texts[3] and got[4] == "ssn [ssn]" + " x" * 30 + " 987-65-4321"


def test_shards_are_whole_and_even(spark, texts):
    rows = documents(spark, [t for t in texts if len(t or "") < 5000] * 5)
    got = kd_shards(rows, 6).collect()
    assert len(got) == rows.count()
    by_shard = {s: [r for r in got if r["shard"] == s] for s in range(6)}
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in by_shard.values())
    sizes = [sum(r["size"] for r in own) for own in by_shard.values()]
    assert max(sizes) - min(sizes) < 2 * max(r["size"] for r in got)


def test_near_duplicates_equal_brute_force(spark, texts):
    got = {r["doc_id"]: r for r in near_duplicate_groups(documents(spark, texts), 4, 8).collect()}
    prints = [fingerprint((t or "").encode(), 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 8) for i in range(len(texts))]
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert [int(got[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    assert near_duplicate_groups(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("count", [100, 10**6, 10**10])
def test_probe_plans_spend_the_whole_distance(count):
    sample = np.random.default_rng(2).integers(0, 1 << 63, 500).astype(np.uint64)
    plan = plan_probes(sample, count, 4)
    assert sum(t + 1 for _, t in plan) == 5
    assert sum(m.bit_count() for m, _ in plan) == sum(m for m, _ in plan).bit_count()


def test_benchmark_items_are_found_with_small_changes(spark):
    rng = random.Random(3)
    items = [prose(rng, 40) for _ in range(4)]
    changed = items[1][:60] + "qq" + items[1][62:120] + items[1][123:]
    rows = ["x " + items[0].upper() + " y", changed, items[2][: len(items[2]) // 2], None, "", prose(rng, 300)]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, ""), (11, "short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in benchmark_matches(documents(spark, rows), benchmark).collect()}
    assert set(got) == {(0, 0), (1, 1), (2, 2)}
    assert (got[0, 0]["start_byte"], got[0, 0]["edits"]) == (2, 0) and 0 < got[1, 1]["edits"] <= 5
    assert benchmark_matches(documents(spark, rows), benchmark.limit(0)).count() == 0


def test_parts_of_benchmark_items_and_short_ones(spark):
    rng = random.Random(6)
    question, answers = prose(rng, 30), prose(rng, 30)
    items = [(0, f"{question}\n{answers}"), (1, "Ur of  Elam"), (2, "né"), (3, " \n")]
    rows = ["a " + question + " b", answers[:50] + "qq" + answers[51:], question[:40], "in ur OF  elam.", "fur of  elam", "“né”", "née né", "néé"]
    got = sorted(tuple(r) for r in benchmark_matches(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect())
    assert [g[:2] for g in got] == [(0, 0), (1, 0), (3, 1), (5, 2), (6, 2)]
    start, end, edits = got[0][2:]
    assert 2 <= start <= 34 and len(question) - 64 < end - start <= len(question) + 6 and edits <= 6
    assert got[2][2:] == (3, 14, 0) and got[4][2:] == (5, 8, 0)


def test_rows_with_missing_and_repeated_ids(spark, tmp_path):
    rng = random.Random(8)
    copied, other, leaked, clean = (prose(rng, 60) for _ in range(4))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(7, copied)] * 5 + [(None, copied)] * 2 + [(3, copied), (3, other), (None, leaked), (5, leaked), (5, clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert {tuple(r) for r in single.collect()} == {(3, copied), (3, other), (5, leaked), (5, clean)} and single.count() == 4
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, left)) == sorted(str(r) for r in docs.collect() if r["text"] != leaked)


def test_stages_keep_columns_with_clashing_names(spark, tmp_path):
    rng = random.Random(9)
    spark.createDataFrame([(1, prose(rng, 60))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = [(i, prose(rng, 50) + (" blarghead" if i % 2 else " fine"), "en", f"a{i}", f"b{i}") for i in range(40)]  # a made-up insult
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, row_key string, Toxicity string")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.keep_one_of_each_group, corpus_pipeline.drop_contaminated):
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns and left.count() > 0
        assert {tuple(r) for r in left.collect()} <= set(rows)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    words = prose(rng, 300).split()

    def text(toxic):  # a made-up insult marks a text as toxic
        own = [rng.choice(words) for _ in range(40)]
        return " ".join([*own[:20], "blarghead" if toxic else "fine", *own[20:]])

    labels = np.arange(400) % 4 == 0
    model = toxicity.train([text(t).encode() for t in labels], labels.astype(int), ["en"] * 400)
    rows = documents(spark, [text(i % 2) for i in range(40)] + [None, ""]).withColumnRenamed("score", "toxicity")
    got = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(rows, model).collect()}
    assert sum((got[i] >= toxicity.THRESHOLD) == bool(i % 2) for i in range(40)) >= 38
    assert got[40] == got[41] and 0 <= got[40] < toxicity.THRESHOLD


def test_toxicity_of_rare_forms_in_every_language(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    languages = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").collect()}
    found = [r for r in queries.toxicity_scores(spark, tables).collect() if r["held_out"] and labels.get(r["doc_id"]) in (0, 1)]
    for language in ("de", "en", "es", "fr"):
        toxic = [r["predicted"] for r in found if labels[r["doc_id"]] == 1 and languages[r["doc_id"]] == language]
        assert np.mean(toxic) > 0.7, language
    assert np.mean([r["predicted"] for r in found if labels[r["doc_id"]] == 0]) < 0.04


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    known = {r["doc_id"]: r["lang"] for r in docs.collect()}
    got = [r for r in queries.document_languages(spark, os.path.join(data_root, "sf0.01")).collect() if r["held_out"]]
    assert np.mean([r["lang_pred"] == known[r["doc_id"]] for r in got]) > 0.95
    model = language.train([b"the cat", b"le chat"], ["en", "fr"])
    odd = language.identify_language(documents(spark, [None, "", "123", "the"]), model).collect()
    assert [r["lang_pred"] for r in sorted(odd)][:3] == ["und"] * 3


def test_language_does_not_depend_on_the_next_text():
    model = language.train([b"the cat", b"le chat"], ["en", "fr"])

    def scores(texts):
        data = np.frombuffer(b"".join(texts), np.uint8)
        return model.predict(data, np.cumsum([0, *map(len, texts)]))[1]

    alone = scores([b"th"])[0]
    assert scores([b"th", b"", b"e cat"])[0] == scores([b"th", b"le chat"])[0] == alone


def test_pipeline_holds_texts_in_small_pieces(spark, tmp_path, monkeypatch):
    """Neither Parquet's row groups nor the batches for Python grow with the texts of a task."""
    made_up = F.concat_ws(" ", *[F.sha2(F.concat("id", F.lit(f"-{i}")), 256) for i in range(128)])
    spark.range(0, 4000, 1, 1).select(F.col("id").alias("doc_id"), made_up.alias("text")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes], "text": ["".join(batch["text"].to_pylist())]})

    measured = lambda session, docs, folder: docs.mapInArrow(sizes, "size long, text string")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("as they are", lambda session, docs, folder: docs), ("measured", measured)])
    before = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == before
    assert out.agg(F.sum(F.length("text"))).first()[0] == 4000 * (128 * 65 - 1)
    assert out.agg(F.max("size")).first()[0] < 8 << 20
    first = out.inputFiles()[0].removeprefix("file:").rsplit("/", 2)[0] + "/0"
    groups = [pq.ParquetFile(f).metadata for f in Path(first).glob("*.parquet")]
    assert max(m.row_group(i).total_byte_size for m in groups for i in range(m.num_row_groups)) < 8 << 20
