"""Text jobs on small made-up lines."""

from __future__ import annotations

from batchworks.plans import text

SCHEMA = "line_id bigint, file_name string, line_no int, value string"


def lines(spark, values, files=None):
    rows = [(i, (files[i] if files else "f.txt"), i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def test_word_tokens(spark):
    df = lines(spark, ["Don't stop: 3.5 a_b Café", "...Spark, spark! SPARK", None, "", "İstanbul"])
    counts = {r.value: r["count"] for r in text.word_count(df).collect()}
    assert counts == {"don": 1, "t": 1, "stop": 1, "3": 1, "5": 1, "a_b": 1, "caf": 1, "spark": 3, "i": 1, "stanbul": 1}


def test_word_count_order(spark):
    df = lines(spark, ["b a", "a c", "c b"])
    assert [(r.value, r["count"]) for r in text.word_count(df).collect()] == [("a", 2), ("b", 2), ("c", 2)]


def test_tokenize_positions(spark):
    df = lines(spark, ["  Hello, world  again", None])
    got = [(r.line_id, r.position, r.token) for r in text.tokenize_text(df).orderBy("position").collect()]
    assert got == [(0, 1, "hello"), (0, 2, "world"), (0, 3, "again")]


def test_line_frequency_cuts_only_at_literal_backslash_w(spark):
    df = lines(spark, ["Hello World", "  hello world ", "left\\WWright", "a\\w b", "\t", " ", None, "x\\Wy\\W"])
    counts = {r.word: r["count"] for r in text.line_frequency(df).collect()}
    assert counts == {"hello world": 2, "left": 1, "right": 1, "a\\w b": 1, "\t": 1, "x": 1, "y": 1}


def test_top_k_ties_settled_by_text(spark):
    df = lines(spark, ["b", "a", "c", "a", "b"])
    got = [(r["rank"], r.word, r["count"]) for r in text.top_k_lines(df, k=2).collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]


def test_file_stats_and_repeats(spark):
    df = lines(spark, ["Regards", " regards ", None, "\t ", "x y"], files=["a", "b", "a", "a", "b"])
    stats = {r.file_name: (r.lines, r.blank_lines, r.tokens, r.max_chars) for r in text.file_text_stats(df).collect()}
    assert stats == {"a": (3, 2, 1, 7), "b": (2, 0, 3, 9)}
    rep = [(r.line, r.files, r.occurrences) for r in text.repeated_lines_across_files(df).collect()]
    assert rep == [("regards", 2, 2)]


def test_heavy_hitters_bounds(spark):
    words = ["the"] * 500 + ["of"] * 300 + [f"w{i}" for i in range(5000)]
    df = lines(spark, [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)])
    res = {r.value: (r.count_estimate, r.total_tokens) for r in text.approx_heavy_hitter_words(df).collect()}
    n = len(words)
    assert set(res) == {"the", "of"}
    assert abs(res["the"][0] - 500) <= 0.0001 * n and res["the"][1] == n


def test_word_index(spark):
    df = lines(spark, ["b a, A", None, "a", "  ", "a b"], ["x", "x", "x", "y", "y"])
    got = {(r.word, r.file_name): (r.occurrences, r.lines) for r in text.word_index(df).collect()}
    assert got == {("a", "x"): (3, [0, 2]), ("b", "x"): (1, [0]), ("a", "y"): (1, [4]), ("b", "y"): (1, [4])}
