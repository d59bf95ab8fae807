"""Text jobs over a table of lines (``line_id, file_name, line_no, value``).

Word tokens are lower-cased runs of ASCII letters, digits and underscore. The
line-frequency job instead cuts lines only at a literal backslash followed by
capital Ws, so it counts (normalized) whole lines, which is how repeated
boilerplate is found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchworks.functions.text import LINE_SEPARATOR, WORD_SEPARATOR, line_pieces, word_tokens
from batchworks.operators.ranking import top_k
from batchworks.operators.sketches import misra_gries


def tokenize_text(lines: DataFrame, value_col: str = "value", separator: str = WORD_SEPARATOR) -> DataFrame:
    """One row per word token: ``line_id, position, token`` with 1-based
    positions in line order. NULL lines give no rows."""
    return lines.select(
        "line_id",
        F.posexplode(word_tokens(value_col, separator)).alias("pos", "token"),
    ).select("line_id", (F.col("pos") + 1).cast("int").alias("position"), "token")


def word_count(lines: DataFrame, value_col: str = "value", separator: str = WORD_SEPARATOR) -> DataFrame:
    """Frequency of word tokens over all lines: ``value, count``, ordered by
    count descending, then value. Repeated lines count again."""
    tokens = lines.select(F.explode(word_tokens(value_col, separator)).alias("value"))
    counts = tokens.groupBy("value").agg(F.count("*").alias("count"))
    return counts.orderBy(F.desc("count"), F.asc("value"))


def line_frequency(lines: DataFrame, value_col: str = "value", separator: str = LINE_SEPARATOR) -> DataFrame:
    """Frequency of normalized line pieces: ``word, count``, ordered by count
    descending, then word. Pieces are trimmed of outer spaces, lower-cased,
    and empty ones dropped."""
    pieces = lines.select(F.explode(line_pieces(value_col, separator)).alias("word"))
    counts = pieces.groupBy("word").agg(F.count("*").alias("count"))
    return counts.orderBy(F.desc("count"), F.asc("word"))


def top_k_words(lines: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent word tokens: ``rank, value, count``."""
    counts = word_count(lines)
    return top_k(counts, [F.desc("count"), F.asc("value")], k).select("rank", "value", "count")


def top_k_lines(lines: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent normalized lines: ``rank, word, count``."""
    counts = line_frequency(lines)
    return top_k(counts, [F.desc("count"), F.asc("word")], k).select("rank", "word", "count")


def file_text_stats(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines (NULL or white space only), word tokens and
    the longest line in characters (0 when every line is NULL)."""
    blank = F.col("value").isNull() | ~F.col("value").rlike(r"(?U)\S")
    return lines.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count(F.when(blank, 1)).alias("blank_lines"),
        F.coalesce(F.sum(F.size(F.coalesce(word_tokens("value"), F.array()))), F.lit(0))
        .cast("bigint")
        .alias("tokens"),
        F.coalesce(F.max(F.length("value")), F.lit(0)).cast("int").alias("max_chars"),
    )


def word_index(lines: DataFrame) -> DataFrame:
    """Search index: ``word, file_name, occurrences, lines`` for every word of
    every file, with the ascending numbers of the lines that it stands on.
    Words are counted per line first, so a common word is reduced before its
    line numbers are collected."""
    words = lines.select("file_name", "line_no", F.explode(word_tokens("value")).alias("word"))
    per_line = words.groupBy("word", "file_name", "line_no").agg(F.count("*").alias("n"))
    return per_line.groupBy("word", "file_name").agg(
        F.sum("n").alias("occurrences"),
        F.array_sort(F.collect_list("line_no")).alias("lines"),
    )


def repeated_lines_across_files(lines: DataFrame) -> DataFrame:
    """Normalized lines (trimmed, lower-cased, non-empty) found in two or more
    files: ``line, files, occurrences``."""
    norm = lines.select("file_name", F.lower(F.trim("value")).alias("line")).where(
        F.col("line").isNotNull() & (F.col("line") != "")
    )
    # Count per (line, file) first so a line repeated many times in one file
    # is reduced map-side before the shuffle by line.
    per_file = norm.groupBy("line", "file_name").agg(F.count("*").alias("n"))
    return (
        per_file.groupBy("line")
        .agg(F.count("*").alias("files"), F.sum("n").alias("occurrences"))
        .where(F.col("files") >= 2)
    )


def tfidf_terms_per_file(lines: DataFrame) -> DataFrame:
    """tf-idf of each word token per file: ``tf * ln((N + 1) / (df + 1))``
    with N the number of files and df the number of files holding the term."""
    tokens = lines.select("file_name", F.explode(word_tokens("value")).alias("term"))
    tf = tokens.groupBy("file_name", "term").agg(F.count("*").alias("tf"))
    n_files = lines.agg(F.count_distinct("file_name")).scalar()
    doc_freq = tf.groupBy("term").agg(F.count("*").alias("df"))
    return tf.join(doc_freq, "term").select(
        "file_name",
        "term",
        "tf",
        "df",
        (F.col("tf") * F.ln((n_files + 1) / (F.col("df") + 1))).alias("tfidf"),
    )


def approx_heavy_hitter_words(
    lines: DataFrame, support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Word tokens making up at least ``support`` of all tokens, with counts
    estimated to within ``error * N``, from bounded per-task summaries.

    A token is reported when its estimate reaches ``support - error / 2`` of
    N; with the summary's error at most ``error / 2 * N`` that reports every
    token at ``support`` and none below ``support - error``.
    """
    capacity = int(2 / error)
    tokens = lines.select(F.explode(word_tokens("value")).alias("token"))
    summary = misra_gries(tokens, "token", capacity)
    threshold = F.col("total") * F.lit(support - error / 2)
    return summary.where(F.col("count_estimate") >= threshold).select(
        F.col("token").alias("value"),
        F.col("count_estimate").cast("bigint"),
        F.col("total").cast("bigint").alias("total_tokens"),
    )


# Reference SQL (DuckDB dialect) stating what each text job returns over a
# table named text_lines; the tests compare the jobs with it. DuckDB lower-cases
# U+0130 to a plain 'i' where full Unicode rules give 'i' + U+0307, so the SQL
# spells that mapping out.
WORD_COUNT_SQL = r"""
SELECT token AS value, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(replace(value, 'İ', 'i' || chr(775))), '[^A-Za-z0-9_]+')) AS token
      FROM text_lines WHERE value IS NOT NULL)
WHERE token <> ''
GROUP BY token
"""

LINE_FREQUENCY_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT lower(replace(trim(unnest(string_split_regex(value, '\\W+')), ' '), 'İ', 'i' || chr(775))) AS word
      FROM text_lines WHERE value IS NOT NULL)
WHERE word <> ''
GROUP BY word
"""

TOKENIZE_TEXT_SQL = r"""
WITH t AS (
  SELECT line_id,
         list_filter(regexp_split_to_array(lower(replace(value, 'İ', 'i' || chr(775))), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS toks
  FROM text_lines WHERE value IS NOT NULL
)
SELECT line_id, CAST(unnest(range(1, len(toks) + 1)) AS INTEGER) AS position, unnest(toks) AS token
FROM t WHERE len(toks) > 0
"""

TOP_K_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank, value, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, value LIMIT 50
"""

TOP_K_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({LINE_FREQUENCY_SQL}) ORDER BY count DESC, word LIMIT 50
"""

FILE_TEXT_STATS_SQL = r"""
SELECT file_name,
       count(*) AS lines,
       count(*) FILTER (WHERE value IS NULL OR NOT regexp_matches(value, '[^\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}]')) AS blank_lines,
       CAST(coalesce(sum(len(list_filter(regexp_split_to_array(lower(replace(value, 'İ', 'i' || chr(775))), '[^A-Za-z0-9_]+'), lambda x: x <> ''))), 0) AS BIGINT) AS tokens,
       CAST(coalesce(max(length(value)), 0) AS INTEGER) AS max_chars
FROM text_lines GROUP BY file_name
"""

WORD_INDEX_SQL = r"""
SELECT word, file_name, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS lines
FROM (SELECT file_name, line_no,
             unnest(regexp_split_to_array(lower(replace(value, 'İ', 'i' || chr(775))), '[^A-Za-z0-9_]+')) AS word
      FROM text_lines WHERE value IS NOT NULL)
WHERE word <> '' GROUP BY word, file_name
"""

REPEATED_LINES_ACROSS_FILES_SQL = r"""
SELECT lower(replace(trim(value, ' '), 'İ', 'i' || chr(775))) AS line, count(DISTINCT file_name) AS files, count(*) AS occurrences
FROM text_lines
WHERE value IS NOT NULL AND lower(replace(trim(value, ' '), 'İ', 'i' || chr(775))) <> ''
GROUP BY 1 HAVING count(DISTINCT file_name) >= 2
"""

TFIDF_TERMS_PER_FILE_SQL = r"""
WITH tok AS (
  SELECT file_name, unnest(regexp_split_to_array(lower(replace(value, 'İ', 'i' || chr(775))), '[^A-Za-z0-9_]+')) AS term
  FROM text_lines WHERE value IS NOT NULL
), tf AS (
  SELECT file_name, term, count(*) AS tf FROM tok WHERE term <> '' GROUP BY 1, 2
), dfq AS (
  SELECT term, count(*) AS df FROM tf GROUP BY term
), n AS (SELECT count(DISTINCT file_name) AS n FROM text_lines)
SELECT file_name, tf.term, tf, df, tf * ln((n.n + 1) / (df + 1)) AS tfidf
FROM tf JOIN dfq USING (term), n
"""
