"""Word-count queries over ``text_lines`` (path, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flumen.functions.text import ASCII_LETTERS, UNICODE_WORD, is_blank, words
from flumen.functions.unicode import nfc_lines
from flumen.operators import checks, sets, sketches, words as W
from flumen.session import scratch_dir
from flumen.sources.tables import read_table

DEFAULT_PATTERN = "Flourish|stomach"


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


# Words of a line, as DuckDB states them.
_DUCK_WORDS = "unnest(regexp_extract_all(value, '[a-zA-Z'']+'))"


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence with the line it came from."""
    return W.tokenize(text_lines(spark, folder), keep=("path", "line_no"))


TOKENIZE_SQL = f"SELECT path, line_no, {_DUCK_WORDS} AS word FROM text_lines"


def count_words(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return W.count_words(text_lines(spark, folder))


COUNT_WORDS_SQL = (f"SELECT word, count(*) AS n FROM (SELECT {_DUCK_WORDS} AS word "
                   "FROM text_lines) GROUP BY word")


def count_per_element(spark: SparkSession, folder: str) -> DataFrame:
    """How often each exact line value occurs."""
    return W.count_per_element(text_lines(spark, folder), "value")


COUNT_PER_ELEMENT_SQL = "SELECT value AS element, count(*) AS n FROM text_lines GROUP BY value"


def format_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts rendered as ``'word: n'`` lines."""
    return W.format_counts(W.count_words(text_lines(spark, folder)))


FORMAT_COUNTS_SQL = f"SELECT word || ': ' || n AS line FROM ({COUNT_WORDS_SQL})"


def regex_filter(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Word counts whose whole word matches ``pattern``."""
    return W.regex_filter(W.count_words(text_lines(spark, folder)), pattern)


REGEX_FILTER_SQL = (f"SELECT word, n FROM ({COUNT_WORDS_SQL}) "
                    f"WHERE regexp_full_match(word, '{DEFAULT_PATTERN}')")


def blank_line_metric(spark: SparkSession, folder: str) -> DataFrame:
    """The ``emptyLines`` counter: lines made only of characters at or below U+0020."""
    return W.blank_line_count(text_lines(spark, folder))


BLANK_LINE_METRIC_SQL = (r"SELECT count(*) FILTER (WHERE regexp_full_match(value, '[\x00-\x20]*')) "
                         "AS emptyLines FROM text_lines")


def match_metrics(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Distinct words the pattern keeps (``matchedWords``) and drops (``unmatchedWords``)."""
    return W.match_counts(W.count_words(text_lines(spark, folder)), pattern)


MATCH_METRICS_SQL = (
    f"SELECT count(*) FILTER (WHERE regexp_full_match(word, '{DEFAULT_PATTERN}')) AS matchedWords, "
    f"count(*) FILTER (WHERE NOT regexp_full_match(word, '{DEFAULT_PATTERN}')) AS unmatchedWords "
    f"FROM ({COUNT_WORDS_SQL})")


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most frequent words, ranked from 1 (ties by word)."""
    return W.top_words(W.count_words(text_lines(spark, folder)), k)


TOP_WORDS_SQL = (f"SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) "
                 f"AS rank, word, n FROM ({COUNT_WORDS_SQL})) WHERE rank <= 100")


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Total word occurrences, distinct words and lines."""
    return W.vocabulary(text_lines(spark, folder))


VOCABULARY_SIZE_SQL = (
    f"SELECT (SELECT count(*) FROM (SELECT {_DUCK_WORDS} AS word FROM text_lines)) AS words, "
    f"(SELECT count(DISTINCT word) FROM (SELECT {_DUCK_WORDS} AS word FROM text_lines)) AS distinct_words, "
    "(SELECT count(*) FROM text_lines) AS lines")


def case_folded_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts ignoring case (A-Z folded to a-z)."""
    return W.count_words(text_lines(spark, folder), fold_case=True)


CASE_FOLDED_WORD_COUNT_SQL = (
    f"SELECT word, count(*) AS n FROM (SELECT translate({_DUCK_WORDS}, "
    "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word FROM text_lines) GROUP BY word")


def unicode_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts for text of any script: NFC text, runs of Unicode letters and apostrophes."""
    lines = nfc_lines(text_lines(spark, folder).select("value"))
    return W.count_words(lines, pattern=UNICODE_WORD)


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts separately for every file."""
    return W.count_words(text_lines(spark, folder), by=("path",))


WORD_COUNT_PER_FILE_SQL = (f"SELECT path, word, count(*) AS n FROM (SELECT path, {_DUCK_WORDS} AS word "
                           "FROM text_lines) GROUP BY path, word")


def line_stats_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, blank lines, lines without words, words and distinct words."""
    lines = text_lines(spark, folder)
    per_word = lines.select("path", is_blank("value").alias("blank"),
                            F.posexplode_outer(words("value")).alias("pos", "word"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return per_word.groupBy("path").agg(
        F.count_if(first).alias("lines"),
        F.count_if(first & F.col("blank")).alias("blank_lines"),
        F.count_if(F.col("pos").isNull()).alias("wordless_lines"),
        F.count("word").alias("words"),
        F.count_distinct("word").alias("distinct_words"))


LINE_STATS_PER_FILE_SQL = r"""
WITH l AS (SELECT path, regexp_extract_all(value, '[a-zA-Z'']+') AS ws,
                  regexp_full_match(value, '[\x00-\x20]*') AS blank FROM text_lines),
w AS (SELECT path, unnest(ws) AS word FROM l),
a AS (SELECT path, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank_lines,
             count(*) FILTER (WHERE len(ws) = 0) AS wordless_lines, sum(len(ws))::BIGINT AS words
      FROM l GROUP BY path),
d AS (SELECT path, count(DISTINCT word) AS distinct_words FROM w GROUP BY path)
SELECT a.path, lines, blank_lines, wordless_lines, words, coalesce(distinct_words, 0) AS distinct_words
FROM a LEFT JOIN d USING (path)
"""


def line_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of lines (each kept with probability ``fraction``)."""
    return sets.bernoulli_sample(text_lines(spark, folder), fraction, seed)


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The values of exported record lines and text lines as one bag (duplicates kept)."""
    return sets.union_all([read_table(spark, folder, "record_lines").select("value"),
                           text_lines(spark, folder).select("value")])


UNION_SOURCES_SQL = "SELECT value FROM record_lines UNION ALL SELECT value FROM text_lines"


def multiset_check(spark: SparkSession, folder: str, fail: bool = False) -> DataFrame:
    """Differences between word counts with and without apostrophes in words.

    Returns the report, or with ``fail`` writes it and raises if it has rows.
    """
    lines = text_lines(spark, folder)
    actual = W.count_words(lines)
    expected = W.count_words(lines, pattern=ASCII_LETTERS)
    if fail:
        checks.assert_same_bag(actual, expected)
    return checks.bag_differences(actual, expected)


MULTISET_CHECK_SQL = f"""
WITH a AS ({COUNT_WORDS_SQL}),
e AS (SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(value, '[a-zA-Z]+')) AS word
      FROM text_lines) GROUP BY word)
SELECT 'missing' AS side, word, n FROM (SELECT word, n FROM e EXCEPT ALL SELECT word, n FROM a)
UNION ALL
SELECT 'surplus' AS side, word, n FROM (SELECT word, n FROM a EXCEPT ALL SELECT word, n FROM e)
"""


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct words (Theta sketch, one pass, bounded state)."""
    return sketches.approx_distinct(W.tokenize(text_lines(spark, folder)), "word")


def approx_top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The most frequent words with counts under-estimated by less than N/10,000
    (N the total word count), from mergeable Misra-Gries summaries."""
    return sketches.approx_top(W.tokenize(text_lines(spark, folder)), k=k)


def document_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over the text of the ``documents`` corpus."""
    return W.count_words(read_table(spark, folder, "documents"), text_col="text")


DOCUMENT_WORD_COUNT_SQL = ("SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(text, "
                           "'[a-zA-Z'']+')) AS word FROM documents) GROUP BY word")


def text_search_index_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """A search index over the text files, written to ``out_dir`` and read back.

    For each word and file: its occurrences, the lines that hold it and its
    weight, which is its share of the file's words times the logarithm of how
    rare it is among all files.
    """
    out_dir = out_dir or scratch_dir(spark, "search-index")
    lines = text_lines(spark, folder)
    per_line = W.tokenize(lines, keep=("path", "line_no")).groupBy("word", "path", "line_no").agg(
        F.count(F.lit(1)).alias("n"))
    per_line.groupBy("word", "path").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list("line_no")).alias("line_nos")
    ).write.parquet(f"{out_dir}/postings")
    postings = spark.read.parquet(f"{out_dir}/postings")
    files = postings.groupBy("path").agg(F.sum("n").alias("file_words"))
    spread = postings.groupBy("word").agg(F.count(F.lit(1)).alias("word_files"))
    n_files = lines.select("path").distinct().count()
    weight = F.col("n") / F.col("file_words") * F.log(F.lit(n_files) / F.col("word_files"))
    (postings.join(files, "path").join(spread, "word")
     .select("word", "path", "n", "line_nos", weight.alias("weight")).write.parquet(f"{out_dir}/index"))
    return spark.read.parquet(f"{out_dir}/index")


TEXT_SEARCH_INDEX_SQL = f"""
WITH postings AS (SELECT word, path, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos
                  FROM ({TOKENIZE_SQL}) GROUP BY ALL)
SELECT word, path, n, line_nos,
       n / sum(n) OVER (PARTITION BY path)
       * ln((SELECT count(DISTINCT path) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM postings
"""
