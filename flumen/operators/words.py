"""Word steps: tokenizing, counting, formatting, filtering and counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window, functions as F

from flumen.functions.text import (ASCII_WORD, ascii_lower, format_count, full_match,
                                   is_blank, words)


def tokenize(lines: DataFrame, text_col: str = "value", keep: tuple[str, ...] = (),
             pattern: str = ASCII_WORD) -> DataFrame:
    """One row ``word`` per word occurrence, carrying the ``keep`` columns along."""
    return lines.select(*keep, F.explode(words(text_col, pattern)).alias("word"))


def count_per_element(df: DataFrame, col: str, alias: str = "element") -> DataFrame:
    """Exact count of each distinct value of ``col`` (partial aggregation map-side)."""
    return df.groupBy(F.col(col).alias(alias)).agg(F.count(F.lit(1)).alias("n"))


def count_words(lines: DataFrame, text_col: str = "value", by: tuple[str, ...] = (),
                pattern: str = ASCII_WORD, fold_case: bool = False) -> DataFrame:
    """Occurrences of each word, optionally per extra keys ``by``.

    One exchange on (``by``, word); the partial aggregate before it combines
    repeated words inside each task, so a hot word costs one row per task.
    """
    toks = tokenize(lines, text_col, keep=by, pattern=pattern)
    if fold_case:
        toks = toks.withColumn("word", ascii_lower("word"))
    return toks.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def format_counts(counts: DataFrame, word_col: str = "word", n_col: str = "n") -> DataFrame:
    """Render counts as ``'word: n'`` text lines in column ``line``."""
    return counts.select(format_count(word_col, n_col).alias("line"))


def regex_filter(counts: DataFrame, pattern: str, word_col: str = "word") -> DataFrame:
    """Keep rows whose whole word matches ``pattern`` (case-sensitive unless it says not)."""
    return counts.where(full_match(word_col, pattern))


def observe_blank_lines(lines: DataFrame, observation: Observation | str,
                        text_col: str = "value") -> DataFrame:
    """Pass lines through unchanged while counting blank ones as ``emptyLines``.

    ``observation`` is an ``Observation`` for batch input or a name for a
    stream (whose per-batch values appear in the query progress).
    """
    return lines.observe(observation,
                         F.count_if(F.coalesce(is_blank(text_col), F.lit(False))).alias("emptyLines"))


def blank_line_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row: ``emptyLines``, the number of blank lines (repeats counted each time)."""
    return lines.agg(F.count_if(F.coalesce(is_blank(text_col), F.lit(False))).alias("emptyLines"))


def matched(word_col: str, pattern: str) -> Column:
    return F.coalesce(full_match(word_col, pattern), F.lit(False))


def observe_matches(counts: DataFrame, pattern: str, observation: Observation | str,
                    word_col: str = "word") -> DataFrame:
    """Count distinct words the pattern keeps and drops, as ``matchedWords`` / ``unmatchedWords``.

    Attach before the filter so both sides are seen; each row is one distinct word.
    """
    m = matched(word_col, pattern)
    return counts.observe(observation, F.count_if(m).alias("matchedWords"),
                          F.count_if(~m).alias("unmatchedWords"))


def match_counts(counts: DataFrame, pattern: str, word_col: str = "word") -> DataFrame:
    """One row of ``matchedWords`` and ``unmatchedWords`` over distinct words."""
    m = matched(word_col, pattern)
    return counts.agg(F.count_if(m).alias("matchedWords"), F.count_if(~m).alias("unmatchedWords"))


def top_words(counts: DataFrame, k: int, word_col: str = "word", n_col: str = "n") -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order, ranked from 1.

    ``orderBy(...).limit(k)`` runs as a per-task top-k followed by a merge of
    at most k rows per task, so no task ever sorts the whole vocabulary.
    """
    order = [F.col(n_col).desc(), F.col(word_col).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      word_col, n_col)


def top_words_per_group(counts: DataFrame, group: list[str], k: int,
                        word_col: str = "word", n_col: str = "n") -> DataFrame:
    """The ``k`` most frequent words of each group, ranked from 1.

    The rank filter lets Spark insert a partial group limit before the
    exchange, so a hot group ships at most k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(F.col(n_col).desc(), F.col(word_col).asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*group, "rank", word_col, n_col))


def vocabulary(lines: DataFrame, text_col: str = "value", pattern: str = ASCII_WORD) -> DataFrame:
    """One row: total ``words``, ``distinct_words`` and input ``lines``."""
    exploded = lines.select(F.posexplode_outer(words(text_col, pattern)).alias("pos", "word"))
    return exploded.agg(
        F.count("word").alias("words"),
        F.count_distinct("word").alias("distinct_words"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("lines"))
