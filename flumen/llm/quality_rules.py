"""Line-first quality rules for documents, in Spark SQL expressions.

Each line is judged by itself first: by its punctuation, for navigation and
for boilerplate.  Lines that fail are removed, and a document that loses too
much of its text this way is rejected as a whole, as are documents that are
too short or mostly repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Phrases of page furniture, in lower case.
BOILERPLATE = ["accept cookies", "all rights reserved", "cookie policy", "enable javascript", "lorem ipsum",
               "privacy policy", "sign up for our newsletter", "terms of service", "terms of use"]
# Marks that end a sentence, also before closing quotes and brackets.
_SENTENCE_END = r"""[.!?…。！？۔।:;]["'”’»)\]]*(\s|$)"""

# Words in three-word windows that occur twice or more in the text.  Each window
# becomes one number: its hash above, its place in the low `bits`.  Sorting puts
# equal windows side by side; the gaps between their places give the words covered.
_REPEATED_WORDS = """
transform(array(sort_array(transform(sequence(0, size(words) - 3),
    i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) | i))), s ->
  transform(array(sort_array(transform(
      filter(s, (x, i) -> shiftright(x, bits) = shiftright(get(s, i - 1), bits)
                       or shiftright(x, bits) = shiftright(get(s, i + 1), bits)),
      x -> x & (shiftleft(1L, bits) - 1)))), p ->
    aggregate(p, named_struct('n', 0L, 'past', 0L),
              (a, x) -> named_struct('n', a.n + x + 3 - greatest(a.past, x), 'past', x + 3),
              a -> a.n)
  )[0])[0]
"""


def is_blank(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACES)) == ""


def line_passes(line: Column) -> Column:
    """Whether a line reads like text: it holds a sentence's end, and is neither symbols, navigation nor boilerplate."""
    lower = F.lower(line)
    marks = F.regexp_count(line, F.lit(f"[{SYMBOLS}!{{}}]"))
    links = F.regexp_count(line, F.lit("[|»›•·]"))
    furniture = F.lit(False)
    for phrase in BOILERPLATE:
        furniture = furniture | lower.contains(phrase)
    return (F.regexp_like(line, F.lit(_SENTENCE_END)) & (marks * 15 <= F.length(line) + 15) & (links < 3) & ~furniture)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50,
                    repeated_percent: int = 50, lost_percent: int = 50) -> DataFrame:
    """Measure and judge every document.

    Returns ``id_col``; ``cleaned`` (the lines that pass); ``n_words``;
    ``word_chars`` (characters in words); ``n_symbols`` (of ``#*$%&|<>``);
    ``n_dup_lines`` (lines with a word, equal to an earlier one);
    ``n_repeat_words`` (words in three-word windows found twice or more);
    ``n_chars`` and ``lost_chars`` (of the text, and in failing lines); ``base_failed`` (fewer
    than ``least_words`` words, or more than ``repeated_percent`` of them
    repeated); and ``kept``: not failed, and at most ``lost_percent`` of the
    characters lost.

    Words are runs without ASCII white space.  A null or empty text has no
    words and fails.  Repeated rows are judged alike.  Other columns are not
    read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.btrim(text, F.lit(SPACES))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                       F.when(bare == "", F.array().cast("array<string>"))
                       .otherwise(F.split(bare, r"[\x20\x09-\x0D]+")).alias("words"))
    rows = rows.withColumn("bits", F.length(F.bin(F.size("words"))).cast("int"))
    lines = F.filter(F.split("text", "\n"), lambda x: ~is_blank(x))
    passing = F.filter(F.split("text", "\n"), lambda x: is_blank(x) | line_passes(x))
    rows = rows.select(
        "id", F.size("words").cast("long").alias("n_words"), F.length("text").cast("long").alias("n_chars"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") < 4, F.lit(0)).otherwise(F.expr(_REPEATED_WORDS)).cast("long").alias("n_repeat_words"),
        F.array_join(passing, "\n").alias("cleaned"))
    lost = F.col("n_chars") - F.length("cleaned")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeated_percent * F.col("n_words"))
    rows = rows.withColumn("lost_chars", lost).withColumn("base_failed", failed)
    kept = ~F.col("base_failed") & (100 * F.col("lost_chars") <= lost_percent * F.col("n_chars"))
    return rows.withColumn("kept", kept).withColumnRenamed("id", id_col)
