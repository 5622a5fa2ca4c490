"""Quality rules for web text, line by line.

Lines fail for marks instead of punctuation, as menus (in one line, or with an
item a line), and for boilerplate phrases.  Lines that fail are removed, and a document that loses
too much of its text this way is rejected, as are documents that are too short
or mostly repeat themselves.  Everything is built-in column functions, so no
text leaves the scan's tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.llm.frames import read_table

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS, MAX_REPEATED_PERCENT, MAX_LOST_PERCENT = 50, 50, 30
#: Words for each mark: a line with more marks than one in so many words fails.
WORDS_PER_MARK = 3
MARK_CHARS = "!?#*$%&<>~^=_"
MARKS = r"[!?]{2,}|[#*$%&<>~^=_]{2,}"
SEPARATORS = "|»›•·"
#: So many lines in a row, each of up to three words and without a closing mark, are a menu or a list of links.
MENU_LINES, MENU_CHARS = 5, 40
#: Scripts that put no spaces between words are left alone.
MENU_ITEM = r"^\s*(?:[^\s\u0E00-\u0EFF\u3040-\u9FFF]+\s+){0,2}[^\s\u0E00-\u0EFF\u3040-\u9FFF]*[\p{L}\p{N}&&[^\u0E00-\u0EFF\u3040-\u9FFF]]\s*$"
#: Phrases of notices and menus; they count only in lines of up to 25 words.
BOILERPLATE = (
    r"(?i)\b(we use cookies|accept (all )?cookies|cookie (policy|settings)|privacy policy|terms of (use|service)"
    r"|all rights reserved|enable javascript|sign up for our newsletter|subscribe to our|skip to (main )?content"
    r"|share (this )?on (facebook|twitter)|click here to)\b"
)


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among the few ``chars``.  Plain
    replacements scan bytes, far faster than a pattern or ``translate``."""
    return F.length(text) - F.length(reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), chars, text))


def line_passes(line: Column) -> Column:
    """Whether a line holds running text.  Blank lines pass."""
    words, separators = count_chars(line, " ") + 1, count_chars(line, SEPARATORS)
    few = count_chars(line, MARK_CHARS) * WORDS_PER_MARK <= 2 * words  # a mark has two characters at least
    return ((few | (F.regexp_count(line, F.lit(MARKS)) * WORDS_PER_MARK <= words))
            & ((separators < 3) | (separators * WORDS_PER_MARK <= words))
            & ~((words <= 25) & line.rlike(BOILERPLATE)))


def in_menu(brief: str, i: Column) -> Column:
    """Whether line ``i`` is one of ``MENU_LINES`` brief lines in a row."""
    at = lambda k: F.coalesce(F.get(brief, i + k), F.lit(False))
    rows = [reduce(Column.__and__, [at(k) for k in range(first, first + MENU_LINES) if k]) for first in range(1 - MENU_LINES, 1)]
    return at(0) & reduce(Column.__or__, rows)


def apply_quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Judge every row of ``docs``: id, counts, verdicts and ``clean_text``.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words inside
    three-word runs that occur twice or more), base_failed (under 50 words, or
    over half of them repeated), n_lines_removed, n_chars_lost, and kept:
    neither base_failed nor more than 30 percent of the text lost with its
    failing lines.  ``clean_text`` is the text without those lines.  A null
    text has no words and stays null.
    """
    text = F.coalesce("text", F.lit(""))
    shifted = lambda c, by: F.slice(c, by + 1, F.greatest(F.size("hashes") - 2, F.lit(0)))
    runs = F.zip_with(F.zip_with(shifted("hashes", 0), shifted("hashes", 1), lambda a, b: F.xxhash64(a, b)),
                      shifted("hashes", 2), lambda ab, c: F.xxhash64(ab, c))
    beside = lambda i: F.get("placed", i)["k"]
    found = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .withColumn("lines", F.split(text, "\n"))
        .withColumn("words", words_of(F.col("text")))
        .withColumns({"hashes": F.transform("words", lambda w: F.xxhash64(w)), "n_words": F.size("words").cast("long")})
        .withColumn("runs", runs)
        # only texts that repeat a run need to know where
        .withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(
            F.transform("runs", lambda k, i: F.struct(k.alias("k"), i.alias("i"))))))
        .withColumn("repeated", F.sort_array(F.transform(
            F.filter("placed", lambda x, i: F.coalesce(x["k"] == beside(i - 1), F.lit(False)) | F.coalesce(x["k"] == beside(i + 1), F.lit(False))),
            lambda x: x["i"])))
        .withColumn("solid", F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("brief", F.transform("lines", lambda x: (F.length(x) <= MENU_CHARS) & x.rlike(MENU_ITEM)))
        # most texts have no menu; theirs need no second look
        .withColumn("brief", F.when(F.size(F.filter("brief", lambda b: b)) >= MENU_LINES, F.col("brief")))
        .withColumn("good", F.when(F.col("brief").isNull(), F.filter("lines", line_passes)).otherwise(
            F.filter("lines", lambda x, i: ~in_menu("brief", i) & line_passes(x))))
    )
    steps = F.zip_with("repeated", F.slice("repeated", 2, F.greatest(F.size("repeated"), F.lit(0))),
                       lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    found = found.select(
        F.col("id").alias(id_column), "n_words",
        (F.length(text) - count_chars(text, " \t\n\x0b\f\r")).cast("long").alias("word_chars"),
        count_chars(text, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("solid") - F.size(F.array_distinct("solid"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(steps, F.lit(0), lambda total, x: total + x), F.lit(0)).cast("long").alias("n_repeat_words"),
        (F.size("lines") - F.size("good")).alias("n_lines_removed"),
        F.length(text).alias("n_chars"),
        F.when(F.col("text").isNotNull(), F.array_join("good", "\n")).alias("clean_text"),
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost = F.col("n_chars") - F.coalesce(F.length("clean_text"), F.lit(0))
    # a filter on a verdict must not be rewritten in terms of the text: it would repeat all steps above for each word
    base_failed = base_failed & (F.monotonically_increasing_id() >= 0)
    return found.select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & (F.monotonically_increasing_id() >= 0) & (100 * lost <= MAX_LOST_PERCENT * F.col("n_chars"))).alias("kept"),
        "n_lines_removed", lost.alias("n_chars_lost"), "clean_text")


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document."""
    return apply_quality_rules(read_table(spark, root, "documents")).drop("clean_text")
