"""Line-first cleaning of documents, in Spark's own expressions.

Lines of navigation, boilerplate and broken punctuation are removed first. A document is then
rejected when it has lost too much of its text that way, or when its words are too few or repeat
each other too much.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# Letters of scripts that set no blanks between words; about two of them make a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
SYMBOL = r"[#*$%&|<>]"
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5
MOST_LOST_PERCENT = 50

# Phrases of page furniture and licence notices.
BOILERPLATE = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "licensed under",
    "privacy policy",
    "sign up for",
    "subscribe to our",
    "terms of service",
    "terms of use",
)


def keeps_line(line: Column) -> Column:
    """Whether a line is text: none of the rules for navigation, boilerplate and punctuation fails.

    A line fails when over one in twenty of its characters is a symbol of markup or menus, when
    it doubles its exclamation or question marks three times, when it holds a boilerplate phrase, or
    when it is a label: under five words without any sentence punctuation of any script. In scripts
    without blanks, two letters count as a word.
    """
    menu = F.regexp_count(line, F.lit(SYMBOL)) * 20 > F.length(line)
    shouting = F.regexp_count(line, F.lit(r"[!?！？]{2,}")) >= 3
    boilerplate = F.lower(line).rlike("|".join(BOILERPLATE))
    short = (F.regexp_count(line, F.lit(WORD)) < 5) & (F.regexp_count(line, F.lit(UNSPACED)) < 10)
    label = short & ~line.rlike(r"[.,;:!?。、，；：！？．।॥؟،؛۔።]")
    return ~(menu | shouting | boilerplate | label)


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Replace ``words`` by ``n_repeat_words``: words in windows of five that occur twice or more.

    Windows are compared by 64-bit hashes. Sorted together with their positions, equal ones are
    neighbours; the positions, sorted again, tell how many words the repeated windows cover.
    """
    last = F.size("words") - WINDOW
    hashed = docs.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word))).withColumn(
        "windows",
        F.when(
            last >= 0,
            F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW)))),
        ),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    pairs = F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at")))
    paired = hashed.withColumn("pairs", F.when(repeats, F.sort_array(pairs)))

    def twice(pair: Column, i: Column) -> Column:
        before, after = (F.get("pairs", i + step)["window"] for step in (-1, 1))
        return F.coalesce(before == pair["window"], F.lit(False)) | F.coalesce(after == pair["window"], F.lit(False))

    starts = F.sort_array(F.transform(F.filter("pairs", twice), lambda pair: pair["at"]))
    placed = paired.withColumn("starts", starts)
    steps = F.zip_with(
        "starts", F.slice("starts", F.lit(2), F.size("starts")), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))
    )
    covered = F.when(F.col("starts").isNotNull(), F.aggregate(steps, F.lit(0), lambda total, step: total + step))
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "words", "hashes", "windows", "pairs", "starts"
    )


def clean_lines(docs: DataFrame) -> DataFrame:
    """Measures, cleaned text and verdict of every document row.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words``, ``base_failed``, ``clean_text`` (the lines
    kept) and ``kept``. Null texts are empty; documents without enough words fail.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumns(
        {"words": F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), "lines": F.split("text", "\n", -1)}
    )
    measured = split.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.regexp_count("text", F.lit(SYMBOL)).cast("long"),
            "written": F.filter("lines", lambda line: line.rlike(WORD)),
        }
    ).drop("text", "lines")
    repeated = _repeated_words(measured).withColumns(
        {
            "n_dup_lines": (F.size("written") - F.size(F.array_distinct("written"))).cast("long"),
            "clean_text": F.array_join(F.filter("written", keeps_line), "\n"),
        }
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    left = F.length(F.regexp_replace("clean_text", r"[\x20\x09-\x0D]+", ""))
    lost = 100 * left < (100 - MOST_LOST_PERCENT) * F.col("word_chars")
    return repeated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        "clean_text",
        (~failed & ~lost).alias("kept"),
    )
