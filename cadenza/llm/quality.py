"""Quality rules: clean a document line by line, then judge what is left.

Each line is tested on its own: menus (several separators), noise (as many
symbols or repeated marks as words) and boilerplate notices fail.  A document
is rejected if the failing lines hold too much of its text, if it has very
few words, or if too many of its words stand in repeated passages.  Everything is
computed from the row itself with built-in functions, so no data is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.corpus import read_documents

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SEPARATORS = "|»›•·"
BOILERPLATE = (
    r"(?i)all rights reserved|cookie (policy|settings)|uses cookies|privacy policy|terms of (use|service)"
    r"|click here|enable javascript|sign up for|log ?in to|subscribe to"
)
#: A notice is a short line; longer ones may mention the same words in running text.
NOTICE_CHARS = 200
LEAST_WORDS = 10
#: Words in a passage that counts as repeated, and the percentage of words that such passages may hold.
PASSAGE, MOST_REPEATED = 5, 20
#: Percentage of the characters that failing lines may hold.
MOST_REMOVED = 50


def words(text: Column) -> Column:
    """Words separated by ASCII white space; none for a text without any."""
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def count_of(text: Column, characters: str) -> Column:
    """How many characters of a text are one of these."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def bad_line(line: Column) -> Column:
    """Whether a line is a menu, noise or a boilerplate notice."""
    n_words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    marks = count_of(line, SYMBOLS) + F.regexp_count(line, F.lit("[!?]{2,}"))
    return (
        (count_of(line, SEPARATORS) >= 3)
        | ((marks >= 3) & (2 * marks >= n_words))
        | ((F.length(line) <= NOTICE_CHARS) & line.rlike(BOILERPLATE))
    )


def repeated_words(passages: Column, size: int) -> Column:
    """Words covered by passages that occur twice or more.

    ``passages`` holds a struct of ``hash`` and start ``at`` for each, sorted by both.
    """
    last = F.size(passages) - 1
    starts = F.array_sort(
        F.transform(
            F.filter(
                passages,
                lambda p, i: ((i > 0) & (p["hash"] == F.get(passages, i - 1)["hash"]))
                | ((i < last) & (p["hash"] == F.get(passages, i + 1)["hash"])),
            ),
            lambda p: p["at"],
        )
    )
    # Each passage adds the words up to the end of it that the one before didn't cover.
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-size).alias("at")),
        lambda a, at: F.struct((a["n"] + F.least(F.lit(size), at - a["at"])).alias("n"), at.alias("at")),
        lambda a: a["n"],
    )


def judge(df: DataFrame, text: str = "text") -> DataFrame:
    """Add counts, verdicts and the cleaned text to each row.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, cleaned``.  A null text counts as empty, and an empty one is rejected.  Rows are judged
    one by one, so repeated rows and null keys stay as they are.  Passages are
    compared by 64-bit hashes within a document.  Columns that have these names already are replaced.
    """
    df = df.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "cleaned")
    whole = F.coalesce(F.col(text), F.lit(""))
    found = df.withColumns({"__words": words(whole), "__lines": F.split(whole, "\n")})
    n = F.size("__words")
    found = found.withColumn(
        "__hashes",
        F.when(
            n > PASSAGE, F.transform(F.sequence(F.lit(1), n - (PASSAGE - 1)), lambda i: F.xxhash64(F.slice("__words", i, F.lit(PASSAGE))))
        ).otherwise(F.array().cast("array<bigint>")),
    )
    # Most documents repeat nothing, and only the others are sorted.
    found = found.withColumn(
        "__passages",
        F.when(
            F.size(F.array_distinct("__hashes")) < F.size("__hashes"),
            F.sort_array(F.transform("__hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ),
    )
    filled = F.filter("__lines", lambda line: F.length(F.btrim(line, F.lit(WHITE))) > 0)
    found = found.withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": count_of(whole, SYMBOLS).cast("long"),
        "__filled": filled,
        "n_repeat_words": F.when(F.col("__passages").isNull(), 0).otherwise(repeated_words(F.col("__passages"), PASSAGE)).cast("long"),
        "cleaned": F.array_join(F.filter("__lines", lambda line: ~bad_line(line)), "\n"),
    })
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    removed = F.length(whole) - F.length("cleaned")
    verdict = F.struct(
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("__filled") - F.size(F.array_distinct("__filled"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (100 * removed <= MOST_REMOVED * F.length(whole))).alias("kept"),
        "cleaned",
    )
    # A filter on the verdict stays above inline(); moved below it, it would compute every figure again.
    return found.select(*df.columns, F.inline(F.array(verdict)))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures and the verdict for every document."""
    return judge(read_documents(spark, root).select("doc_id", "text")).drop("text", "cleaned")
