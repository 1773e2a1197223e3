"""Quality rules for documents, as DataFrame expressions only.

Some rules look at one text: its words, symbols, repeated lines and repeated phrases.  The other
compares documents: a line that many documents of a host have is page furniture, and a document
that has little else is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.session import saved

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"
PHRASE_WORDS = 8


def words_of(text: Column | str) -> Column:
    """Everything between ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def phrase_hashes(words: str, size: int = PHRASE_WORDS) -> Column:
    """A hash of every run of ``size`` words, in order, from an array of the words' hashes."""
    runs = F.transform(words, lambda word, at: F.xxhash64(word, *(F.get(words, at + k) for k in range(1, size))))
    return F.slice(runs, 1, F.greatest(F.size(words) - size + 1, F.lit(0)))


def _with_next(ordered: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Join every element with the one after it; the last one with null."""
    return F.zip_with(ordered, F.slice(ordered, 2, F.greatest(F.size(ordered) - 1, F.lit(0))), join)


def words_in_repeated_phrases(phrases: str, size: int = PHRASE_WORDS) -> Column:
    """How many words lie in phrases that occur twice or more, the first occurrence included."""
    ordered = F.sort_array(F.transform(phrases, lambda phrase, at: F.struct(phrase.alias("phrase"), at.alias("at"))))
    pairs = _with_next(ordered, lambda a, b: F.when(a["phrase"] == b["phrase"], F.array(a["at"], b["at"])))
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda pair: pair.isNotNull()))))
    covered = _with_next(places, lambda a, b: F.least(F.coalesce(b - a, F.lit(size)), F.lit(size)))
    total = F.aggregate(covered, F.lit(0), lambda sofar, more: sofar + more)
    return F.when(F.size(F.array_distinct(phrases)) < F.size(phrases), total).otherwise(0)


def text_rules(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Measures of each text by itself: ``doc_id`` and the columns below, all long but the last.

    ``n_words``, ``word_chars`` (their code points), ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words`` (words in phrases of eight words that the text
    repeats) and ``base_failed``: fewer than 20 words, or over 30 % of them in repeated phrases.  A
    null text has no words.  With ``with_text`` the text comes along.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    split = docs.select("doc_id", "text", words_of(text).alias("words"))
    counted = split.select(
        "doc_id",
        *(["text"] if with_text else []),
        F.transform("words", lambda word: F.xxhash64(word)).alias("words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size(F.split(text, SYMBOL)) - 1).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    phrased = counted.select(
        "doc_id",
        *(["text"] if with_text else []),
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        phrase_hashes("words").alias("phrases"),
    )
    rules = phrased.select("*", words_in_repeated_phrases("phrases").cast("long").alias("n_repeat_words")).drop("phrases")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rules.withColumn("base_failed", failed)


def without_lines(text: Column | str, hashes: Column | str) -> Column:
    """A text without the lines whose hashes, as in ``normalised_lines``, are given; null hashes mean none."""
    text = F.col(text) if isinstance(text, str) else text

    def stays(line: Column) -> Column:
        return ~F.exists(F.transform(normalised_lines(line), lambda one: one["line"]), lambda one: F.array_contains(hashes, one))

    return F.when(F.isnull(hashes), text).otherwise(F.array_join(F.filter(F.split(text, "\n"), stays), "\n"))


def normalised_lines(text: Column | str) -> Column:
    """Hash and number of words of each line that has words; case, spacing and digits don't matter."""
    plain = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), "[0-9]+", "0"))
    lines = F.filter(F.transform(F.split(plain, "\n"), words_of), lambda words: F.size(words) > 0)
    return F.transform(lines, lambda words: F.struct(F.xxhash64(words).alias("line"), F.size(words).alias("words")))


def common_words(docs: DataFrame, host: str, few_documents: int, host_share: float = 0.01, most_documents: int = 100) -> DataFrame:
    """Per document, the words in lines that too many documents of its host have, and the lines' hashes.

    That is more than ``host_share`` of the host's documents, but at least ``few_documents`` are
    allowed, and never more than ``most_documents``, however large the host.  The document of the
    least id keeps such a line, so no line is lost altogether.  Documents without common lines, or
    without a host, have no row.
    """
    lines = saved(docs.select("doc_id", F.col(host).alias("host"), normalised_lines("text").alias("lines")), "lines")
    allowed = F.greatest(F.lit(few_documents), host_share * F.count("*"))
    limits = lines.groupBy("host").agg(F.least(F.lit(most_documents), allowed).alias("limit"))
    own = lines.select("doc_id", "host", F.explode(F.array_distinct(F.transform("lines", lambda line: line["line"]))).alias("line"))
    spread = own.groupBy("host", "line").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first"))
    spread = spread.where(F.col("documents") > min(few_documents, most_documents)).join(limits, "host").where("documents > limit").drop("limit")
    found = lines.select("doc_id", "host", F.inline("lines")).join(spread, ["host", "line"]).where(F.col("doc_id") != F.col("first"))
    return found.groupBy("doc_id").agg(F.sum("words").alias("common_words"), F.collect_set("line").alias("common_lines"))


def judge_documents(docs: DataFrame, host: str = "source", most_documents: int = 100, least_own_share: float = 0.3, few_documents: int = 5, host_share: float = 0.01) -> DataFrame:
    """All rules for every document; ``docs`` needs ``doc_id``, ``text`` and the column of its host.

    To the measures of ``text_rules`` this adds ``common_words``, the words in lines that too many
    documents of the host have (see the function of that name), and ``kept``: no failure by itself, and at
    least ``least_own_share`` of its words left.  ``text`` is the text without those lines.
    """
    rules = text_rules(docs, with_text=True).join(common_words(docs, host, few_documents, host_share, most_documents), "doc_id", "left").fillna(0, ["common_words"])
    depleted = F.col("n_words") - F.col("common_words") < least_own_share * F.col("n_words")
    judged = rules.withColumn("kept", ~F.col("base_failed") & ~depleted)
    return judged.withColumn("text", without_lines("text", "common_lines")).drop("common_lines")
