"""Grouping spelling variants of words, by PartEnum signatures.

A word is seen as the set of its letters, each copy of a letter an element of its own. One inserted,
deleted or replaced letter changes at most two elements, so words that differ by one letter have
letter sets at a Hamming distance of two at most. Letters are dealt into eight parts, and a change
touches at most two of them: the word gets a signature for each choice of six parts, made of the
letters in these. Near words share at least one signature, whatever was changed. Words that share
one are compared exactly.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripspark.session import materialize, scratch_path

PARTS = 8
CHANGED_PARTS = 2
LEAST_LETTERS = 6
LEAST_COUNT = 5
# A word is a variant of another that occurs at least so many times as often.
RATIO = 5


def signatures(word: Column) -> Column:
    """An array of hashes, one for each choice of parts, of the word's letters in these parts."""
    letters = F.array_sort(F.split(word, ""))

    def in_part(part: int) -> Column:
        return F.array_join(F.filter(letters, lambda c: F.ascii(c) % PARTS == part), "")

    chosen = combinations(range(PARTS), PARTS - CHANGED_PARTS)
    return F.transform(
        F.array(F.struct(*(in_part(i).alias(f"p{i}") for i in range(PARTS)))),
        lambda p: F.array(*(F.xxhash64(F.lit(number), *(p[f"p{i}"] for i in kept)) for number, kept in enumerate(chosen))),
    )[0]


def near_words(counted: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all words of ``counted (word, n)`` that differ by exactly one code point."""
    signed = counted.select("word", "n", F.explode(signatures(F.col("word"))).alias("signature"))
    other = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "signature")
    close = (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    # Signatures take far more room than the stored words from which Spark estimates their size: never broadcast them.
    pairs = signed.join(other.hint("merge"), "signature").where(close).select("word", "n", "near", "near_n").distinct()
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def last_forms(links: DataFrame, work: str) -> DataFrame:
    """``(word, root)`` where following ``links (word, form)`` ends; each round doubles the steps taken."""
    roots = materialize(links.select("word", F.col("form").alias("root")), f"{work}/0")
    step = 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        step += 1
        moved = materialize(moved, f"{work}/{step}")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, word_col: str = "word") -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word with enough letters and occurrences.

    ``words`` has one row per occurrence; other columns are not read. ``n`` counts occurrences, and
    ``n_near`` the words that differ by one letter. ``form`` is the most frequent of these (ties: the
    first in code-point order) if it occurs at least ``RATIO`` times as often, else null; ``form_n`` is its
    count. ``root`` is where following forms ends: the word itself if it has none. Null words count
    nowhere, and an empty table gives an empty result.
    """
    work = scratch_path(words.sparkSession, "spelling")
    long_enough = words.select(F.col(f"`{word_col}`").alias("word")).where(F.char_length("word") >= LEAST_LETTERS)
    counted = materialize(long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT), f"{work}/words")
    best = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    named = counted.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    common = F.col("form_n") >= RATIO * F.col("n")
    named = materialize(named.withColumns({"form": F.when(common, F.col("form")), "form_n": F.when(common, F.col("form_n"))}), f"{work}/forms")
    roots = last_forms(named.where("form is not null").select("word", "form"), f"{work}/roots")
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
