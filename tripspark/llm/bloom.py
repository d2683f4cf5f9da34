"""A Bloom filter as a small table of 64-bit words, for thinning a large table before an exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripspark.llm.columns import unused

BITS_PER_KEY = 16
# Bounds the broadcast filter to 2 million words, about 64 MB in memory. With more keys than it can
# tell apart, more rows pass; none is ever lost.
MAX_WORDS = 1 << 21


def words_for(keys: int) -> int:
    """The filter's size, a power of two, for a number of keys."""
    words = 1
    while words * 64 < keys * BITS_PER_KEY and words < MAX_WORDS:
        words *= 2
    return words


def word_of(hashed: Column, words: int) -> Column:
    return F.pmod(hashed, F.lit(words))


def bits_of(hashed: Column) -> tuple[Column, Column]:
    """The two bits that a key sets in its word."""
    return F.shiftrightunsigned(hashed, 58).cast("int"), F.shiftrightunsigned(hashed, 52).bitwiseAND(63).cast("int")


def _filter(df: DataFrame, key: str, keys: DataFrame, how: str) -> tuple[DataFrame, Column]:
    """``df`` with the filter's words of the stored table ``keys``, and whether a row's key may be in it."""
    words = words_for(keys.count())
    word, bits = unused(df, "filter_word"), unused(df, "filter_bits")
    h = F.xxhash64(key)
    mask = F.array(*bits_of(h))
    one = F.expr("shiftleft(1L, bit)")
    table = keys.select(word_of(h, words).alias(word), F.explode(mask).alias("bit")).groupBy(word).agg(F.bit_or(one).alias(bits))
    first, second = bits_of(h)
    joined = df.withColumn(word, word_of(h, words)).join(F.broadcast(table), word, how)
    return joined, (F.getbit(bits, first) == 1) & (F.getbit(bits, second) == 1)


def maybe_in(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` may be in the stored table ``keys`` (same column); few others pass."""
    joined, maybe = _filter(df, key, keys, "inner")
    return joined.where(maybe).select(*(F.col(f"`{c}`") for c in df.columns))


def parted(df: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that ``maybe_in`` passes, and all others, those with a null key among them."""
    joined, maybe = _filter(df, key, keys, "left")
    columns = [F.col(f"`{c}`") for c in df.columns]
    maybe = F.col(f"`{key}`").isNotNull() & F.coalesce(maybe, F.lit(False))
    return joined.where(maybe).select(*columns), joined.where(~maybe).select(*columns)


def with_number(df: DataFrame, key: str, numbers: DataFrame, number: str) -> DataFrame:
    """``df`` with the number of its ``key`` in a new column ``number``, or null for the few keys that the filter cannot tell.

    The stored table ``numbers`` has these two columns: each key of ``df`` once, and a small int from 0 on.
    A filter of keys with their numbers is asked for every number; where it knows but one, that is the number.
    """
    keys, most = numbers.agg(F.count("*"), F.coalesce(F.max(number), F.lit(0))).first()
    words = words_for(keys)
    word, bits = unused(df, "filter_word"), unused(df, "filter_bits")
    of_key = word_of(F.xxhash64(key), words)
    table = numbers.select(of_key.alias(word), F.explode(F.array(*bits_of(F.xxhash64(key, number)))).alias("bit"))
    table = table.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias(bits))
    known = []
    for n in range(most + 1):
        first, second = bits_of(F.xxhash64(F.col(key), F.lit(n)))
        known.append(F.when((F.getbit(bits, first) == 1) & (F.getbit(bits, second) == 1), n))
    joined = df.withColumn(word, of_key).join(F.broadcast(table), word, "left")
    fits = F.array_compact(F.array(*known))
    return joined.withColumn(number, F.when(F.size(fits) == 1, F.get(fits, F.lit(0)))).drop(word, bits)
