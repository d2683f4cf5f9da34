"""Language of texts by a linear-chain conditional random field over words.

Each word is scored for every language by its character n-grams (those at the word's ends serve as
affixes) and by itself as a lexicon entry; learned transitions tie neighbouring words together.
Forward-backward gives each word's language probabilities, so code-switched texts are labelled word
by word; a document's language is the one with the largest share of its words.

The field is trained on a bounded sample of labelled texts, in parallel: every task fits its own
share of the sample and the weights are averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripspark.llm.shingles import mixed_bits

WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
LONGEST_GRAM = 4
FEATURES = 1 << 17
# Different labelled texts that the training uses at most, on average, of each language; smaller corpora are used whole.
SAMPLE = 1000
TASKS = 4
# Words of one chain; longer texts are several chains.
CHAIN = 128
# Words between two switches of language in the spliced training chains.
RUN = 16
TEXTS_AT_ONCE = 400


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, one word after the other, and where each word's features start."""
    marked = [f"\2{w}\3" for w in words]
    length = np.array([len(w) for w in marked], np.int64)
    code = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), length)
    left = np.repeat(np.cumsum(length), length) - np.arange(len(code))
    gram, found, whose = np.zeros(len(code), np.uint64), [], []
    for n in range(1, LONGEST_GRAM + 1):
        gram = mixed_bits(gram[: len(code) - n + 1] + code[n - 1 :])
        inside = left[: len(gram)] >= n
        found.append(gram[inside])
        whose.append(owner[: len(gram)][inside])
    found.append(pd.util.hash_array(np.array(words, object)))
    whose.append(np.arange(len(words)))
    whose = np.concatenate(whose)
    order = np.argsort(whose, kind="stable")
    number = (np.concatenate(found)[order] % np.uint64(FEATURES)).astype(np.int64)
    return number, np.searchsorted(whose[order], np.arange(len(words)))


def marginals(scores: np.ndarray, real: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains.

    ``scores`` is (chains, words, languages) and ``real`` marks words that exist, which come first in a
    chain. Returns each word's language probabilities, and the expected transitions summed over all chains.
    """
    emit = np.exp(scores - scores.max(2, keepdims=True))
    emit[~real] = 1.0
    step = np.exp(transitions)
    n, length, k = emit.shape
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        now = np.where(real[:, t, None], forward[:, t - 1] @ step * emit[:, t], forward[:, t - 1])
        forward[:, t] = now / now.sum(1, keepdims=True)
    moves = np.zeros((k, k))
    for t in range(length - 2, -1, -1):
        ahead = emit[:, t + 1] * backward[:, t + 1]
        pair = forward[:, t, :, None] * step * ahead[:, None, :]
        pair /= pair.sum((1, 2), keepdims=True)
        moves += pair[real[:, t + 1]].sum(0)
        before = np.where(real[:, t + 1, None], ahead @ step.T, backward[:, t + 1])
        backward[:, t] = before / before.sum(1, keepdims=True)
    both = forward * backward
    return both / both.sum(2, keepdims=True), moves


def in_chains(values: np.ndarray, owner: np.ndarray, fill: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """Values of each owner cut into chains of ``CHAIN``, padded with ``fill``, and the owner of each chain."""
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    starts = place % CHAIN == 0
    chain = np.cumsum(starts) - 1
    table = np.full((int(starts.sum()), CHAIN), fill, np.int64)
    table[chain, place % CHAIN] = values
    return table, owner[starts]


class Field:
    """Weights of features per language, and transitions between languages."""

    def __init__(self, languages: list[str], weights: np.ndarray | None = None, transitions: np.ndarray | None = None):
        self.languages = languages
        k = len(languages)
        self.weights = np.zeros((FEATURES, k), np.float32) if weights is None else weights
        self.transitions = np.zeros((k, k)) if transitions is None else transitions

    def scores(self, number: np.ndarray, start: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.weights[number], start, 0).astype(float)

    def label(self, texts: list[str | None]) -> np.ndarray:
        """The share of each text's words in each language; all 0 for texts without letters."""
        words = [WORD.findall((t or "").lower()) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(w) for w in words])
        share = np.zeros((len(texts), len(self.languages)))
        if not len(owner):
            return share
        code, distinct = pd.factorize(np.array([w for ws in words for w in ws], object))
        table, whose = in_chains(code, owner)
        found, _ = marginals(self.scores(*features(list(distinct)))[table], table >= 0, self.transitions)
        np.add.at(share, whose, np.where(table[..., None] >= 0, found, 0).sum(1))
        return share / np.maximum(share.sum(1, keepdims=True), 1e-300)

    def fit(self, texts: list[str], labels: np.ndarray, rate: float = 0.3, passes: int = 3, seed: int = 0) -> None:
        """Stochastic gradient ascent on the likelihood of chains spliced from runs of different texts."""
        runs = [(w[at : at + RUN], label) for text, label in zip(texts, labels, strict=True) for w in [WORD.findall(text.lower())] for at in range(0, len(w), RUN)]
        draw = np.random.default_rng(seed)
        seen, seen_moves = np.full(self.weights.shape, 1e-2, np.float32), np.full(self.transitions.shape, 1e-2)
        per_chain, at_once = CHAIN // RUN, 400
        for _ in range(passes):
            order = draw.permutation(len(runs))
            for first in range(0, len(order), at_once):
                part = [runs[i] for i in order[first : first + at_once]]
                words = [w for ws, _ in part for w in ws]
                truth = np.repeat([label for _, label in part], [len(ws) for ws, _ in part])
                chain = np.repeat(np.arange(len(part)) // per_chain, [len(ws) for ws, _ in part])
                code, distinct = pd.factorize(np.array(words, object))
                number, start = features(list(distinct))
                table, _ = in_chains(code, chain)
                gold, _ = in_chains(truth, chain)
                real = table >= 0
                found, moves = marginals(self.scores(number, start)[table], real, self.transitions)
                wrong = np.eye(len(self.languages))[gold[real]] - found[real]
                by_word = np.zeros((len(distinct), len(self.languages)))
                np.add.at(by_word, table[real], wrong)
                count = np.diff(np.append(start, len(number)))
                touched, place = np.unique(number, return_inverse=True)
                slope = np.zeros((len(touched), len(self.languages)), np.float32)
                np.add.at(slope, place, np.repeat(by_word, count, 0).astype(np.float32))
                seen[touched] += slope**2
                self.weights[touched] += rate * slope / np.sqrt(seen[touched])
                both = real[:, 1:]
                true_moves = np.zeros_like(moves)
                np.add.at(true_moves, (gold[:, :-1][both], gold[:, 1:][both]), 1)
                seen_moves += (true_moves - moves) ** 2
                self.transitions += rate * (true_moves - moves) / np.sqrt(seen_moves)


def train(texts: DataFrame, text_col: str = "text", label_col: str = "lang") -> Field:
    """A field learned from labelled ``texts``; null labels and texts without letters teach nothing.

    About ``SAMPLE`` different texts per language are drawn by a hash of the text; copies teach no more
    than one text does. The result has one column of weights per language, about half a megabyte each.
    """
    labelled = texts.select(F.col(text_col).alias("text"), F.col(label_col).alias("lang")).where("lang is not null and text is not null")
    counts = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    languages = sorted(counts)
    field = Field(languages)
    if not languages:
        return field
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, SAMPLE / counts[lang])))
    hashed = F.xxhash64("text")
    sample = labelled.where(F.pmod(hashed, F.lit(1_000_003)) / 1_000_003.0 < share[F.col("lang")]).dropDuplicates(["text", "lang"])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["text", "lang"], ignore_index=True)
        own = Field(languages)
        own.fit(group["text"].tolist(), group["lang"].map(languages.index).to_numpy())
        return pd.DataFrame({"words": [len(group)], "weights": [own.weights.tobytes()], "transitions": [own.transitions.tobytes()]})

    fitted = sample.withColumn("task", F.pmod(F.shiftright(hashed, 32), F.lit(TASKS))).groupBy("task").applyInPandas(fit, "words long, weights binary, transitions binary").collect()
    total = sum(row["words"] for row in fitted) or 1
    for row in fitted:
        field.weights += np.frombuffer(row["weights"], np.float32).reshape(field.weights.shape) * (row["words"] / total)
        field.transitions += np.frombuffer(row["transitions"]).reshape(field.transitions.shape) * (row["words"] / total)
    return field


def language(field: Field, text: Column) -> Column:
    """``(lang, score)`` of a string column: its main language and that language's share of the words.

    Null texts, texts without a letter, and all texts if the field knows no language, are ``und`` with score 0.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not field.languages:
        return nothing
    shared = SparkContext.getOrCreate().broadcast((field.languages, field.weights, field.transitions))

    @F.pandas_udf("lang string, score double")
    def labelled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Field(*shared.value)
        for texts in batches:
            shares = [np.zeros((0, len(known.languages)))]
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                shares.append(known.label(texts.iloc[at : at + TEXTS_AT_ONCE].tolist()))
            share = np.concatenate(shares)
            score = share.max(1, initial=0.0)
            best = [known.languages[i] if s > 0 else UNDETERMINED for i, s in zip(share.argmax(1), score, strict=True)]
            yield pd.DataFrame({"lang": best, "score": np.minimum(score, 1.0)})

    # Fractions, superscripts and Roman numerals look like words to the pattern above, but are no letters.
    return F.when(text.rlike(r"\p{L}"), labelled(text)).otherwise(nothing)

