"""Toxicity of texts by a weighted finite-state pattern grammar.

Words become symbols: insult, threat, target, negation, report. Two small transducers read them
clause by clause. The first carries scope: after a negation or a reporting verb, an insult or a
threat is marked as denied or reported. The second matches patterns: a bare insult, an insult or a
threat with a target beside it, and their denied and reported forms. Their composition is one
transducer that gives each clause weighted pattern matches; the weight is that of the word. A text's
score is a logistic function of its pattern weights, so an isolated word counts by the clause it
stands in.

The insult and threat lexicon starts from the seed words below and grows by word stems learned from
labelled texts, as do the weights of the patterns.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripspark.llm.bloom import maybe_in
from tripspark.session import materialize, scratch_path

TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
CLAUSE_ENDS = frozenset(".!?;:\n")

# Seed words in English, German, French and Spanish; a trailing * stands for any ending.
INSULTS = "idiot* moron* stupid* pathetic worthless scum trash loser* disgusting clown* dumm* abschaum connard* imbécile* estúpid* imbécil*".split()
THREATS = "kill* hurt* destroy* töten umbringen tuer détruire matar* destruir*".split()
TARGETS = "you your yourself he she they him her them these those du dich dein* ihr euch sie tu toi vous ils elles tú te usted* ellos ellas".split()
NEGATIONS = "not no never neither nor nicht kein* nie niemals pas jamais aucun* nunca jamás ningun*".split()
REPORTS = "said says quoted quote wrote called reported alleged sagte schrieb zitiert dit écrit selon dijo escribió según".split()

INSULT, THREAT, TARGET, NEGATION, REPORT, END = "insult", "threat", "target", "negation", "report", "end"
PATTERNS = ("insult", "threat", "targeted_insult", "targeted_threat", "denied", "reported")

Transducer = dict[tuple[str, str], tuple[str, str | None]]

# (state, symbol) -> (next state, output). A symbol without an entry keeps the state and passes unchanged.
SCOPE: Transducer = {
    ("plain", NEGATION): ("denying", None),
    ("plain", REPORT): ("reporting", None),
    ("denying", REPORT): ("reporting", None),
    ("denying", INSULT): ("plain", "denied"),
    ("denying", THREAT): ("plain", "denied"),
    ("reporting", INSULT): ("reporting", "reported"),
    ("reporting", THREAT): ("reporting", "reported"),
    ("denying", END): ("plain", END),
    ("reporting", END): ("plain", END),
}
MATCH: Transducer = {
    ("open", TARGET): ("aimed", None),
    ("aimed", INSULT): ("aimed", "targeted_insult"),
    ("aimed", THREAT): ("aimed", "targeted_threat"),
    ("aimed", END): ("open", None),
    ("open", END): ("open", None),
}


def compose(first: Transducer, second: Transducer, symbols: tuple[str, ...]) -> dict[tuple[tuple[str, str], str], tuple[tuple[str, str], str | None]]:
    """The transducer that feeds the output of ``first`` to ``second``; its states are pairs of theirs."""
    ends = {s for s, _ in first} | {s for s, _ in first.values()}, {s for s, _ in second} | {s for s, _ in second.values()}
    table = {}
    for a in ends[0]:
        for b in ends[1]:
            for symbol in symbols:
                next_a, between = first.get((a, symbol), (a, symbol))
                next_b, out = (b, None) if between is None else second.get((b, between), (b, between))
                table[(a, b), symbol] = (next_a, next_b), out
    return table


GRAMMAR = compose(SCOPE, MATCH, (INSULT, THREAT, TARGET, NEGATION, REPORT, END))
START = ("plain", "open")


@dataclass
class Lexicon:
    """Symbols and weights of words: whole words, and stems that match any ending."""

    words: dict[str, tuple[str, float]] = field(default_factory=dict)
    stems: dict[str, tuple[str, float]] = field(default_factory=dict)

    @classmethod
    def seeded(cls) -> Lexicon:
        lexicon = cls()
        for symbol, entries in ((REPORT, REPORTS), (NEGATION, NEGATIONS), (TARGET, TARGETS), (THREAT, THREATS), (INSULT, INSULTS)):
            for entry in entries:
                lexicon.add(entry, symbol, 1.0)
        return lexicon

    def add(self, entry: str, symbol: str, weight: float) -> None:
        (self.stems if entry.endswith("*") else self.words)[entry.rstrip("*")] = (symbol, weight)

    def strengthen(self, learned: dict[str, float]) -> None:
        """Gives each insult and threat at least the weight of the learned stems that it begins with."""
        for entries in (self.words, self.stems):
            for entry, (symbol, weight) in entries.items():
                if symbol in (INSULT, THREAT):
                    entries[entry] = symbol, max(weight, *(learned.get(entry[:n], 0.0) for n in range(SHORTEST_STEM, LONGEST_STEM + 1)))

    def find(self, word: str) -> tuple[str, float] | None:
        """The word's own entry, or that of its longest stem."""
        if word in self.words:
            return self.words[word]
        return next((self.stems[word[:n]] for n in range(len(word), 2, -1) if word[:n] in self.stems), None)


class Matcher(dict):
    """Sums the weights of matched patterns in texts; as a dict it remembers the symbols of words."""

    def __init__(self, lexicon: Lexicon):
        super().__init__({c: (END, 0.0) for c in CLAUSE_ENDS})
        self.lexicon = lexicon

    def __missing__(self, word: str) -> tuple[str, float] | None:
        if len(self) > 500_000:
            self.__init__(self.lexicon)
        self[word] = found = self.lexicon.find(word)
        return found

    def patterns(self, text: str | None) -> list[float]:
        """Per pattern of ``PATTERNS``, the logarithm of one plus the weight matched in the text."""
        total = dict.fromkeys(PATTERNS, 0.0)
        tokens = TOKEN.findall((text or "").lower())
        hits = {w for w in set(tokens) if (found := self[w]) and found[0] in (INSULT, THREAT)}
        if hits:
            state = START
            for symbol, weight in filter(None, map(self.__getitem__, tokens)):
                state, out = GRAMMAR[state, symbol]
                if out in total:
                    total[out] += weight
        return [math.log1p(x) for x in total.values()]


# Different labelled texts of each kind that fitting the pattern weights uses at most.
SAMPLE = 2500
SHORTEST_STEM, LONGEST_STEM = 4, 8
LEAST_TEXTS = 3
# A stem's log-odds for toxic texts, less twice their standard error, must exceed this.
LEAST_EVIDENCE = 1.8
# The strongest stems that a model holds at most; they travel to every task.
MOST_STEMS = 50_000


def _stems(texts: DataFrame) -> DataFrame:
    """A row for each different stem of each text."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{%d,}" % SHORTEST_STEM), F.lit(0)))
    stems = F.expr(f"array_distinct(flatten(transform(words, w -> transform(sequence({SHORTEST_STEM}, least({LONGEST_STEM}, length(w))), n -> left(w, n)))))")
    return texts.select(words.alias("words")).select(F.explode(stems).alias("stem"))


def _texts_of(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The texts of the stored rows ``known (doc_id, print)``; few others are shuffled on the way."""
    return maybe_in(texts, "doc_id", known).join(known.select("doc_id", "print"), ["doc_id", "print"])


def learned_stems(texts: DataFrame, known: DataFrame, bad: int, good: int, work: str) -> list[tuple[str, float]]:
    """Word stems that mark toxic texts, with weights.

    ``known (doc_id, print, toxic)`` names ``bad`` toxic and ``good`` other texts. Only toxic texts are looked up
    exactly; their stems are then counted where all labelled texts lie. A Bloom filter tells these
    apart, so that a few unlabelled texts may count among the good ones. Of stems that extend one
    another, the shorter one is enough unless the longer is clearly stronger.
    """
    toxic = materialize(known.where("toxic = 1"), f"{work}/toxic")
    in_bad = _stems(_texts_of(texts, toxic)).groupBy("stem").agg(F.count("*").alias("bad")).where(F.col("bad") >= LEAST_TEXTS)
    in_bad = materialize(in_bad, f"{work}/toxic-stems")
    in_all = maybe_in(_stems(maybe_in(texts, "doc_id", known)), "stem", in_bad).groupBy("stem").agg(F.count("*").alias("n"))
    t, c = F.col("bad") + 0.5, F.greatest(F.col("n") - F.col("bad"), F.lit(0)) + 0.5
    odds = F.log(t / (bad + 1)) - F.log(c / (good + 1))
    strong = in_bad.join(in_all, "stem").select("stem", (odds - 2 * F.sqrt(1 / t + 1 / c)).alias("evidence")).where(F.col("evidence") > LEAST_EVIDENCE)
    kept: dict[str, float] = {}
    for row in sorted(strong.orderBy(F.desc("evidence"), "stem").limit(MOST_STEMS).collect(), key=lambda r: len(r["stem"])):
        shorter = max((kept[row["stem"][:n]] for n in range(SHORTEST_STEM, len(row["stem"])) if row["stem"][:n] in kept), default=0.0)
        if row["evidence"] > shorter + 1:
            kept[row["stem"]] = row["evidence"]
    return list(kept.items())


@dataclass
class Model:
    lexicon: Lexicon
    weights: list[float]
    bias: float


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """A model learned from texts whose ids have labels 0 or 1; without both kinds it keeps the seed lexicon.

    Texts that are equal count once. Words are learned from all texts, so that more of them reveal
    rarer words. The weights of patterns are fitted on at most ``SAMPLE`` texts of each kind. A learned
    stem that the lexicon knows as a threat stays one. Null texts, ids and labels teach nothing.
    """
    work = scratch_path(docs.sparkSession, "toxicity")
    lexicon = Lexicon.seeded()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("print")).where("text is not null")
    marks = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    # Only ids and digests meet the labels.
    first = texts.select("doc_id", "print").join(marks, "doc_id").groupBy("print").agg(F.min(F.struct("doc_id", "toxic")).alias("first"))
    known = materialize(first.select("first.*", "print"), f"{work}/known")
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return Model(lexicon, [1.0, 1.0, 1.5, 1.5, 0.3, 0.3], -1.5)
    learned = dict(learned_stems(texts, known, counts[1], counts[0], work))
    for stem, weight in learned.items():
        seeded = lexicon.find(stem)
        lexicon.add(stem + "*", THREAT if seeded and seeded[0] == THREAT else INSULT, weight)
    lexicon.strengthen(learned)
    drawn = known.where("toxic = 1").orderBy("print").limit(SAMPLE).unionByName(known.where("toxic = 0").orderBy("print").limit(SAMPLE))
    sample = materialize(texts.join(F.broadcast(drawn), ["doc_id", "print"]), f"{work}/sample")
    # The sample has more toxic texts than the corpus; weights restore their share.
    weight = F.when(F.col("toxic") == 1, max(1.0, counts[1] / SAMPLE)).otherwise(max(1.0, counts[0] / SAMPLE))
    matched = sample.select("toxic", array_to_vector(pattern_weights(lexicon, F.col("text"))).alias("features"), weight.alias("weight"))
    fitted = LogisticRegression(labelCol="toxic", weightCol="weight", regParam=0.001, standardization=False).fit(matched)
    return Model(lexicon, fitted.coefficients.toArray().tolist(), fitted.intercept)


def pattern_weights(lexicon: Lexicon, text: Column) -> Column:
    """The pattern weights (array of double, see ``Matcher.patterns``) of a string column."""

    @F.pandas_udf("array<double>")
    def matched(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(lexicon)
        for texts in batches:
            yield texts.map(matcher.patterns)

    return matched(text)


def toxicity(model: Model, text: Column) -> Column:
    """A score from 0 to 1 for a string column; null and empty texts get the score of a text without matches."""
    weights = F.array(*map(F.lit, model.weights))
    total = F.aggregate(F.zip_with(pattern_weights(model.lexicon, text), weights, lambda x, w: x * w), F.lit(float(model.bias)), lambda a, b: a + b)
    return 1 / (1 + F.exp(-total))
