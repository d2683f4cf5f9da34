"""Finding personal data: strict patterns, and further spans chosen by boosted trees.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers; what they find always
stays. Beside them, loose generators propose every span that could be one, several kinds for the
same span included. Gradient-boosted trees judge these candidates by their format and by the words
before them. Their good examples are strict spans rewritten without the marks that the patterns insist
on, such as a leading plus sign; their bad ones are candidates that cannot be of their kind, by a
check digit, a length or because they are something else. Candidates that merely lack a mark are
no examples, so however common they are, they count against nothing. Every example counts, in the
trees and in the threshold of its kind. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripspark.session import materialize, scratch_path

KINDS = ("email", "ip", "card", "phone")

# The strict patterns. Runs are possessive, and a match starts where a run starts or where the last
# match ended, which finds the same spans as the plain patterns without trying a run's every suffix.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
FOUR_BYTES = rf"^{BYTE}(?:\.{BYTE}){{3}}$"

# The loose generators: addresses with spelled-out signs, and runs of at least seven digits.
LOOSE = {
    "address": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
    "number": r"[+(]?[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+",
}
PROPOSED = (("address", "email"), ("number", "ip"), ("number", "card"), ("number", "phone"))
CUES = {
    "email": r"(?i)(?:mail|contact|write|@)\W*$",
    "ip": r"(?i)(?:\bip|host|server|address)\W*$",
    "card": r"(?i)(?:card|visa|credit|account)\W*$",
    "phone": r"(?i)(?:phone|tel|call|fax|mobile)\W*$",
}
FEATURES = ("is_ip", "is_card", "is_phone", "digits", "length", "breaks", "dots", "brackets", "checksum", "bytes", "cue")
CONTEXT = 20
# The parts of the examples; those of each part are judged by trees that learned from the others.
FOLDS = 2
THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9, 0.95)
PRECISION = 0.98

SPAN = "struct<start:int,end:int,found:string,before:string>"


def spans(text: Column, pattern: str) -> Column:
    """All matches of a Java pattern: start and end in code points (end exclusive), the match and the text before it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"), F.right(pair["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("found")))
    walked = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)
    return F.when(F.size(found) > 0, walked["spans"]).otherwise(none)


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    reversed_digits = F.split(F.reverse(number), "")
    values = F.transform(reversed_digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def strict_spans(text: Column, kind: str) -> Column:
    """What the strict pattern of a kind finds, without the matches that fail its check."""
    checks = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["found"].rlike(FOUR_BYTES),
        "card": lambda s: F.when(F.length(digits(s["found"])).between(13, 19), luhn(digits(s["found"]))).otherwise(False),
        "phone": lambda s: F.length(digits(s["found"])).between(9, 15),
    }
    return F.filter(spans(text, PATTERNS[kind]), checks[kind])


def of_kind(found: Column, kind: str, *fields: str) -> Column:
    """Spans with the number of their kind and the named fields only."""
    number = F.lit(KINDS.index(kind)).alias("kind")
    return F.transform(found, lambda span: F.struct(number, *(span[name].alias(name) for name in fields)))


def candidates(text: Column) -> Column:
    """Every span of the loose generators with each kind that it may be."""
    proposed = {name: spans(text, pattern) for name, pattern in LOOSE.items()}
    return F.concat(*(of_kind(proposed[name], kind, "start", "end", "found", "before") for name, kind in PROPOSED))


def unmarked(found: Column) -> dict[str, tuple[Column, ...]]:
    """For each kind, how a strict span may be written without its marks."""
    dots = F.regexp_replace(found, r"\.(?=[^@]*$)", " (dot) ")
    spelled = F.regexp_replace(dots, "@", " (at) ")
    local = F.regexp_replace(found, r"^\+[0-9]{1,3}[\x20.-]+", "")
    return {
        "email": (spelled, F.regexp_replace(spelled, " ", "")),
        "ip": (found,),
        "card": (found, F.regexp_replace(found, r"[\x20-]", ".")),
        "phone": (F.regexp_replace(found, r"^\+", ""), F.regexp_replace(local, r"^\+", "")),
    }


def by_kind(values: dict[str, Column]) -> Column:
    """The value for the kind of each candidate."""
    return F.coalesce(*(F.when(F.col("kind") == KINDS.index(kind), value) for kind, value in values.items()))


def possible(found: Column) -> Column:
    """Whether a candidate can be of its kind, marks aside. Digits that go on from a word are part of a code."""
    number = digits(found)
    alone = ~F.col("before").rlike("[A-Za-z0-9]$")
    return by_kind({
        "email": found.rlike("[A-Za-z]{2}$"),
        "ip": alone & found.rlike(FOUR_BYTES),
        "card": alone & F.when(F.length(number).between(13, 19), luhn(number)).otherwise(False),
        "phone": alone & F.length(number).between(9, 15),
    })


def examples(found: DataFrame) -> DataFrame:
    """Candidates to learn from, with a ``label``: rewritten strict spans (1) and what cannot be of its kind (0)."""
    ways = by_kind({kind: F.array(*ways) for kind, ways in unmarked(F.col("found")).items()})
    good = found.where("strict").withColumn("found", F.explode(ways)).where(possible(F.col("found")))
    bad = found.where(~F.col("strict") & (F.col("taken") | ~possible(F.col("found"))))
    return good.withColumn("label", F.lit(1.0)).unionByName(bad.withColumn("label", F.lit(0.0)))


def described(found: DataFrame) -> DataFrame:
    """Adds the features of candidates (kind, found, before)."""
    number = digits(F.col("found"))
    cue = F.lit(False)
    for kind, pattern in CUES.items():
        cue = F.when(F.col("kind") == KINDS.index(kind), F.col("before").rlike(pattern)).otherwise(cue)
    values = {
        "is_ip": F.col("kind") == KINDS.index("ip"),
        "is_card": F.col("kind") == KINDS.index("card"),
        "is_phone": F.col("kind") == KINDS.index("phone"),
        "digits": F.length(number),
        "length": F.length("found"),
        "breaks": F.regexp_count("found", F.lit(r"[\x20-]")),
        "dots": F.regexp_count("found", F.lit(r"\.")),
        "brackets": F.regexp_count("found", F.lit(r"[()]")),
        "checksum": F.when(F.length(number).between(13, 19), luhn(number)).otherwise(False),
        "bytes": F.col("found").rlike(FOUR_BYTES),
        "cue": cue,
    }
    return found.withColumns({name: value.cast("double") for name, value in values.items()})


def least_chances(known: DataFrame) -> dict[int, float]:
    """For each kind, the lowest threshold at which its examples are accepted with enough precision, if any is."""
    judged = [trees(known.where(F.col("fold") != i)).transform(known.where(F.col("fold") == i)) for i in range(FOLDS)]
    scored = reduce(DataFrame.unionByName, judged).select("kind", "label", "weight", vector_to_array("probability")[1].alias("chance"))

    def precision(t: float) -> Column:
        accepted = F.when(F.col("chance") >= t, F.col("weight"))
        return F.sum(accepted * F.col("label")) / F.sum(accepted)

    precise = scored.groupBy("kind").agg(*(precision(t).alias(str(i)) for i, t in enumerate(THRESHOLDS))).collect()
    least = {row["kind"]: next((t for i, t in enumerate(THRESHOLDS) if (row[str(i)] or 0) >= PRECISION), None) for row in precise}
    return {kind: t for kind, t in least.items() if t is not None}


def trees(known: DataFrame) -> GBTClassificationModel:
    return GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=1, weightCol="weight").fit(known)


def chosen(found: DataFrame) -> DataFrame:
    """The candidates ``(row, kind, start, end)`` that the trees accept and no strict span overlaps.

    ``found`` has the candidates with ``strict`` (a strict span of this kind overlaps) and
    ``taken`` (one of any kind does). Without both good and bad examples in each fold, nothing is accepted.
    """
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    fold = F.pmod(F.xxhash64("row", "start", "kind"), F.lit(FOLDS)).alias("fold")
    # Examples with the same features are one row, as heavy as they are many.
    known = described(examples(found)).groupBy(*FEATURES, "kind", "label", fold).agg(F.count("*").cast("double").alias("weight"))
    known = assembler.transform(known).select("features", "kind", "label", "fold", "weight")
    known = materialize(known, scratch_path(found.sparkSession, "candidates"))
    nothing = found.select("row", "kind", "start", "end").limit(0)
    if known.select("fold", "label").distinct().count() < 2 * FOLDS:
        return nothing
    accepted = [(F.col("kind") == kind) & (F.col("chance") >= t) for kind, t in least_chances(known).items()]
    if not accepted:
        return nothing
    open_ones = found.where(~F.col("taken") & possible(F.col("found")))
    new = trees(known).transform(assembler.transform(described(open_ones))).withColumn("chance", vector_to_array("probability")[1])
    best = new.where(reduce(Column.__or__, accepted)).groupBy("row", "start", "end").agg(F.max(F.struct("chance", "kind")).alias("best"))
    return best.select("row", F.col("best.kind").alias("kind"), "start", "end")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, strict, added)`` for each row of ``docs``: spans as arrays of ``(kind, start, end)``.

    ``kind`` is an index into ``KINDS``, so that spans sort by kind and place; places count code points
    and ends are exclusive. ``added`` never overlaps ``strict``. Null texts count as empty. Repeated
    rows and null ids are rows of their own; other columns are not read. An empty table gives an empty result.
    """
    work = scratch_path(docs.sparkSession, "personal-data")
    text = F.coalesce(F.col("text"), F.lit(""))
    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    strict = F.concat(*(of_kind(strict_spans(text, kind), kind, "start", "end") for kind in KINDS))
    rows = materialize(read.select("row", "doc_id", strict.alias("strict"), candidates(text).alias("candidates")), work)

    found = rows.where(F.size("candidates") > 0).select("row", F.col("strict").alias("known"), F.inline("candidates")).alias("candidate")
    overlaps = "s.start < candidate.end and s.end > candidate.start"
    found = found.select(
        "row", "kind", "start", "end", "found", "before",
        F.expr(f"exists(known, s -> s.kind = candidate.kind and {overlaps})").alias("strict"),
        F.expr(f"exists(known, s -> {overlaps})").alias("taken"),
    )
    added = chosen(found).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("added"))
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return rows.join(added, "row", "left").select("doc_id", "strict", F.coalesce("added", none).alias("added"))
