"""Repairing the structure of conversations with the cheapest edits.

A sound conversation may open with a system turn, followed by pairs of a user's and an assistant's
turn. Each turn is kept, given another role or deleted, and empty turns may be inserted. Which edits
are cheapest is a shortest path over turns and four states (where in the pattern the conversation
stands). Costs to the end are computed backwards, but kept only at about the square root of all
turns; walking forward, the costs between two such checkpoints are computed once more, and the first
letter in order among the edits on a cheapest path is taken.

The search sees one character per turn. These characters are joined in blocks first and by
conversation then, so turns themselves are never gathered.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripspark.session import materialize, scratch_path

KEEP_BROKEN, REROLE, DELETE, INSERT = 5, 1, 2, 5
FAULTS = ("sound", "truncated", "duplicate", "blank")
NEVER = math.inf

# States: nothing yet, after a system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
LACKS = ["u", "u", "a", "u"]
AT_END = [0, NEVER, NEVER, 0]


def _moves(role: str, fault: str) -> list[list[tuple[int, int, str]]]:
    """For each state ``(cost, next state, edit)`` of a turn, in the order in which ties are decided."""
    moves = []
    for state in range(4):
        found = [(DELETE, state, "D")]
        if fault in "st":
            extra = KEEP_BROKEN if fault == "t" else 0
            if (state, role) in FOLLOWS:
                found.append((extra, FOLLOWS[state, role], "K"))
            found.append((REROLE + extra, FOLLOWS[state, LACKS[state]], LACKS[state].upper()))
        moves.append(found)
    return moves


# Roles other than system, user and assistant are "-"; a fault is named by its first letter.
MOVES = {role + fault: _moves(role, fault) for role in "sua-" for fault in "stdb"}


def _with_inserts(cost: list[float]) -> list[float]:
    user = min(cost[USER], INSERT + cost[ASSISTANT])
    return [min(cost[START], INSERT + user), min(cost[SYSTEM], INSERT + user), user, min(cost[ASSISTANT], INSERT + user)]


def _before(turn: str, cost: list[float]) -> list[float]:
    """The cheapest way to the end from before a turn, per state, given that from behind it."""
    return _with_inserts([min(c + cost[to] for c, to, _ in moves) for moves in MOVES[turn]])


def cheapest_edits(turns: list[str]) -> tuple[list[str], float]:
    """The edits at each turn, and their total cost.

    A turn is its role and fault, see ``MOVES``. Its edits are a letter for each empty turn inserted
    before it (``u`` or ``a``, the role) and one for the turn itself: ``D`` deleted, ``K`` kept, ``U`` or ``A``
    given the role of user or assistant. What is inserted at the end follows the last turn's letter.
    """
    n = len(turns)
    step = math.isqrt(n) + 1
    end = _with_inserts(AT_END)
    checkpoints, cost = {n: end}, end
    for i in range(n - 1, -1, -1):
        cost = _before(turns[i], cost)
        if i % step == 0:
            checkpoints[i] = cost
    edits, state, total = [], START, cost[START]
    for first in range(0, n, step):
        last = min(first + step, n)
        costs = [checkpoints[last]]
        for i in range(last - 1, first - 1, -1):
            costs.append(_before(turns[i], costs[-1]))
        for i in range(first, last):
            costs.pop()  # now the last one is that behind the turn
            behind = costs[-1]
            own = [min(c + behind[to] for c, to, _ in moves) for moves in MOVES[turns[i]]]
            here, edit = _with_inserts(own), ""
            while True:
                (delete, to, _), *others = MOVES[turns[i]][state]
                if delete + behind[to] == here[state]:
                    edit += "D"
                    break
                added = FOLLOWS[state, LACKS[state]]
                if INSERT + here[added] == here[state]:
                    edit += LACKS[state]
                    state = added
                    continue
                letter, state = next((letter, to) for c, to, letter in others if c + behind[to] == here[state])
                edit += letter
                break
            edits.append(edit)
    while edits and AT_END[state]:
        edits[-1] += LACKS[state]
        state = FOLLOWS[state, LACKS[state]]
    return edits, total


LEGAL = {"su", "ua", "au"}


def _searched(blocks: list[str]) -> tuple[list[str], int, int]:
    """The edits of a conversation, joined as its blocks of turns are."""
    codes = "".join(blocks)
    edits, cost = cheapest_edits([codes[i : i + 2] for i in range(0, len(codes), 2)])
    joined, first = [], 0
    for block in blocks:
        joined.append("".join(edits[first : first + len(block) // 2]))
        first += len(block) // 2
    roles = codes[::2]
    return joined, int(cost), sum(roles[i : i + 2] not in LEGAL for i in range(len(roles) - 1))


def _in_order(turns: DataFrame, path: str) -> DataFrame:
    """Stores the turns with ``at``, a number that grows within each conversation.

    Turns are dealt by ranges of the sort key, so a long conversation lies in many tasks. The random
    number parts equal turns.
    """
    order = ["conv_id", "turn", "role"]
    dealt = turns.repartitionByRange(*order, F.left("text", F.lit(32)), F.rand(0)).sortWithinPartitions(*order, "text")
    return materialize(dealt.withColumn("at", F.monotonically_increasing_id()), path)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repairs ``turns (conv_id, turn, role, text)``; returns the new turns and a report by conversation.

    The new turns are ``(conv_id, at, part, role, text)``, in order of ``at`` and ``part``. The report has
    ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)``: numbers missing between the first
    and the last turn, turns by their first fault, neighbours whose roles do not follow one another,
    the cost of the edits and their letters (Delete, Insert, Keep, Rerole).

    Turns stand in order of their number, null first, then role and text. A turn is blank, or else a
    duplicate of an earlier one in role and text, or else truncated if it does not end in ``.``, ``!`` or
    ``?``. Blank turns and duplicates must go. Null roles and texts count as one space, a null
    conversation is one of its own, other columns are not read, and an empty table gives two more.
    """
    work = scratch_path(turns.sparkSession, "conversations")
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = _in_order(filled, f"{work}/turns")
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    whole = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    same = F.md5(F.to_json(F.struct("conv_id", "role", "text")))
    seen = rows.where(~blank).groupBy(same.alias("same")).agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = rows.select("conv_id", "turn", "at", _initial(F.col("role")).alias("initial"), blank.alias("blank"), whole.alias("whole"), same.alias("same"))
    fault = F.when(F.col("blank"), "blank").when(F.col("at") > F.col("first"), "duplicate").when(~F.col("whole"), "truncated").otherwise("sound")
    marked = marked.join(seen, "same", "left").select("conv_id", "turn", "at", "initial", fault.alias("fault"))
    marked = materialize(marked, f"{work}/marked")

    # Blocks are runs of neighbouring numbers, as long as the square root of all turns at least.
    bits = max(10, math.isqrt(rows.count()).bit_length())
    in_block = F.array_sort(F.collect_list(F.struct("at", F.concat("initial", F.left("fault", F.lit(1))).alias("code"))))
    blocks = marked.groupBy("conv_id", F.shiftright("at", bits).alias("block")).agg(F.min("at").alias("first"), F.array_join(F.transform(in_block, lambda x: x["code"]), "").alias("codes"))
    joined = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "codes"))).alias("blocks"))
    search = F.udf(_searched, "struct<edits: array<string>, cost: long, illegal: long>", useArrow=True)
    searched = materialize(joined.select("conv_id", "blocks.first", search("blocks.codes").alias("found")), f"{work}/edits")

    each = searched.select(F.explode(F.arrays_zip("first", F.col("found.edits").alias("edits"))).alias("block"))
    by_turn = F.regexp_extract_all("block.edits", F.lit("[ua]*[DKUA](?:[ua]+$)?"), F.lit(0))
    edits = each.select("block.first", F.posexplode(by_turn).alias("place", "edits")).select((F.col("first") + F.col("place")).alias("at"), "edits")
    parts = rows.join(edits.where("edits != 'D'"), "at").select("conv_id", "at", "role", "text", F.posexplode(F.split("edits", "")).alias("part", "edit"))
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text"))
    repaired = parts.where("edit not in ('D', '')").select("conv_id", "at", "part", role.alias("role"), text.alias("text"))

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    counts = marked.groupBy(F.col("conv_id").alias("of")).agg(gaps.alias("gaps"), *(F.count_if(F.col("fault") == f).alias(f) for f in FAULTS[:0:-1]))
    audit = F.translate(F.array_join("found.edits", ""), "UAua", "RRII")
    report = searched.join(counts, F.col("conv_id").eqNullSafe(F.col("of")))
    return repaired, report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "found.illegal", "found.cost", audit.alias("audit"))


def _initial(role: Column) -> Column:
    """The role's first letter if the pattern knows it, else ``-``."""
    first = F.left(role, F.lit(1))
    return F.when(first.isin("s", "u", "a"), first).otherwise("-")


def text_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation written as ``role:text`` lines.

    The lines of a conversation pass through one task in order, as the digest demands, but are never
    held together.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if state and conv_id == last:
                    state.update(b"\n")
                else:
                    if state:
                        done.append((last, state.hexdigest()))
                    last, state = conv_id, hashlib.sha256()
                state.update(line.encode())
            yield _digests(done, batch.schema.field("conv_id").type)
            kind = batch.schema.field("conv_id").type
        if state:
            yield _digests([(last, state.hexdigest())], kind)

    lines = repaired.select("conv_id", "at", "part", F.concat_ws(":", "role", "text").alias("line"))
    sorted_lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "at", "part")
    return sorted_lines.select("conv_id", "line").mapInArrow(digest, f"conv_id {dict(repaired.dtypes)['conv_id']}, sha256 string")


def _digests(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
