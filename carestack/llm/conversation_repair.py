r"""Repairs the order of turns by weighted interval parsing.

A conversation should read ``(s?(ua)+)?``: perhaps a system turn, then user and
assistant in turns. Its rows may break that, or be blank, repeated or cut short.
The cheapest edits that mend it are found by parsing it with a grammar in Chomsky
normal form that also describes the damage:

    [p,q] -> [p,r] [r,q]    a span that leads the dialogue from state p to state q
    [p,q] -> turn           the turn is kept, given another role, or deleted
    [p,q] ->                turns are inserted

States: 0 nothing said, 1 after the system turn, 2 after a user, 3 after an answer.

A span's cell holds, for every pair of states, its least (cost, audit), where the
audit names the edits in order. Insertions are closed over once, and that closure
stands before every turn and at the end. Cells are combined from single turns up,
by span length. As every nonterminal names the states at both ends, all ways to
split a span give the same cell, so one split is enough and the work grows with the
number of turns, not with its cube.

Edits: Keep costs 0, Rerole to user or assistant 2, Insert an empty turn of a user
or assistant 2, Delete 3. Blank and repeated turns have to be deleted. A turn that
ends without ``.``, ``!`` or ``?`` counts as cut short and costs 1 if it stays.

For parsing, a conversation travels as one character per turn and its texts stay
where they are, so a long one does no harm.

Defined results: null roles and texts count as empty; turns are ordered by turn
number (null first), then role, then text; of repeated rows all but one are
duplicates; a role counts by its first letter; an empty table gives no rows. Other
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestack.llm.tables import saved, whole_text

SPACES = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
# What each state goes on with, by the first letter of the role.
SAID = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)
REROLE, INSERT, DELETE, CUT_SHORT = 2, 2, 3, 1
# A turn as one character: its role's first letter, in upper case if it is cut
# short; o for any other role; x if it has to go.
GONE = "x"
SPLITS = [(p, r, q) for p in range(4) for r in range(4) for q in range(4)]

# (cost, steps) by the states at both ends. A step is an edit and the first letter
# of the role that stands there afterwards.
Cell = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together. Of equal costs the least
    audit wins; where audits agree so far, so do the roles between them."""
    best: Cell = {}
    for p, r, q in SPLITS:
        if (p, r) in left and (r, q) in right:
            (a, before), (b, after) = left[p, r], right[r, q]
            best[p, q] = min(best.get((p, q), (a + b, before + after)), (a + b, before + after))
    return best


def insertions() -> Cell:
    """The cheapest insertions that lead from any state to any other."""
    closed: Cell = {(p, p): (0, "") for p in range(4)}
    once = closed | {(p, q): (INSERT, "I" + role) for (p, role), q in SAID.items() if role in ROLES}
    while (wider := joined(closed, once)) != closed:
        closed = wider
    return closed


INSERTED = insertions()


def turn_cell(code: str) -> Cell:
    """What a single turn may become, with insertions before it."""
    cell: Cell = {(p, p): (DELETE, "D-") for p in range(4)}
    if code != GONE:
        extra = CUT_SHORT if code.isupper() else 0
        for (p, role), q in SAID.items():
            if role in ROLES:
                cell[p, q] = (REROLE + extra, "R" + role)
            if role == code.lower():
                cell[p, q] = (extra, "K" + role)
    return joined(INSERTED, cell)


TURNS = {code: turn_cell(code) for code in "suaoSUAOx"}


def cheapest_repair(codes: str) -> tuple[int, str]:
    """The cost and the steps that mend a conversation of such turns."""
    spans = [TURNS[c] for c in codes] or [{(p, p): (0, "") for p in range(4)}]
    while len(spans) > 1:
        pairs = [joined(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[len(pairs) * 2 :]
    whole = joined(spans[0], INSERTED)
    return min(whole[0, q] for q in ENDS if (0, q) in whole)


STEPS = pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string()), ("place", pa.int32())]))
REPAIR = "cost bigint, audit string, steps array<struct<edit:string,role:string,place:int>>"


def _repair(codes: pa.Array) -> pa.Array:
    costs, audits, steps = [], [], []
    for text in codes.to_pylist():
        cost, found = cheapest_repair(text)
        costs.append(cost)
        audits.append(found[::2])
        place, own = -1, []
        for edit, role in zip(found[::2], found[1::2]):
            place += edit != "I"
            own.append({"edit": edit, "role": ROLES.get(role) if edit in "IR" else None, "place": None if edit == "I" else place})
        steps.append(own)
    return pa.StructArray.from_arrays([pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(steps, STEPS)], ["cost", "audit", "steps"])


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """The turns with ``at``, a number that grows along every conversation."""
    turns = conversations.select("conv_id", "turn", whole_text("role").alias("role"), whole_text("text").alias("text"))
    dealt = turns.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    return saved(dealt.withColumn("at", F.monotonically_increasing_id()), "turns")


def repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``ordered_turns``: how many turns are
    missing by number (gaps), blank, duplicate or truncated, how many neighbours
    don't follow each other (illegal), and the cheapest repair: cost, audit and
    steps, with the turns' ``at``."""
    said = F.rtrim("text", F.lit(SPACES))
    facts = turns.select(
        "conv_id", "turn", "at",
        F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o").alias("initial"),
        (said == "").alias("blank"), (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("open"),
        F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256).alias("said"),
    )
    again = facts.where("NOT blank").groupBy("conv_id", "said").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    facts = facts.join(again, ["conv_id", "said"], "left").withColumn("duplicate", F.coalesce(~F.col("blank") & (F.col("at") > F.col("first")), F.lit(False)))
    fault = F.when(F.col("blank") | F.col("duplicate"), GONE).when(F.col("open"), F.upper("initial")).otherwise(F.col("initial"))
    whole = facts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "turn", "initial", fault.alias("code")))).alias("turns"),
        F.count_if("blank").alias("blank"), F.count_if("duplicate").alias("duplicate"),
        F.count_if(F.col("open") & ~F.col("blank") & ~F.col("duplicate")).alias("truncated"),
    )
    numbers = F.array_distinct(F.filter("turns.turn", lambda t: t.isNotNull()))
    follow = F.regexp_count(F.array_join("turns.initial", ""), F.lit("(?=su|ua|au)"))
    return whole.select(
        "conv_id", F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("bigint").alias("gaps"),
        "blank", "duplicate", "truncated", (F.size("turns") - 1 - follow).cast("bigint").alias("illegal"),
        F.arrow_udf(_repair, REPAIR)(F.array_join("turns.code", "")).alias("repair"), F.col("turns.at").alias("at"),
    ).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit", "repair.steps", "at")


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The mended conversations: conv_id, position, role and text of every turn
    that is there after the edits of ``repairs``, and the edit it had."""
    steps = found.select("conv_id", "at", F.posexplode("steps").alias("position", "step")).where("step.edit != 'D'")
    steps = steps.select("conv_id", "position", "step.edit", "step.role", F.get("at", F.col("step.place")).alias("at"))
    there = turns.select("at", F.col("role").alias("old"), "text")
    stay = steps.where("at IS NOT NULL").join(there, "at").select("conv_id", "position", F.coalesce("role", "old").alias("role"), "text", "edit")
    return stay.unionByName(steps.where("at IS NULL").select("conv_id", "position", "role", F.lit("").alias("text"), "edit"))


def digests(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its ``role:text`` lines. Turns stream by, so
    no conversation has to fit into memory."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done = None, None, []
        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is None or conv_id != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    digest.update(f"\n{role}:{text}".encode())
            yield _table(done)
            done = []
        if digest:
            yield _table([(current, digest.hexdigest())])

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(read, "conv_id bigint, repaired_sha256 string")


def _table(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"])
