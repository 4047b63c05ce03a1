"""Repair of chat transcripts whose turns were lost, repeated, emptied, cut off or given the wrong speaker.

A repaired conversation has the speakers ``(s?(ua)+)?``: pairs of user and assistant, after at most one system turn.
The turns are aligned with this pattern by Wagner and Fischer's method, once for each length that can be as cheap as
the best repair so far. That cost also bounds the band of the table that is filled in (Ukkonen). Of repairs of equal
cost, the one whose edits come first in the alphabet wins.

Conversations are aligned in pieces of at most PIECE turns, for every state in which a piece can begin and end, and the
cheapest way through the pieces is chosen. So texts are never gathered by conversation, however long it is.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.llm.common import small, stored

PIECE = 32
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

#: What stands before a turn: nothing, or a turn of system, user or assistant. ENDS: where a conversation may end.
STATES, ENDS = ("", "s", "u", "a"), ("", "a")
ROLES = {"s": "system", "u": "user", "a": "assistant"}
WHITE_SPACE = " \t\n\v\f\r"

WAY = pa.struct([("state", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("edits", pa.string())])
EDIT = pa.struct([("piece", pa.int64()), ("step", pa.int32()), ("row", pa.int64()), ("edit", pa.string()), ("speaker", pa.string())])


def drift(turns: int) -> int:
    """Least cost of so many turns fewer (or, below zero, more) than there were."""
    return DELETE * turns if turns >= 0 else -INSERT * turns


def align(turns: str, target: str, most: int, last: bool) -> tuple[int, str] | None:
    """Cost and edits (D, I, K or R) that give ``turns`` the speakers ``target``, if that costs no more than ``most``.

    ``turns`` has the first letter of each role, in capitals if the text is cut off, or "-" if the turn must go.
    New turns may only come last if the conversation ends here; else they belong to the piece that follows.
    """
    n, m = len(turns), len(target)
    band = [d for d in range(-m, n + 1) if drift(d) + drift(n - m - d) <= most]
    if not band:
        return None

    def choices(i: int, j: int):
        """(cost, edit, next cell) of the edits between ``turns[i:]`` and ``target[j:]``, by letter."""
        if i < n:
            yield DELETE, "D", (i + 1, j)
        if j < m and target[j] != "s" and (i < n or last):
            yield INSERT, "I", (i, j + 1)
        if i < n and j < m and turns[i] != "-":
            extra = TRUNCATED if turns[i].isupper() else 0
            if turns[i].lower() == target[j]:
                yield extra, "K", (i + 1, j + 1)
            elif target[j] != "s":
                yield extra + REROLE, "R", (i + 1, j + 1)

    rest = {(n, m): 0}
    for i in range(n, -1, -1):
        for j in range(min(m, i - band[0]), max(0, i - band[-1]) - 1, -1):
            if (i, j) != (n, m) and (found := [cost + rest[cell] for cost, _, cell in choices(i, j) if cell in rest]):
                rest[i, j] = min(found)
    if rest.get((0, 0), most + 1) > most:
        return None
    at, edits = (0, 0), []
    while at != (n, m):
        edit, at = next((e, cell) for cost, e, cell in choices(*at) if cell in rest and cost + rest[cell] == rest[at])
        edits.append(edit)
    return rest[0, 0], "".join(edits)


def targets(state: str, length: int) -> list[str]:
    """The speakers that ``length`` turns may have after ``state``."""
    pairs = "ua" * (length // 2 + 1)
    if state == "u":
        return [pairs[1 : length + 1]]
    return [pairs[:length]] + (["s" + pairs[: length - 1]] if state == "" and length else [])


@lru_cache(100_000)
def repairs(turns: str, state: str, last: bool) -> dict[str, tuple[int, str]]:
    """Cheapest (cost, edits) of a piece that begins in ``state``, by the state in which it ends; "" for the end of the conversation."""
    best: dict[str, tuple[int, str]] = {}
    most = DELETE * len(turns) + 2 * INSERT  # for deleting all and, at the end, adding what is missing
    for length in sorted(range(len(turns) + most // INSERT + 1), key=lambda m: drift(len(turns) - m)):
        for target in targets(state, length):
            end = (target or state)[-1:]
            if last and (end not in ENDS or state == "s" and not target or target == "s"):
                continue
            end = "" if last else end
            incumbent = best.get(end, (most, "~"))
            if found := align(turns, target, incumbent[0], last):
                best[end] = min(incumbent, found)
    return best


def way_through(pieces: list[dict[str, dict[str, tuple[int, str]]]]) -> list[tuple[str, str]]:
    """(state before it, edits) of each piece, for the cheapest repair of a conversation.

    Each piece comes as its repairs by the state in which it begins.
    """
    after, chosen = {"": (0, "", "")}, []
    for piece in reversed(pieces):
        # Edits of the same turns are never the beginning of one another, so the first piece in which two ways differ decides.
        after = {
            state: min((cost + after[end][0], edits, end) for end, (cost, edits) in ways.items() if end in after)
            for state, ways in piece.items() if any(end in after for end in ways)
        }
        chosen.append(after)
    state, out = "", []
    for best in reversed(chosen):
        _, edits, end = best[state]
        out.append((state, edits))
        state = end
    return out


def faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, row, role, text) with ``fault``: the first of blank, duplicate and truncated that holds, or null."""
    turns = turns.withColumn("_same", F.sha2(F.concat_ws(":", "conv_id", F.sha2("text", 256), "role"), 256))
    first = turns.groupBy("_same").agg(F.min("row").alias("_first"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    turns = turns.join(small(first.drop("_rows")), "_same", "left")
    written = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = F.when(written == "", "blank").when(F.col("row") > F.col("_first"), "duplicate").when(~F.right(written, F.lit(1)).isin(*".!?"), "truncated")
    return turns.withColumn("fault", fault).drop("_same", "_first")


def repaired(turns: DataFrame) -> DataFrame:
    """One row for each edit that repairs ``turns`` (conv_id, turn, role, text), deleted and new turns included.

    Gives conv_id, piece and step (the order of the edits), edit (Keep, Rerole, Delete or Insert, by first letter),
    fault, turn, old_role, role and text. Turns are taken by number (null first), then role, then text.
    A null role or text counts as empty. Blank and duplicate turns are deleted; a truncated one that stays costs extra.
    """
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role")]
    # Ranges are cut by the beginning of a text, so that the sample which sets them stays small.
    turns = turns.repartitionByRange(*order, F.substring("text", 1, 100)).sortWithinPartitions(*order, "text").withColumn("row", F.monotonically_increasing_id())
    turns = stored(faults(stored(turns)))

    known = F.when(F.substring("role", 1, 1).isin(*ROLES), F.substring("role", 1, 1)).otherwise("x")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("row", kind.alias("kind")))), lambda t: t["kind"])
    pieces = turns.groupBy("conv_id", F.floor(F.col("row") / PIECE).alias("piece")).agg(F.min("row").alias("row"), F.array_join(in_order, "").alias("turns"))
    conversation = Window.partitionBy("conv_id").orderBy("piece")
    pieces = pieces.select("conv_id", "piece", "row", "turns", F.lag("row").over(conversation).isNull().alias("first"), F.lead("row").over(conversation).isNull().alias("last"))

    def solve(batches):
        for batch in batches:
            ways = [
                [{"state": state, "end": end, "cost": cost, "edits": edits} for state in (("",) if first else STATES) for end, (cost, edits) in repairs(turns, state, last).items()]
                for turns, first, last in zip(*(batch[c].to_pylist() for c in ("turns", "first", "last")))
            ]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("conv_id", "row")), pa.array(ways, pa.list_(WAY))], ["conv_id", "row", "ways"])

    conv_type = dict(pieces.dtypes)["conv_id"]
    # Pieces are small but take time, so they are dealt to as many tasks as a shuffle has; so are those of a long conversation.
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    solved = pieces.repartition(tasks, "piece", "conv_id").mapInArrow(solve, f"conv_id {conv_type}, row long, ways array<struct<state: string, end: string, cost: long, edits: string>>")
    whole = solved.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("row", "ways"))).alias("pieces"))

    def choose(batches):
        for batch in batches:
            edits = []
            for pieces in batch["pieces"].to_pylist():
                by_state: list[dict] = [{} for _ in pieces]
                for piece, found in zip(pieces, by_state):
                    for w in piece["ways"]:
                        found.setdefault(w["state"], {})[w["end"]] = (w["cost"], w["edits"])
                edits.append([e for piece, (state, audit) in zip(pieces, way_through(by_state)) for e in numbered(piece["row"], audit)])
            # New speakers follow from the number of turns that stay.
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array([spoken(e) for e in edits], pa.list_(EDIT))], ["conv_id", "edits"])

    edits = whole.mapInArrow(choose, f"conv_id {conv_type}, edits array<struct<piece: long, step: int, row: long, edit: string, speaker: string>>")
    edits = stored(edits.select("conv_id", F.inline("edits")))
    role = F.coalesce(*(F.when(F.col("speaker") == k, F.lit(v)) for k, v in ROLES.items()))
    old = edits.where("row is not null").drop("conv_id").join(turns, "row")
    old = old.select("conv_id", "piece", "step", "edit", "fault", "turn", F.col("role").alias("old_role"), F.when(F.col("edit") == "R", role).when(F.col("edit") == "K", F.col("role")).alias("role"), "text")
    none = [F.lit(None).cast(dict(old.dtypes)[c]).alias(c) for c in ("fault", "turn", "old_role")]
    return old.unionByName(edits.where("row is null").select("conv_id", "piece", "step", "edit", *none, role.alias("role"), F.lit("").alias("text")))


def numbered(first: int, audit: str) -> list[dict]:
    """The edits of a piece with the rows that they are made to; new turns have none."""
    out, row = [], first
    for step, edit in enumerate(audit):
        out.append({"piece": first, "step": step, "row": None if edit == "I" else row, "edit": edit})
        row += edit != "I"
    return out


def spoken(edits: list[dict]) -> list[dict]:
    """``edits`` of a whole conversation with the speaker of each turn that stays: an odd number begins with system."""
    stay = [e for e in edits if e["edit"] != "D"]
    for speaker, edit in zip(targets("", len(stay))[-1] if len(stay) % 2 else "ua" * len(stay), stay):
        edit["speaker"] = speaker
    return edits


def repair_report(edits: DataFrame) -> DataFrame:
    """For each conversation of ``repaired``: missing turn numbers, faults, wrong changes of speaker, cost, edits and a hash of the result.

    The hash covers the whole conversation, so its text passes through one row here.
    """
    edit, fault = F.col("edit"), F.col("fault")
    cost = F.when(edit == "D", DELETE).when(edit == "I", INSERT).when(edit == "R", REROLE).otherwise(0) + F.when((edit != "D") & (fault == "truncated"), TRUNCATED).otherwise(0)
    line = F.when(edit != "D", F.concat("role", F.lit(":"), "text"))
    all_edits = F.array_sort(F.collect_list(F.struct("piece", "step", "edit", F.substring("old_role", 1, 1).alias("old"), line.alias("line"))))
    gaps = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    g = edits.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *(F.count_if(fault == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.sum(cost).cast("long").alias("cost"), all_edits.alias("edits"))
    g = g.withColumn("old", F.transform(F.filter("edits", lambda e: e["edit"] != "I"), lambda e: e["old"]))
    changes = F.zip_with(F.slice("old", 1, F.size("old") - 1), F.slice("old", 2, F.size("old")), lambda a, b: F.concat(a, b))
    lines = F.transform(F.filter("edits", lambda e: e["edit"] != "D"), lambda e: e["line"])
    return g.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", F.size(F.filter(changes, lambda c: ~c.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "cost", F.array_join(F.transform("edits", lambda e: e["edit"]), "").alias("audit"), F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
