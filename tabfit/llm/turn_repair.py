"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user turn and an
assistant turn. Each turn is kept, given another role or deleted, and empty turns may be inserted.
The letters of the edits (Keep, Rerole, Delete, Insert) in order are the conversation's audit; of the
cheapest audits the alphabetically least is taken.

Positions between turns, each in four states, are the nodes of a graph whose arcs are edits. A cost
pass from the end leaves the arcs that lie on cheapest paths. Nodes are then ranked by the first 1, 2,
4, ... letters of their least audit while their pointers double; the ranks choose among a node's
arcs, and the doubled pointers read all letters of all audits at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabfit.llm.staging import stored

DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = np.frombuffer(b"DIKR", np.uint8)
#: Costs of the edits in the order of LETTERS, and of leaving a truncated turn in place.
COSTS, TRUNCATED_COST = (2, 5, 0, 1), 5
#: State after an added or re-roled turn, by the state before: nothing yet, system, user, assistant.
FORCED = np.array([2, 2, 3, 2])
#: State after keeping a turn, by the state before and the turn's role (system, user, assistant, other); -1: not allowed.
KEPT = np.array([[1, 2, -1, -1], [-1, 2, -1, -1], [-1, -1, 3, -1], [-1, 2, -1, -1]])
FAULTS = ("blank", "duplicate", "truncated")
#: Turns whose graph is held at a time; longer conversations are solved piece by piece.
PIECE = 1 << 16
_FAR = np.int64(1) << 40
_SPACE = " \t\n\x0b\x0c\r"


def _with_inserts(cost: np.ndarray) -> np.ndarray:
    """Costs to the end by state (last axis), given those without an insertion at this position."""
    out = cost.copy()
    out[..., 2] = np.minimum(cost[..., 2], COSTS[INSERT] + cost[..., 3])
    out[..., 3] = np.minimum(cost[..., 3], COSTS[INSERT] + cost[..., 2])
    out[..., :2] = np.minimum(cost[..., :2], COSTS[INSERT] + out[..., 2:3])
    return out


#: Costs to the end after the last turn, and what is inserted there.
END = _with_inserts(np.array([0, _FAR, _FAR, 0]))
TAIL = ("", "II", "I", "")


def _arcs(codes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Cost to the end by turn, state and edit (no Insert), from the costs ``after`` each turn."""
    role, fault = (codes // 4)[:, None], (codes % 4)[:, None]
    stays = np.where((fault == 1) | (fault == 2), _FAR, np.where(fault == 3, TRUNCATED_COST, 0))
    to = KEPT[np.arange(4), role]
    rows = np.arange(len(codes))[:, None]
    kept = np.where(to >= 0, after[rows, to] + stays + COSTS[KEEP], _FAR)
    return np.stack([after + COSTS[DELETE], np.full_like(after, _FAR), kept, after[:, FORCED] + stays + COSTS[REROLE]], axis=2)


def _costs(codes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Least cost to the end by node. Conversation i has turns ``first[i]:first[i + 1]`` and one position more.

    All conversations advance together, turn by turn from the last.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    last = (first[1:] + np.arange(len(length)))[order]
    cost = np.empty((len(codes) + len(length), 4), np.int64)
    cost[last] = end
    for t in range(1, length.max(initial=0) + 1):
        at = last[: np.searchsorted(-length[order], -t, "right")] - t
        cost[at] = _with_inserts(_arcs(codes[at - order[: len(at)]], cost[at + 1]).min(axis=2))
    return cost


def _audits(codes: np.ndarray, first: np.ndarray, cost: np.ndarray, state: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Least audit of each conversation from its given state, and the state in which it ends."""
    many = len(first) - 1
    last = first[1:] + np.arange(many)
    inner = np.ones(len(cost), bool)
    inner[last] = False
    at = np.flatnonzero(inner)
    arc = np.full((len(cost), 4, 4), _FAR)
    arc[at] = _arcs(codes, cost[at + 1])
    arc[at, :, INSERT] = cost[at][:, FORCED] + COSTS[INSERT]
    best = (arc == cost[:, :, None]).reshape(-1, 4)

    node = np.arange(4 * len(cost)).reshape(-1, 4)
    target = np.repeat(node[:, :, None], 4, axis=2)
    target[at, :, DELETE] = node[at + 1]
    target[at, :, INSERT] = node[at][:, FORCED]
    target[at, :, KEEP] = node[at + 1][np.arange(len(at))[:, None], np.maximum(KEPT[np.arange(4), (codes // 4)[:, None]], 0)]
    target[at, :, REROLE] = node[at + 1][:, FORCED]
    target = target.reshape(-1, 4)

    ended = np.repeat(~inner, 4)
    rank = np.where(ended, 0, best.argmax(axis=1) + 1)
    jumps = [np.where(ended, np.arange(len(ended)), target[np.arange(len(target)), best.argmax(axis=1)])]
    start = node[first[:-1] + np.arange(many), state]
    while not ended[jumps[-1][start]].all():
        rank = np.unique(rank * (rank.max() + 1) + rank[jumps[-1]], return_inverse=True)[1]
        jumps.append(jumps[-1][jumps[-1]])
    letter = np.where(best, np.arange(4) * (rank.max() + 1) + rank[target], _FAR).argmin(axis=1)

    now, steps = start, np.zeros(many, np.int64)
    for k in range(len(jumps) - 1, -1, -1):
        going = ~ended[jumps[k][now]]
        now = np.where(going, jumps[k][now], now)
        steps += going.astype(np.int64) << k
    steps += ~ended[start]
    bounds = np.append(0, np.cumsum(steps))
    step = np.arange(bounds[-1]) - np.repeat(bounds[:-1], steps)
    path = np.repeat(start, steps)
    for k, jump in enumerate(jumps):
        path = np.where(step >> k & 1, jump[path], path)
    text = LETTERS[letter[path]].tobytes()
    return [text[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], jumps[0][now] % 4


def cheapest_edits(codes: list[bytes]) -> list[tuple[str, int]]:
    """Audit and cost of each conversation; a turn's code is 4 * role + fault, counted from 0, after ``a``."""
    found: list[tuple[str, int]] = []
    few = [np.frombuffer(c, np.uint8).astype(np.int64) - 97 for c in codes]
    at = 0
    while at < len(few):
        to, total = at + 1, len(few[at])
        while to < len(few) and total + len(few[to]) <= PIECE:
            total += len(few[to])
            to += 1
        if total <= PIECE:
            turns, first = np.concatenate(few[at:to]), np.append(0, np.cumsum([len(c) for c in few[at:to]]))
            cost = _costs(turns, first, END)
            audits, state = _audits(turns, first, cost, np.zeros(to - at, np.int64))
            price = cost[first[:-1] + np.arange(to - at), 0]
            found += [(a.decode() + TAIL[s], int(c)) for a, s, c in zip(audits, state, price, strict=True)]
        else:
            found.append(_long(few[at]))
        at = to
    return found


def _long(codes: np.ndarray) -> tuple[str, int]:
    """The same for a single conversation of any length, holding the graph of one piece at a time."""
    pieces = [codes[i : i + PIECE] for i in range(0, len(codes), PIECE)]
    ends = [END]
    for piece in pieces[::-1]:
        ends.append(_costs(piece, np.array([0, len(piece)]), ends[-1])[0])
    audit, state = [], np.zeros(1, np.int64)
    for piece, end in zip(pieces, ends[-2::-1], strict=True):
        first = np.array([0, len(piece)])
        (letters,), state = _audits(piece, first, _costs(piece, first, end), state)
        audit.append(letters.decode())
    return "".join(audit) + TAIL[state[0]], int(ends[-1][0])


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [c.encode() for c in batch.column("codes").to_pylist()]
        edits = cheapest_edits(codes)
        counts = [pa.array([sum(c.count(bytes([97 + 4 * role + fault])) for role in range(4)) for c in codes], pa.int64()) for fault in (1, 2, 3)]
        illegal = []
        for c in codes:
            role = (np.frombuffer(c, np.uint8) - 97) // 4
            pair = role[:-1] * 4 + role[1:]
            illegal.append(int((~np.isin(pair, (1, 6, 9))).sum()))
        columns = [batch.column("id"), *counts, pa.array(illegal, pa.int64()), pa.array([c for _, c in edits], pa.int64()), pa.array([a for a, _ in edits], pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", *FAULTS, "illegal", "cost", "audit"])


def _turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> tuple[DataFrame, list[Column]]:
    """Turns with what orders them inside a conversation; rows equal in all of it are copies."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    own = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    digest = F.unhex(F.sha2(F.concat(F.char_length("role"), F.lit(":"), "role", "text"), 256))
    keyed = own.withColumn("head", F.substring("text", 1, 64)).withColumn("digest", digest)
    return keyed, [F.asc_nulls_first("turn"), F.asc("role"), F.asc("head"), F.asc("digest")]


def repair_plan(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Per conversation: ``id_col``, gaps, blank, duplicate, truncated, illegal, cost and audit.

    Turns are taken by number, those without one first; turns of one number by role, then by text. A
    turn's first fault counts: blank (no visible character), duplicate (role and text stood before),
    truncated (the last visible character is not one of ``.!?``). Blank and duplicate turns must go.
    ``gaps`` counts the numbers missing between the least and the greatest, ``illegal`` the
    neighbours whose roles don't follow each other. Only the first letter of a role counts; null
    and empty roles are none of the three. A null text counts as empty, turns without id as one
    conversation. Other columns are ignored; an empty table gives an empty one.

    Turns are sorted over all tasks, and only a letter for each comes together by conversation.
    """
    keyed, order = _turns(turns, id_col, turn_col, role_col, text_col)
    seen = F.rtrim("text", F.lit(_SPACE))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(seen == "", 1).when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0)
    marked = keyed.select("id", "turn", "role", "head", "digest", (4 * role).alias("role_code"), fault.alias("fault"), F.monotonically_increasing_id().alias("number"))
    keys = [F.asc_nulls_first("id"), *order, F.asc("number")]
    sorted_rows = marked.repartitionByRange(*keys).sortWithinPartitions(*keys)
    places = stored(sorted_rows.select("id", "turn", "digest", "role_code", "fault", F.monotonically_increasing_id().alias("place")), "turn-places")

    firsts = places.groupBy("id", "digest").agg(F.min("place").alias("first")).select("first")
    repeated = F.col("first").isNull() & (F.col("fault") != 1)
    code = F.char(F.lit(97) + F.col("role_code") + F.when(repeated, 2).otherwise(F.col("fault")))
    coded = places.join(firsts, places["place"] == firsts["first"], "left").select("id", "place", code.alias("codes"))

    def joined(rows: DataFrame, *by: str) -> DataFrame:
        in_order = F.array_sort(F.collect_list(F.struct("place", "codes")))
        return rows.groupBy("id", *by).agg(F.array_join(F.transform(in_order, lambda r: r["codes"]), "").alias("codes"))

    pieces = joined(coded.withColumn("piece", F.shiftright("place", 16)), "piece").withColumnRenamed("piece", "place")
    schema = T.StructType([places.schema["id"], *T.StructType.fromDDL("blank long, duplicate long, truncated long, illegal long, cost long, audit string")])
    solved = joined(pieces).mapInArrow(_solved, schema)
    numbers = places.groupBy(F.col("id").alias("same")).agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    both = solved.join(numbers, solved["id"].eqNullSafe(numbers["same"]))
    return both.select(F.col("id").alias(id_col), "gaps", *FAULTS, "illegal", "cost", "audit")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's audit, which comes before its turns, to the turns one by one."""
    letters, at, position, before, digest, owner = "", 0, 0, "", None, None
    out: list[tuple] = []

    def add(edit: str, role: str, text: str) -> None:
        nonlocal position, before
        digest.update(f"{'' if position == 0 else chr(10)}{role}:{text}".encode())
        out.append((owner, position, edit, role, text, digest.hexdigest()))
        position, before = position + 1, role[:1]

    def forced() -> str:
        return "assistant" if before == "u" else "user"

    def inserted() -> None:
        nonlocal at
        while at < len(letters) and letters[at] == "I":
            at += 1
            add("I", forced(), "")

    kind = None
    for batch in batches:
        kind = batch.schema.field("id").type
        for low in range(0, len(batch), 1000):
            for row_id, audit, role, text in zip(*(batch.column(c)[low : low + 1000].to_pylist() for c in ("id", "audit", "role", "text")), strict=True):
                if audit is not None:
                    inserted()
                    letters, at, position, before, digest, owner = audit, 0, 0, "", hashlib.sha256(), row_id
                    continue
                inserted()
                edit, at = letters[at], at + 1
                if edit != "D":
                    add(edit, role if edit == "K" else forced(), text)
            if out:
                yield _rows(out, kind)
                out.clear()
    inserted()
    if out:
        yield _rows(out, kind)


def _rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = (kind, pa.int64(), pa.string(), pa.string(), pa.string(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["id", "position", "edit", "role", "text", "digest"])


def repaired_turns(turns: DataFrame, plan: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns left by the audits of ``plan``: ``id_col``, position (from 0), edit, role, text and digest.

    ``digest`` is the hexadecimal SHA-256 of the conversation so far, a line ``role:text`` for each
    turn, so the last one covers all of it. Turns flow through a task in order, none is held back.
    """
    keyed, order = _turns(turns, id_col, turn_col, role_col, text_col)
    audits = plan.select(F.col(id_col).alias("id"), "audit")
    both = keyed.unionByName(audits, allowMissingColumns=True)
    flow = both.repartition("id").sortWithinPartitions(F.asc_nulls_first("id"), F.col("audit").isNull(), *order)
    schema = T.StructType([keyed.schema["id"], *T.StructType.fromDDL("position long, edit string, role string, text string, digest string")])
    return flow.select("id", "audit", "role", "text").mapInArrow(_edited, schema).withColumnRenamed("id", id_col)
