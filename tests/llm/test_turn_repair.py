"""Cheapest repairs against a search over all edits. The conversations are made up for the test."""

import hashlib
import random
from functools import cache

from tabfit.llm import turn_repair
from tabfit.llm.turn_repair import cheapest_edits, repair_plan, repaired_turns

VISIBLE = str.maketrans("", "", " \t\n\x0b\x0c\r")


def slow_repair(turns):
    """Counts, cost, audit and repaired text of turns in order, by trying every edit at every turn."""
    faults, seen = [], set()
    for role, text in turns:
        shown = text.translate(VISIBLE)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    follows = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}

    @cache
    def best(i, last, inserted):
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        if inserted < 3:
            role = "assistant" if last == "u" else "user"
            cost, audit, rest = best(i, role[0], inserted + 1)
            ways.append((cost + 5, "I" + audit, (f"{role}:", *rest)))
        if i < len(turns):
            role, text = turns[i]
            cost, audit, rest = best(i + 1, last, 0)
            ways.append((cost + 2, "D" + audit, rest))
            if faults[i] not in ("blank", "duplicate"):
                for edit, new, price in (("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)):
                    if (last, new[:1]) in follows:
                        cost, audit, rest = best(i + 1, new[:1], 0)
                        ways.append((cost + price + 5 * (faults[i] == "truncated"), edit + audit, (f"{new}:{text}", *rest)))
        return min(ways, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 0)
    illegal = sum((a[0][:1], b[0][:1]) not in {("s", "u"), ("u", "a"), ("a", "u")} for a, b in zip(turns, turns[1:], strict=False))
    return (*map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit), "\n".join(lines)


def made_up(rng, n):
    roles = ["user", "assistant", "system", "tool", ""]
    return [(rng.choices(roles, (5, 5, 1, 1, 0.3))[0], rng.choice(["Yes.", "No!", "why", " \t", "", "é?\n", "x. y"] + [f"{i}." for i in range(20)])) for _ in range(n)]


def test_plans_and_texts_equal_a_full_search(spark):
    rng = random.Random(5)
    talks = {i: sorted(made_up(rng, rng.randrange(1, 12))) if i % 3 == 0 else made_up(rng, rng.randrange(1, 12)) for i in range(150)}
    talks[None] = made_up(rng, 6)
    rows = [(i, None if i is not None and i % 3 == 0 else t, role, text, "x") for i, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, digest string").repartition(5)
    plan = repair_plan(frame).cache()
    got = {r.conv_id: tuple(r)[2:] for r in plan.collect()}
    texts: dict = {}
    for r in sorted(repaired_turns(frame, plan).collect(), key=lambda r: r.position):
        texts.setdefault(r.conv_id, []).append((f"{r.role}:{r.text}", r.digest))
    for i, turns in talks.items():
        want, text = slow_repair(turns)
        assert got[i] == want, turns
        assert "\n".join(line for line, _ in texts.get(i, [])) == text
        assert not text or texts[i][-1][1] == hashlib.sha256(text.encode()).hexdigest()


def test_pieces_of_long_conversations(monkeypatch):
    rng = random.Random(1)
    codes = ["".join(rng.choices("abcdefghijklmnop", k=n)).encode() for n in (0, 1, 7, 40, 100)]
    whole = cheapest_edits(codes)
    for piece in (1, 4, 33):
        monkeypatch.setattr(turn_repair, "PIECE", piece)
        assert cheapest_edits(codes) == whole


def test_gaps_empty_tables_and_missing_values(spark):
    schema = "conv_id long, turn long, role string, text string"
    frame = spark.createDataFrame([(1, 2, "user", "a."), (1, 5, "assistant", "b."), (1, None, None, None), (2, None, "user", None)], schema)
    plan = {r.conv_id: r for r in repair_plan(frame).collect()}
    assert (plan[1].gaps, plan[1].blank, plan[1].audit, plan[2].gaps, plan[2].audit) == (2, 1, "DKK", 0, "D")
    assert repair_plan(frame.limit(0)).count() == 0
