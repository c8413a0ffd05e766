"""Conversation repair against all possible edits; the conversations are made up for the test."""

import hashlib
import itertools
import random
import re
from functools import lru_cache

from tarmac.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, conv string, fault string"
FILLS = ["", "u", "a", "ua", "au", "uu", "aa"]


@lru_cache(maxsize=None)
def cheapest(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Try every edit of each turn and up to two new turns in each gap."""
    found = []
    own = []
    for letter, fault in turns:
        stays = 3 * (fault == "truncated")
        kept = [] if fault in ("blank", "duplicate") else [(stays, "K", letter), (3 + stays, "R", "u"), (3 + stays, "R", "a")]
        own.append([(4, "D", ""), *kept])
    for edits in itertools.product(*own):
        for fills in itertools.product(FILLS, repeat=len(turns) + 1):
            roles = "".join(f + e[2] for f, e in zip(fills, edits)) + fills[-1]
            if re.fullmatch(r"(s?(ua)+)?", roles):
                audit = "".join("I" * len(f) + e[1] for f, e in zip(fills, edits)) + "I" * len(fills[-1])
                found.append((sum(e[0] for e in edits) + 3 * sum(map(len, fills)), audit))
    return min(found)


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", hashlib.md5((r[2] or "").encode()).hexdigest()))
    seen, turns = set(), []
    for _, role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]+\Z", "", text or "")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated"
        seen.add((role, text))
        turns.append(((role or "")[:1] or "-", fault))
    cost, audit = cheapest(tuple(turns))
    out, at = [], 0
    for edit in audit:
        if edit != "D":
            before = out[-1].split(":")[0][:1] if out else ""
            role, text = rows[at][1:] if edit == "K" else ("assistant" if before == "u" else "user", "" if edit == "I" else rows[at][2])
            out.append(f"{role}:{text}")
        at += edit != "I"
    numbers = {r[0] for r in rows} - {None}
    letters = [(r[1] or "")[:1] for r in rows]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(sum(f == k for _, f in turns) for k in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:])), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest(),
    )


def conversations():
    rng = random.Random(5)
    for conv in [None, *range(60)]:
        for _ in range(rng.randint(1, 3)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            yield conv, rng.choice([None, 0, 1, 2, 5]), role, rng.choice(["Yes.", "Go on", "a\nb! \n", "", " \t", None, "é?"])


def test_against_all_edits(spark):
    rows = list(conversations())
    rows += rows[:9]
    by_conv = {}
    for conv, *turn in rows:
        by_conv.setdefault(conv, []).append(turn)
    by_conv = {c: t for c, t in by_conv.items() if len(t) <= 3}
    rows = [(c, *t, "x", "x") for c, turns in by_conv.items() for t in turns]
    found = repair_report(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == {c: expected(t) for c, t in by_conv.items()} and len(found) == len(by_conv)


def test_a_long_conversation_over_many_batches(spark):
    # The same four turns over and over, told apart by a number; each fourth one is lost.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = [(1, i, ("user", "assistant")[i % 2], f"{i}." + " long" * (9000 * (i == 50)) + ".") for i in range(1000) if i % 4 != 3]
        edits = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("place").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r.role for r in edits if r.edit != "D"] == ["user", "assistant"] * (len([r for r in edits if r.edit != "D"]) // 2)
    assert "".join(r.edit for r in edits) == "KKKI" * 250
    assert [r.text for r in edits if r.edit == "K"] == [r[3] for r in rows]


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
