"""Conversation repair against a search through all edits. All messages are made up for the test."""

import hashlib
import itertools
import random
import re

from carestrata.llm.turn_repair import repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        solid = text.rstrip(" \n")
        found.append("blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, audit, roles) of the best of all edits with up to ``len(rows) + 2`` inserted rows."""
    best = None
    marks = faults(rows)
    choices = [[("D", "", 2)] if m in ("blank", "duplicate") else
               [("D", "", 2), ("K", role[:1], 5 * (m == "truncated")), ("R", "u", 1 + 5 * (m == "truncated")), ("R", "a", 1 + 5 * (m == "truncated"))]
               for (role, _), m in zip(rows, marks)]
    gaps = ["", "u", "a", "ua", "au"]
    for picked in itertools.product(*choices):
        for between in itertools.product(gaps, repeat=len(rows) + 1):
            if sum(map(len, between)) > 2:
                continue
            parts = [(c, "I" * len(g) + e) for g, (e, c, _) in zip(between, picked)]
            roles = "".join(g + c for g, (c, _) in zip(between, parts)) + between[-1]
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "".join(a for _, a in parts) + "I" * len(between[-1])
                way = (sum(c for _, _, c in picked) + 5 * sum(map(len, between)), audit, roles)
                best = min(best or way, way)
    return best


def test_repairs_equal_the_search_through_all_edits(spark):
    rng = random.Random(5)
    conversations = {i: [(rng.choice(["user", "assistant", "assistant", "user", "system"]), rng.choice(["Yes.", "No!", "Why?", "and then", " ", f"Text {i}."]))
                         for _ in range(rng.randint(1, 5))] for i in range(60)}
    rows = [(i, t, role, text) for i, c in conversations.items() for t, (role, text) in enumerate(c)]
    edited = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    by_id = {i: sorted((r for r in edited if r.conv_id == i), key=lambda r: r.position) for i in conversations}
    for i, c in conversations.items():
        assert (sum(r.cost for r in by_id[i]), "".join(r.edit for r in by_id[i]), "".join(r.role[0] for r in by_id[i] if r.edit != "D")) == cheapest(c), c
        assert [r.text for r in by_id[i] if r.edit != "I"] == [text for _, text in c]
        assert [r.fault for r in by_id[i] if r.edit != "I"] == faults(c)


def test_summary_and_odd_rows(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Hello."),
            (2, None, None, None), (None, 3, "user", "Alone"), (None, None, "assistant", "Yes.")]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {r.conv_id: r for r in summarise_repairs(edits).collect()}
    text = "system:Be brief.\nuser:Hi?\nassistant:Hello."
    assert tuple(got[1]) == (1, 2, 0, 1, 0, 1, 2, "KKDK", hashlib.sha256(text.encode()).hexdigest())
    assert tuple(got[2]) == (2, 0, 1, 0, 0, 0, 2, "D", hashlib.sha256(b"").hexdigest())
    assert (got[None].cost, got[None].audit, got[None].truncated) == (4, "DD", 1)
    assert summarise_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


def test_long_conversation_is_repaired_in_parts(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], f"Message {t}.") for t in range(3000)]
    del rows[1000]
    got = summarise_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).first()
    # One dropped row leaves an assistant's row too many.
    assert (got.gaps, got.illegal, got.cost) == (1, 1, 2) and got.audit.count("K") == 2998 and len(got.audit) == 2999
