"""Conversation repair against a search of all edits, on conversations made up for the tests."""

import functools
import hashlib
import itertools
import random

from lotledger.llm import conversations as cv

STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def all_edits(turns):
    """Least cost and edits by trying every edit at every turn, with up to three inserts in a row."""
    @functools.cache
    def best(i, state, inserts):
        found = [(0, "")] if i == len(turns) and state in ("", "a") else []
        if i < len(turns):
            cost, edits = best(i + 1, state, 0)
            found.append((cost + 2, "D" + edits))
            for role in "sua":
                own = turns[i].lower() == role
                if (state, role) in STEPS and turns[i] != "-" and (own or role != "s"):
                    cost, edits = best(i + 1, STEPS[state, role], 0)
                    found.append((cost + (not own) + 5 * turns[i].isupper(), "RK"[own] + edits))
        for role in "ua" if inserts < 3 else "":
            if (state, role) in STEPS:
                cost, edits = best(i, STEPS[state, role], inserts + 1)
                found.append((cost + 5, "I" + edits))
        return min(found, default=(10 ** 6, ""))
    return best(0, "", 0)


def test_cheapest_edits(monkeypatch):
    rng = random.Random(6)
    cases = ["".join(t) for n in range(4) for t in itertools.product("suaxSUA-", repeat=n)]
    cases += ["".join(rng.choices("suaxSUA-", [2, 9, 9, 1, 1, 2, 2, 2], k=rng.randrange(4, 24))) for _ in range(400)]
    for size in (48, 5):
        monkeypatch.setattr(cv, "BLOCK_TURNS", size)
        for turns in cases:
            assert cv.cheapest_edits(turns) == all_edits(turns), turns


ROWS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Yes? "),
        (2, None, "user", None), (2, 3, "user", "cut off"), (2, 3, None, "Who?"), (3, None, "tool", "x."),
        (4, 2, "user", "a."), (4, 1, "user", " \t"), (4, 5, "assistant", "b!"), (None, 1, "user", "")]


def test_conversation_report(spark, monkeypatch):
    monkeypatch.setattr(cv, "HELD_CHARS", 3)
    turns = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as fault", "2 as place")
    got = {r.conv_id: tuple(r)[1:] for r in cv.conversation_report(turns).collect()}
    digest = {k: hashlib.sha256(v.encode()).hexdigest() for k, v in {
        1: "system:Be kind.\nuser:Hi!\nassistant:Yes? ", 4: "user:a.\nassistant:b!", 0: ""}.items()}
    assert got[1] == (2, 0, 1, 0, 1, 2, "KKDK", digest[1])
    assert got[4] == (2, 1, 0, 0, 1, 2, "DKK", digest[4])
    assert got[2] == (0, 1, 0, 1, 2, 6, "DDD", digest[0])
    assert got[3] == (0, 0, 0, 0, 0, 2, "D", digest[0])
    assert got[None] == (0, 1, 0, 0, 0, 2, "D", digest[0])
    assert cv.conversation_report(turns.where("conv_id < 0")).count() == 0


def test_repaired_turns(spark):
    long = [(7, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 121)] + [(8, 0, "user", "A."), (8, 1, "user", "B?")]
    turns = spark.createDataFrame(long, "conv_id long, turn long, role string, text string")
    got = sorted(map(tuple, cv.repaired_turns(turns).collect()))
    assert got[:120] == [(7, i, "K", "user" if i % 2 == 0 else "assistant", f"Turn {i + 1}.") for i in range(120)]
    assert got[120:] == [(8, 0, "K", "user", "A."), (8, 1, "R", "assistant", "B?")]
