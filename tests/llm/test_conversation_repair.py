"""Conversation repair against a search through all edits, on made-up turns."""

import hashlib
import itertools
import random
import re

import pytest

from cobuy.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(turns, faults):
    """The cheapest edits by trying every one, with up to two insertions in each place."""
    best = None
    for letters in itertools.product("DKR", repeat=len(turns)):
        if any(f in (1, 2) and e != "D" for f, e in zip(faults, letters, strict=True)):
            continue
        for gaps in itertools.product(range(3), repeat=len(turns) + 1):
            roles, audit = ["?"] * gaps[0], "I" * gaps[0]
            cost = 3 * sum(gaps)
            for (role, _), fault, edit, more in zip(turns, faults, letters, gaps[1:], strict=True):
                roles += {"D": [], "K": [role[:1]], "R": ["?"]}[edit] + ["?"] * more
                audit += edit + "I" * more
                cost += {"D": 4, "K": 0, "R": 3}[edit] + (3 if fault == 3 and edit != "D" else 0)
            if best is not None and (cost, audit) >= best[:2]:
                continue
            for start in ("", "s"):
                want = (start + "ua" * len(roles))[: len(roles)]
                if SOUND.fullmatch(want) and all(r == w or (r == "?" and w != "s") for r, w in zip(roles, want, strict=True)):
                    best = cost, audit, want
    return best


def applied(turns, audit, roles):
    names, lines, rest = {"s": "system", "u": "user", "a": "assistant"}, [], iter(turns)
    said = iter(roles)
    for edit in audit:
        role, text = next(rest) if edit != "I" else ("", "")
        if edit != "D":
            new = names[next(said)]
            lines.append(f"{role if edit == 'K' else new}:{text}")
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def faults_of(turns):
    seen, faults = set(), []
    for turn in turns:
        end = turn[1].strip(" \t\n\v\f\r")
        faults.append(1 if not end else 2 if turn in seen else 0 if end[-1] in ".!?" else 3)
        seen.add(turn)
    return faults


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No!", "Why?", "cut off", " \n", "So. "]
    chats = {i: [(rng.choices(roles, (5, 5, 2, 1, 1))[0], rng.choice(texts)) for _ in range(rng.randint(1, 4))] for i in range(150)}
    return chats | {900: [("system", "Rules.")] + [("user", "")] * 4, 901: [("user", "One."), ("assistant", "Two.")]}


def test_edits_equal_a_search_through_all(spark, made_up):
    rows = [(c, i, role, text, "extra") for c, turns in made_up.items() for i, (role, text) in enumerate(turns)]
    got = repair.repair_summary(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string").repartition(3)).collect()
    assert len(got) == len(made_up)
    for r in got:
        turns = made_up[r["conversation"]]
        faults = faults_of(turns)
        cost, audit, roles = all_edits(turns, faults)
        assert (r["cost"], r["audit"]) == (cost, audit), turns
        assert r["repaired_sha256"] == applied(turns, audit, roles)
        assert [r["blank"], r["duplicate"], r["truncated"]] == [faults.count(i) for i in (1, 2, 3)]
        initials = [role[:1] for role, _ in turns]
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)) and r["gaps"] == 0


def test_repaired_turns_are_sound_whatever_the_order_of_rows(spark, made_up):
    rows = [(str(c), i * 2, role, text) for c, turns in made_up.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    edits = repair.repair_turns(spark.createDataFrame(rows, "chat string, n long, who string, said string"), "chat", "n", "who", "said").collect()
    spoken = {}
    for e in sorted(edits, key=lambda e: e["step"]):
        if e["edit"] != "D":
            spoken.setdefault(e["conversation"], []).append(e["role"][0])
        assert (e["turn"] is None) == (e["edit"] == "I")
    assert len([e for e in edits if e["edit"] != "I"]) == len(rows)
    assert all(SOUND.fullmatch("".join(s)) for s in spoken.values())


def test_missing_values_and_no_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, None, "user", "Hi."), (1, 3, None, "Yes."), (1, 6, "user", None), (None, 1, "user", "A."), (None, 2, "assistant", "B.")]
    got = {r["conversation"]: r for r in repair.repair_summary(spark.createDataFrame(rows, schema)).collect()}
    assert got[None]["audit"] == "KK" and got[1]["audit"] == "KRD" and got[1]["gaps"] == 2 and got[1]["blank"] == 1
    assert repair.repair_summary(spark.createDataFrame([], schema)).count() == 0


def test_only_the_undecided_end_is_held():
    written = []
    chat = repair.Repair(lambda letter, turn: written.append(letter))
    most = 0
    for i in range(20_000):
        chat.add((i,), "assistant" if i % 2 else "user", 0 if i % 97 else 1)
        most = max(most, i + 1 - sum(x != "I" for x in written))
    assert most < 10
    chat.finish()
    assert len([x for x in written if x != "I"]) == 20_000
