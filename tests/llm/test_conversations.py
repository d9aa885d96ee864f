"""Repairs of conversations against a search through all edits.  All turns are made up for the test."""

import itertools
import re

import pytest

from gatehouse.llm.conversations import align, apply_repairs, edits_of, find_faults, plan_repairs

GRAMMAR = re.compile(r"(?:s?(?:ua)+)?")


def search(letters, insertions=2):
    """Cost and audit of the best repair, found by trying every edit."""
    found = []

    def go(at, cost, audit, roles, left):
        if at == len(letters):
            if GRAMMAR.fullmatch(roles):
                found.append((cost, audit))
        else:
            letter = letters[at]
            go(at + 1, cost + 2, audit + "D", roles, left)
            if letter != "-":
                stays = cost + 5 * letter.isupper()
                if letter.lower() != "x":
                    go(at + 1, stays, audit + "K", roles + letter.lower(), left)
                for role in "ua":
                    go(at + 1, stays + 1, audit + "R", roles + role, left)
        if left:
            for role in "ua":
                go(at, cost + 5, audit + "I", roles + role, left - 1)

    go(0, 0, "", "", insertions)
    return min(found)


@pytest.mark.parametrize("size", range(4))
def test_best_repair_of_every_short_conversation(size):
    for letters in map("".join, itertools.product("suaxUA-S", repeat=size)):
        assert align(letters) == search(letters), letters


@pytest.mark.parametrize("letters", ["suauua", "uauuaA", "aauuaa", "u-aSua", "suaa-u", "xuaxua"])
def test_best_repair_of_longer_conversations(letters):
    assert align(letters) == search(letters)


def test_a_long_conversation_keeps_its_sound_turns():
    cost, audit = align("s" + "ua" * 300 + "u" + "ua" * 300)
    assert (cost, len(audit), audit.count("D")) == (2, 1_202, 1)


def test_inserted_and_renamed_turns_get_the_role_that_is_due():
    assert edits_of("su", "KKI") == [
        {"place": 0, "was": 0, "role": None}, {"place": 1, "was": 1, "role": None}, {"place": 2, "was": None, "role": "assistant"},
    ]
    assert [e["role"] for e in edits_of("xx", "RR")] == ["user", "assistant"]


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"), (1, 5, "user", " \n"),
        (2, None, "user", "First?"), (2, 3, None, "Second."), (3, 0, "user", None), (None, 0, "user", "Cut of"), (None, 1, "assistant", "Yes."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    marked = find_faults(turns)
    plans = plan_repairs(marked)
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in plans.collect()}
    assert got == {
        1: (2, 1, 1, 0, 1, 4, "KKKDD"), 2: (0, 0, 0, 0, 1, 1, "KR"), 3: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 1, 0, 4, "DD"),
    }
    repaired = apply_repairs(marked, plans).orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in repaired] == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (2, 0, "user", "First?"), (2, 1, "assistant", "Second."),
    ]


def test_no_turns_give_no_conversations(spark):
    marked = find_faults(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    plans = plan_repairs(marked)
    assert plans.count() == apply_repairs(marked, plans).count() == 0
