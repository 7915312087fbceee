"""Conversation repair against every possible edit, and its rows and digests against plain code."""

import hashlib
import itertools
import random
import re

import pytest

from changelake.llm.conversation_repair import (
    _ROLE_OF,
    audit_conversations,
    cheapest_edits,
    fingerprint_repairs,
    repair_conversations,
    word_graph,
)

SCHEMA = "conv_id string, turn int, role string, text string, conv int, sign int, place int, audit int"

# Made up for the test: conversations with missing, doubled, cut off and misnamed turns.
TURNS = [
    ("sound", 0, "system", "Be brief."),
    ("sound", 1, "user", "Why?"),
    ("sound", 2, "assistant", "Because. \n"),
    ("gap", 3, "user", "One."),
    ("gap", 7, "assistant", "Two."),
    ("copies", 0, "user", "Same."),
    ("copies", 0, "user", "Same."),
    ("copies", 1, "assistant", "Yes!"),
    ("cut", 0, "user", "This ends"),
    ("cut", 1, "assistant", "Fine."),
    ("cut", 2, "user", "Next?"),
    ("roles", 0, "tool", "A."),
    ("roles", 1, None, "B."),
    ("roles", None, "", "C."),
    ("roles", 2, "assistant", "D."),
    ("nothing", None, None, None),
    ("nothing", 1, "user", " \t "),
    (None, 0, "user", "Who?"),
    (None, 1, "assistant", "You."),
]


def _all_edits(signature):
    """The cheapest edits, found by trying all with up to two inserted turns."""
    found = []
    for inserts in itertools.product(range(3), repeat=len(signature) + 1):
        if sum(inserts) > 2:
            continue
        slots = []
        for i, count in enumerate(inserts):
            slots += [[("I", 5, "u"), ("I", 5, "a")]] * count
            if i < len(signature):
                sign, more = signature[i], 5 if signature[i] in "SUAO" else 0
                slots.append([("D", 2, "")])
                if not sign.isdigit():
                    slots[-1] += [("K", more, sign.translate(_ROLE_OF)), ("R", 1 + more, "u"), ("R", 1 + more, "a")]
        for ways in itertools.product(*slots):
            if re.fullmatch("(s?(ua)+)?", "".join(role for _, _, role in ways)):
                found.append((sum(cost for _, cost, _ in ways), "".join(edit for edit, _, _ in ways)))
    return min(found)


def test_cheapest_edits_against_all_edits():
    rng = random.Random(3)
    for length in range(5):
        for _ in range(30):
            signature = "".join(rng.choice("suaoSUAO04uauaua") for _ in range(length))
            assert cheapest_edits(signature) == _all_edits(signature), signature


def test_long_conversations_share_the_word_graph():
    links, edits = word_graph()
    assert len(links) == len(edits) < 100
    assert cheapest_edits("ua" * 100_000) == (0, "K" * 200_000)


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*row, 1, 2, 3, 4) for row in TURNS], SCHEMA)


def test_faults_and_edits(turns):
    found = {r["conv_id"]: tuple(r)[1:] for r in audit_conversations(turns).collect()}
    assert found == {
        "sound": (0, 0, 0, 0, 0, 0, "KKK"),
        "gap": (3, 0, 0, 0, 0, 0, "KK"),
        "copies": (0, 0, 1, 0, 1, 2, "KDK"),
        "cut": (0, 0, 0, 1, 0, 4, "DRR"),
        "roles": (0, 0, 0, 0, 3, 3, "RRRK"),
        "nothing": (0, 2, 0, 0, 1, 4, "DD"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }


def test_repaired_turns_and_their_digest(spark, turns):
    audits = audit_conversations(turns)
    rows = repair_conversations(turns, audits).collect()
    lines = {}
    for r in sorted(rows, key=lambda r: r["place"]):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert lines["cut"] == ["user:Fine.", "assistant:Next?"]
    assert lines["roles"] == ["user:C.", "assistant:A.", "user:B.", "assistant:D."]
    assert "nothing" not in lines and lines["sound"][2] == "assistant:Because. \n"
    digests = {r["conv_id"]: r["sha256"] for r in fingerprint_repairs(turns, audits).collect()}
    assert digests == {conv: hashlib.sha256("\n".join(said).encode()).hexdigest() for conv, said in lines.items()}


def test_inserted_turns_are_empty(spark):
    # Made up for the test: deleting any turn costs more than adding the missing answer.
    said = ["Cut one", "Cut two", "Cut three", "Full.", "And?", "Right.", "Go on."]
    roles = ["user", "assistant", "user", "user", "assistant", "user", "assistant"]
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(zip(roles, said))], "conv_id int, turn int, role string, text string")
    audit = audit_conversations(turns).first()["audit"]
    letters = "".join(r[0] if t[-1] in ".?" else r[0].upper() for r, t in zip(roles, said))
    assert audit == cheapest_edits(letters)[1]
    repaired = repair_conversations(turns, audit_conversations(turns)).collect()
    assert all((r["edit"] == "I") == (r["text"] == "") for r in repaired)
    assert re.fullmatch("(s?(ua)+)?", "".join(r["role"][0] for r in sorted(repaired, key=lambda r: r["place"])))


def test_empty_table(turns):
    audits = audit_conversations(turns.limit(0))
    assert audits.count() == 0 and fingerprint_repairs(turns.limit(0), audits).count() == 0
