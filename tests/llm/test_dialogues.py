"""Repairs against a search through all edits.  The turns are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from shelterspark.llm import dialogues


def every_repair(turns, found):
    """All (cost, letters, roles) of edits that leave a sound conversation, with one insertion at most between turns."""
    def go(i, inserted):
        if not inserted:
            for cost, audit, roles in go(i, True):
                for r in ("user", "assistant"):
                    yield cost + 3, "I" + audit, [r, *roles]
        if i == len(turns):
            yield 0, "", []
            return
        extra = 3 * (found[i] == "truncated")
        for cost, audit, roles in go(i + 1, False):
            yield cost + 4, "D" + audit, roles
            if found[i] not in ("blank", "duplicate"):
                yield cost + extra, "K" + audit, [turns[i][0], *roles]
                for r in ("user", "assistant"):
                    yield cost + 3 + extra, "R" + audit, [r, *roles]

    return [r for r in go(0, False) if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role in r[2]))]


def test_cheapest_edits_are_the_first_of_all_that_work():
    rng = random.Random(3)
    for n in [0, 1, 1, 2, 2] + [3] * 25 + [4] * 12:
        turns = [(rng.choice(["system", "user", "assistant", "tool", " "]), rng.choice(["Yes.", "No!", "cut", "", "Why?", " \t"])) for _ in range(n)]
        found = dialogues.faults(turns)
        cost, audit, roles = min(every_repair(turns, found))
        assert dialogues.cheapest_edits([r[:1] for r, _ in turns], found) == (cost, audit)
        assert [role for role, _ in dialogues.edited(turns, audit)] == roles


def test_report_of_made_up_conversations(spark):
    rows = [
        (1, 0, "user", "Hello?", 9), (1, 3, "assistant", "Yes.", 9), (1, 3, "assistant", "Yes.", 9),
        (2, None, "system", "Be kind.", 9), (2, 2, "assistant", "I will", 9), (2, 5, None, None, 9),
        (None, 1, "user", "Anyone?", 9),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost long").repartition(3)
    named = spark.createDataFrame([(1,), (2,), (3,), (3,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in dialogues.repair_report(turns, named).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert found == {
        1: (2, 0, 1, 0, 1, 4, "KKD", digest("user:Hello?\nassistant:Yes.")),
        2: (2, 1, 0, 1, 2, 10, "KIKD", digest("system:Be kind.\nuser:\nassistant:I will")),
        3: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 3, "KI", digest("user:Anyone?\nassistant:")),
    }
    assert dialogues.repair_report(turns.limit(0), named.limit(0)).count() == 0


def test_long_conversations():
    turns = [("user", f"Question {i}?") for i in range(3000)]
    cost, audit = dialogues.cheapest_edits(["u"] * 3000, dialogues.faults(turns))
    assert (cost, audit) == (3 * 1500, "KR" * 1500)
