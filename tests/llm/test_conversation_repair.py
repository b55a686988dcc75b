"""Conversation repair against a search over all edits, on chat turns made up for these tests."""

import random
from functools import lru_cache

import pytest

from scanflow.llm import conversation_repair
from scanflow.llm.conversation_repair import ConversationRepair

SPACE = " \t\n\x0b\x0c\r"
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def searched(turns):
    """What ``report`` and ``turns`` should say about one conversation's ``turn, role, text``."""
    turns = sorted(((n, role or "", text or "") for n, role, text in turns),
                   key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    seen, faults = set(), ""
    for _, role, text in turns:
        bare = text.strip(SPACE)
        faults += "b" if not bare else "d" if (role, text) in seen else "-" if bare[-1] in ".!?" else "t"
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(place, before, added):
        """Least ``cost, letters, turns`` from here on."""
        ways = [(0, "", ())] if place == len(turns) and before in ("", "a") else []

        def take(letter, cost, place, before, added, turn=()):
            rest = best(place, before, added)
            ways.append((cost + rest[0], letter + rest[1], turn + rest[2]))

        for initial, name in NAMES.items():
            if initial in NEXT[before] and added < 3:
                take("I", 3, place, initial, added + 1, ((name, ""),))
        if place < len(turns):
            _, role, text = turns[place]
            take("D", 4, place + 1, before, 0)
            extra = 3 * (faults[place] == "t")
            if faults[place] in "t-":
                if role[:1] in NEXT[before]:
                    take("K", extra, place + 1, role[:1], 0, ((role, text),))
                for initial, name in NAMES.items():
                    if initial in NEXT[before]:
                        take("R", 3 + extra, place + 1, initial, 0, ((name, text),))
        return min(ways, default=(1000, "", ()))

    cost, audit, left = best(0, "", 0)
    numbers = [n for n, _, _ in turns if n is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return ([max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
             *map(faults.count, "bdt"), sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit],
            list(left))


def made_turns():
    rng, rows = random.Random(6), []
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Fine.", "Really?", "cut off", "", None, " \n", "Yes! ", "é.", "no"]
    for conversation in range(150):
        for turn in range(rng.randint(1, 9)):
            rows += [(conversation or None, rng.choice([turn, turn, turn + 3, None]), rng.choice(roles),
                      rng.choice(texts) if rng.random() < 0.5 else f"Turn {rng.random()}.")] * rng.choice([1, 1, 1, 3])
    return rows


@pytest.mark.parametrize("bits", [2, 14])
def test_edits_equal_a_search_over_all(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "FRAGMENT_BITS", bits)
    rows = made_turns()
    repair = ConversationRepair(spark.createDataFrame(
        [(*row, "-") for row in rows], "conv_id long, turn long, role string, text string, symbol string"))
    report = {r["conv_id"]: list(r)[1:] for r in repair.report().collect()}
    turns = {}
    for r in sorted(repair.turns().collect(), key=lambda r: (r["fragment"], r["step"])):
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    for conversation in {row[0] for row in rows}:
        faults, left = searched([row[1:] for row in rows if row[0] == conversation])
        assert report.pop(conversation) == faults
        assert turns.get(conversation, []) == left
    assert not report


def test_long_runs_and_no_rows(spark):
    rows = [(1, i, "user", f"Question {i}?") for i in range(3000)] + [(2, 0, "user", "Same.")] * 5000
    made = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in ConversationRepair(made).report().collect()}
    # Of two questions in a row, the second becomes an answer.
    assert found[1]["audit"] == "KR" * 1500 and found[1]["cost"] == 4500
    # The first of the equal turns stays, and an answer is added.
    assert found[2]["duplicate"] == 4999 and found[2]["illegal"] == 4999
    assert found[2]["cost"] == 4 * 4999 + 3 and found[2]["audit"].count("D") == 4999
    assert ConversationRepair(made.where("false")).report().count() == 0
