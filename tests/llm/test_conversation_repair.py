"""Conversation repair against a search of all edits, and on odd conversations."""

import random
import re
from itertools import product

from threadscope.llm.conversation_repair import cheapest_edits, repair

SCHEMA = "conv_id long, turn long, role string, text string"


def _all_edits(symbols):
    """(cost, audit) of the cheapest edits, found by trying all with at most two insertions."""
    gaps = [""] * (len(symbols) + 1)
    places = [gaps] + [[*gaps[:i], r, *gaps[i + 1 :]] for i in range(len(gaps)) for r in ("u", "a", "ua", "au")]
    places += [[a if k == i else b if k == j else "" for k in range(len(gaps))] for i in range(len(gaps)) for j in range(i) for a in "ua" for b in "ua"]
    turns = []
    for s in symbols:
        cut = 5 * s.isupper()
        turns.append([(2, "D", "")] if s == "-" else [(2, "D", ""), (cut, "K", s.lower()), (1 + cut, "R", "u"), (1 + cut, "R", "a")])
    best = []
    for inserted in places:
        for chosen in product(*turns):
            roles = inserted[0] + "".join(c[2] + i for c, i in zip(chosen, inserted[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "I" * len(inserted[0]) + "".join(c[1] + "I" * len(i) for c, i in zip(chosen, inserted[1:]))
                best.append((sum(c[0] for c in chosen) + 5 * sum(map(len, inserted)), audit))
    return min(best)


def test_cheapest_edits_match_a_full_search():
    rng = random.Random(1)
    cases = [*map("".join, product("suaxSUAX-", repeat=2)), *("".join(rng.choice("suaxSUA-") for _ in range(rng.randint(3, 4))) for _ in range(150))]
    assert all(cheapest_edits(c) == _all_edits(c) for c in cases)


def test_long_conversations_cost_the_same_from_left_to_right():
    rng = random.Random(2)
    symbols = "".join(rng.choice("uuuaaasxUA-") for _ in range(3000))
    steps = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
    cost = {0: 0}

    def inserted(cost):
        for _ in range(3):
            for role in "ua":
                for p, q in steps[role].items():
                    if p in cost:
                        cost[q] = min(cost.get(q, 10**9), cost[p] + 5)
        return cost

    for s in symbols:
        before, cost = inserted(cost), {}
        for p, c in before.items():
            cut = 5 * s.isupper()
            for more, q in [(2, p)] + ([] if s == "-" else [(cut, steps.get(s.lower(), {}).get(p)), *((1 + cut, steps[r].get(p)) for r in "ua")]):
                if q is not None:
                    cost[q] = min(cost.get(q, 10**9), c + more)
    got, audit = cheapest_edits(symbols)
    assert got == min(c for q, c in inserted(cost).items() if q in (0, 3))
    assert len(audit) - audit.count("I") == len(symbols)


def test_repairs_faulty_conversations(spark):
    # Chat turns made up for the test.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 5, "user", "One."), (2, 7, "user", "Two."), (2, 7, "user", "Two."), (2, 9, "assistant", "Three"), (2, 12, "assistant", "\t"),
        (3, None, "user", None), (3, None, None, "Odd."), (None, 1, "user", "Lost."), (None, 2, "assistant", "Found. \n"),
        (4, 3, "assistant", "Late answer."), (4, 1, "user", "A question: " + "why " * 100_000 + "?"), (4, 2, "bot", "Advert!"),
    ]
    df = spark.createDataFrame([(*t, 1, "x") for t in turns], SCHEMA + ", cost int, audit string").repartition(5)
    got = {r.conv_id: r for r in repair(df).collect()}
    facts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert facts == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 1, 1, 1, 3, 7, "KRDDD"), 3: (0, 1, 0, 0, 1, 4, "DD"),
        None: (0, 0, 0, 0, 0, 0, "KK"), 4: (0, 0, 0, 0, 2, 2, "KDK"),
    }
    assert [tuple(t) for t in got[2].repaired] == [("user", "One."), ("assistant", "Two.")] and got[3].repaired == []
    assert [t.role for t in got[4].repaired] == ["user", "assistant"] and len(got[4].repaired[0].text) > 400_000


def test_empty_table(spark):
    assert repair(spark.createDataFrame([], SCHEMA)).count() == 0
