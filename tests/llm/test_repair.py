"""Conversation repair against a search of all edits, on made-up turns."""

from __future__ import annotations

import itertools
import random
import re
from functools import cache

from cohortlab.llm import repair

ORDER = re.compile("(s?(ua)+)?")


@cache
def cheapest_by_search(symbols: str) -> tuple[int, str]:
    """Try every edit of every turn, with up to three inserts in a row."""
    best = []

    def go(rest: str, cost: int, edits: str, roles: str, inserts: int) -> None:
        # Deleting all turns is always possible, so nothing dearer need be followed.
        if cost > 4 * len(symbols):
            return
        if not rest and ORDER.fullmatch(roles):
            best.append((cost, edits))
        if inserts < 3:
            for role in "ua":
                go(rest, cost + 3, edits + "I", roles + role, inserts + 1)
        if rest:
            go(rest[1:], cost + 4, edits + "D", roles, 0)
            if rest[0] != "x":
                stays = cost + (3 if rest[0].isupper() else 0)
                go(rest[1:], stays, edits + "K", roles + rest[0].lower(), 0)
                for role in "ua":
                    go(rest[1:], stays + 3, edits + "R", roles + role, 0)

    go(symbols, 0, "", "", 0)
    return min(best)


def test_cheapest_edits_equal_a_search_of_all():
    sequences = ["".join(s) for n in (1, 2, 3) for s in itertools.product("suaoxUA", repeat=n)]
    sequences += ["".join(random.Random(i).choices("suaoxUA", k=4)) for i in range(60)]
    assert repair.cheapest_edits(sequences) == [cheapest_by_search(s) for s in sequences]


def test_rules_keep_sequences_and_results_whole():
    sequences = ["s" + "ua" * 400, "u" * 7, "uauaUauaxua" * 50, "a", "".join(random.Random(1).choices("suaoxUA", k=3000))]
    compressed, rules = repair.find_rules(sequences)
    spell = lambda i: rules[i] if isinstance(rules[i], str) else spell(rules[i][0]) + spell(rules[i][1])
    assert ["".join(map(spell, symbols)) for symbols in compressed] == sequences
    assert len(compressed[0]) < 40
    # Without any rule, turn by turn, the results are the same.
    for symbols, (cost, edits) in zip(sequences, repair.cheapest_edits(sequences), strict=True):
        ways = [(0, ""), None, None, None]
        for symbol in symbols:
            ways = repair.follow(ways, repair.turn_matrix(symbol))
        ways = repair.follow(ways, repair._inserts())
        expected = repair.cheaper(ways[0], ways[3])
        assert (cost, edits) == (expected[0], "".join(repair.letters(expected[1])))


def test_faults_and_repaired_turns(spark):
    turns = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 3, "user", "Well"),
        (1, 5, "user", " \n"),
        (2, None, None, None),
        (2, None, "tool", "Done."),
        (3, 4, "user", "Hi."),
        (3, 5, "assistant", "Hi.\u00a0 "),
        (3, 6, "user", "x" * 100_000 + "!"),
        (3, 7, "assistant", "Yes!  "),
        (None, 1, "assistant", "Lost."),
    ]
    table = spark.createDataFrame([(*t, "other") for t in turns], "conv_id long, turn int, role string, text string, cost string")
    found = {r["conv_id"]: r for r in repair.repair_conversations(table).collect()}
    counts = lambda r: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"])
    assert counts(found[1]) == (2, 1, 1, 1, 3)
    assert (found[1]["cost"], found[1]["audit"]) == cheapest_by_search("suxUx")
    assert counts(found[2]) == (0, 1, 0, 0, 1) and (found[2]["cost"], found[2]["audit"], found[2]["roles"]) == (8, "DD", [])
    # A no-break space is no white space here, so the turn before it is truncated.
    assert counts(found[3]) == (0, 0, 0, 1, 0) and found[3]["audit"] == "KKKK" and found[3]["texts"] == [t[3] for t in turns[7:11]]
    assert found[None]["audit"] == "IK" and found[None]["roles"] == ["user", "assistant"] and found[None]["texts"] == ["", "Lost."]
    assert repair.repair_conversations(table.limit(0)).count() == 0


def test_equal_sequences_are_solved_once(monkeypatch):
    solved = []
    monkeypatch.setattr(repair, "cheapest_edits", lambda sequences: solved.extend(sequences) or [(0, "KK") for _ in sequences])
    repair._repair([(i, [0, 1], [("user", f"{i}?"), ("assistant", "Yes.")]) for i in range(50)])
    assert solved == ["ua"]
