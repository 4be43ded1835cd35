"""Repairing the order of turns in conversations at the least cost.

A conversation should be an optional system turn, then pairs of a user's and an
assistant's turn. Each turn is a symbol for its role and fault. Re-Pair finds
the pairs of symbols that recur and makes each a rule. A rule has one matrix
of the cheapest edits between any two states of the order, built from the
matrices of its parts, and every conversation that holds the rule shares it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.tables import to_batch

SPACE = " \t\n\v\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED = 3

# States: nothing yet, after the system's turn, after a user's, after an assistant's; and where each role leads.
STATES, ENDS = 4, (0, 3)
STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
FOLLOWS = {"su", "ua", "au"}

# Turns that are repaired together, but for a longer conversation, and the share of symbols that a rule must save.
LOT, WORTH = 50_000, 0.005

REPAIRED = pa.schema(
    [
        *[(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        ("audit", pa.string()),
        ("roles", pa.list_(pa.string())),
        ("texts", pa.list_(pa.string())),
    ]
)

# A rope is a string of edits, or a pair of ropes. A matrix has (cost, rope) or None for each two states.
Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def letters(rope: Rope) -> Iterator[str]:
    waiting = [rope]
    while waiting:
        top = waiting.pop()
        if isinstance(top, str):
            yield from top
        else:
            waiting += top[::-1]


def comes_first(a: Rope, b: Rope) -> bool:
    """Whether the edits `a` sort before `b`.

    Neither begins with the other where both repair the same turns at the same
    cost: the rest could only be inserts, which cost something.
    """
    while isinstance(a, tuple) and isinstance(b, tuple) and a[0] is b[0]:
        a, b = a[1], b[1]
    return next((x < y for x, y in zip(letters(a), letters(b), strict=False) if x != y), False)


def cheaper(a: tuple[int, Rope] | None, b: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    """The cheaper of two ways, or of equals the one that sorts first."""
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return a if a[0] < b[0] else b
    return b if comes_first(b[1], a[1]) else a


def follow(row: list, matrix: Matrix) -> list:
    """The cheapest ways from where `row` comes from, through one of its states, to each state of the matrix."""
    out: list = [None] * STATES
    for way, onward in zip(row, matrix, strict=True):
        if way is not None:
            for state, step in enumerate(onward):
                if step is not None:
                    rope = (way[1], step[1]) if way[1] and step[1] else way[1] or step[1]
                    out[state] = cheaper(out[state], (way[0] + step[0], rope))
    return out


def times(a: Matrix, b: Matrix) -> Matrix:
    return [follow(row, b) for row in a]


@lru_cache(maxsize=1)
def _inserts() -> Matrix:
    """Any useful number of inserted turns; more than three in a row lead nowhere new."""
    step = [[(0, "") if i == j else None for j in range(STATES)] for i in range(STATES)]
    for role in "ua":
        for i, j in STEPS[role].items():
            step[i][j] = (COST[INSERT], INSERT)
    return times(times(step, step), step)


@lru_cache(maxsize=None)
def turn_matrix(symbol: str) -> Matrix:
    """Inserts, then one turn. A symbol is a role's initial, in capitals for a truncated turn; "x" must be deleted."""
    ways: Matrix = [[(COST[DELETE], DELETE) if i == j else None for j in range(STATES)] for i in range(STATES)]
    extra = TRUNCATED if symbol.isupper() else 0
    if symbol != "x":
        for edit, role in ((KEEP, symbol.lower()), (REROLE, "u"), (REROLE, "a")):
            for i, j in STEPS.get(role, {}).items():
                ways[i][j] = cheaper(ways[i][j], (COST[edit] + extra, edit))
    return times(_inserts(), ways)


def find_rules(sequences: list[str]) -> tuple[list[np.ndarray], list[str | tuple[int, int]]]:
    """The sequences in terms of symbols, and what each symbol is: a turn, or a pair of earlier symbols.

    The most frequent pair of neighbours becomes a symbol, again and again,
    as long as that saves a worthwhile share of all symbols.
    """
    alphabet = sorted(set("".join(sequences)))
    codes = {ord(symbol): chr(i + 1) for i, symbol in enumerate(alphabet)}
    # Zero parts the sequences.
    flat = np.frombuffer("\0".join([s.translate(codes) for s in sequences]).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    rules: list[str | tuple[int, int]] = ["", *alphabet]
    while len(flat) > 1:
        pairs = np.where((flat[:-1] > 0) & (flat[1:] > 0), flat[:-1] * len(rules) + flat[1:], -1)
        counts = np.bincount(pairs[pairs >= 0], minlength=1)
        best = int(counts.argmax())
        if counts[best] < max(2, WORTH * len(flat)):
            break
        at = np.flatnonzero(pairs == best)
        if best // len(rules) == best % len(rules):  # of three equal neighbours only the first two make a pair
            run = np.cumsum(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
        flat[at] = len(rules)
        flat = np.delete(flat, at + 1)
        rules.append(divmod(best, len(rules)))
    cuts = np.flatnonzero(flat == 0)
    return [part[part > 0] for part in np.split(flat, cuts)], rules


def cheapest_edits(sequences: list[str]) -> list[tuple[int, str]]:
    """Cost and edits of the cheapest repair of each sequence of turns, ties to the edits that sort first."""
    compressed, rules = find_rules(sequences)
    matrices: list[Matrix] = [[]]
    for rule in rules[1:]:
        matrices.append(turn_matrix(rule) if isinstance(rule, str) else times(matrices[rule[0]], matrices[rule[1]]))
    found = []
    for symbols in compressed:
        ways: list = [(0, ""), None, None, None]
        for symbol in symbols:
            ways = follow(ways, matrices[symbol])
        ways = follow(ways, _inserts())
        cost, rope = cheaper(ways[ENDS[0]], ways[ENDS[1]])
        found.append((cost, "".join(letters(rope))))
    return found


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The role and text of each turn after the edits."""
    out, left, state = [], iter(turns), 0
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit != DELETE:
            if edit != KEEP:
                role = "assistant" if state == 2 else "user"
            state = STEPS[role[0]][state]
            out.append((role, text))
    return out


def _faults(turns: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """A symbol for each turn, and how many are blank, repeated and truncated, each by its first fault."""
    symbols, counts, seen = [], [0, 0, 0], set()
    for role, text in turns:
        inner = text.rstrip(SPACE)
        initial = role[:1] if role[:1] in STEPS else "o"
        if not inner:
            fault, symbol = 0, "x"
        elif (role, text) in seen:
            fault, symbol = 1, "x"
        elif inner[-1] not in ".!?":
            fault, symbol = 2, initial.upper()
        else:
            fault, symbol = None, initial
        seen.add((role, text))
        symbols.append(symbol)
        if fault is not None:
            counts[fault] += 1
    return "".join(symbols), counts


def _repair(conversations: list[tuple[int, list[int], list[tuple[str, str]]]]) -> pa.RecordBatch:
    """Repair (conv_id, turn numbers, turns) of several conversations; equal sequences are solved once."""
    marked = [_faults(turns) for _, _, turns in conversations]
    sequences = sorted({symbols for symbols, _ in marked})
    solved = dict(zip(sequences, cheapest_edits(sequences), strict=True))
    rows: dict[str, list] = {name: [] for name in REPAIRED.names}
    for (conv_id, numbers, turns), (symbols, counts) in zip(conversations, marked, strict=True):
        cost, audit = solved[symbols]
        illegal = sum(a[:1] + b[:1] not in FOLLOWS for (a, _), (b, _) in zip(turns, turns[1:], strict=False))
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        roles, texts = zip(*fixed, strict=True) if (fixed := apply_edits(turns, audit)) else ((), ())
        for name, value in zip(REPAIRED.names, (conv_id, gaps, *counts, illegal, cost, audit, roles, texts), strict=True):
            rows[name].append(value)
    return to_batch(rows, REPAIRED)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that mend its order, and the roles and texts after them.

    `rows` has conv_id, turn, role and text; turns are taken in order of turn,
    missing numbers first, those with equal numbers by role and text. The right
    order is an optional system turn, then a user's and an assistant's in turn,
    or nothing at all; a role counts by its first letter.

    A turn's first fault counts: blank, duplicate (role and text stood earlier)
    or truncated (it does not end in `.`, `!` or `?`). gaps counts the missing
    turn numbers and illegal the neighbours in a wrong order, both before the
    repair. Edits are D to delete a turn (cost 4; a must for blank turns and
    duplicates), I to insert an empty user's or assistant's turn (3), K to keep
    a turn and R to give it the role of user or assistant (3). A truncated turn
    that stays costs 3. audit has the edits in order; of equally cheap ones it
    is the first in the alphabet.

    Missing roles and texts count as empty. Rows without a conv_id form one
    conversation. Other columns are ignored; an empty table gives an empty
    result. A task holds the turns of its longest conversation at once.
    """
    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]]
    ordered = rows.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list = []
        n = 0
        for batch in batches:
            for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if not waiting or waiting[-1][0] != conv_id:
                    if n >= LOT:
                        yield _repair(waiting)
                        waiting, n = [], 0
                    waiting.append((conv_id, [], []))
                if turn is not None:
                    waiting[-1][1].append(turn)
                waiting[-1][2].append((role, text))
                n += 1
        if waiting:
            yield _repair(waiting)

    numbers = ", ".join(f"{name} bigint" for name in REPAIRED.names[:7])
    return ordered.mapInArrow(run, f"{numbers}, audit string, roles array<string>, texts array<string>")
