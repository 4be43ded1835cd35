"""Repeated passages against a brute-force version, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cohortlab.llm import repeats


def brute_force(texts: list[bytes]) -> list[tuple[int, int, bytes]]:
    starts = lambda t: range(len(t) - repeats.LENGTH + 1)
    counts = Counter(t[i : i + repeats.LENGTH] for t in texts for i in starts(t))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, dtype=bool)
        for i in starts(t):
            if counts[t[i : i + repeats.LENGTH]] > 1:
                gone[i : i + repeats.LENGTH] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((int(gone.sum()), runs, bytes(b for b, g in zip(t, gone, strict=False) if not g)))
    return out


def made_up_texts() -> list[str | None]:
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, short = prose(150), prose(50)
    exact = "".join(draw.choices("xyz", k=repeats.LENGTH))
    texts = [prose(n) for n in (1, 40, 300, 300)] + [None, "", shared, shared, shared]
    texts += [f"{prose(60)} {shared[a:b]} {prose(60)}" for a, b in ((0, 500), (100, 700), (50, 430), (200, 610), (0, 398))]
    texts += [f"{prose(5)}{exact}{prose(9)}", f"{prose(8)}{exact}", exact[1:] + prose(80), prose(80) + exact[:-1]]
    texts += [f"{prose(30)} {short} {prose(30)}" for _ in range(40)]
    copy = list(prose(400))
    for _ in range(12):
        changed = list(copy)
        for at in draw.sample(range(len(copy)), 4):
            changed[at] = draw.choice("#%&")
        texts.append("".join(changed))
    # Runs of one letter and of a short word overlap themselves.
    return [*texts, "a" * 399, "b" * 400, "c" * 900 + prose(3), "abc" * 200, prose(100) + "ab" * 205 + prose(100), "a" * 5 + "日本" * 100]


@pytest.mark.parametrize("crowd", [4096, 8])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "SHARD", 7)
    texts = made_up_texts()
    rows = [(i, t, i, b"") for i, t in enumerate(texts)] + [(None, "z" * 50, 0, b""), (3, texts[3], 0, b"")]  # a repeated row
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, start long, kept binary")).collect()
    expected = brute_force([(r[1] or "").encode() for r in rows])
    key = lambda r: (r[0] is None, r[0] or 0)
    assert [tuple(r) for r in sorted(found, key=key)] == sorted(((r[0], len((r[1] or "").encode()), *e) for r, e in zip(rows, expected, strict=True)), key=key)


def test_merged_transforms_equal_one_sorted_whole():
    draw = np.random.default_rng(3)
    strings = [np.append(draw.integers(1, 4, draw.integers(1, 30)), 0).astype(np.uint32) for _ in range(40)]
    depth = 31
    parts = [np.concatenate(strings[i : i + 10]) for i in range(0, 40, 10)]
    transforms = [repeats.transform(p)[1] for p in parts]
    places, shared = repeats.merge(transforms, depth)
    order, whole = repeats.transform(np.concatenate(strings))
    merged = np.empty_like(whole)
    merged[places] = np.concatenate(transforms)
    assert merged.tolist() == whole.tolist()
    flat = np.concatenate(strings)
    suffixes = [flat[i : i + int(np.argmax(flat[i:] == 0))].tolist() for i in order]
    common = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    assert shared[1:].tolist() == [common(a, b) for a, b in zip(suffixes, suffixes[1:])]


def test_surroundings_alone_at_their_anchor_are_not_merged(monkeypatch):
    draw = random.Random(5)
    around = [draw.randbytes(repeats.REST + repeats.SYMBOL + more) for more in (0, 7, 30)]
    copies = np.array([2, 1, 3])
    merged = [(int(w[0]), int(w[-1]) + repeats.LENGTH) if len(w) else None for w in repeats.repeated_windows(around, copies)]
    given = []
    monkeypatch.setattr(repeats, "repeated_windows", lambda a, n: given.append(a) or [np.array([0])] * len(a))
    assert repeats.repeated_parts(np.array([4, 5, 6]), around, copies) == merged == [(0, repeats.LENGTH), None, (0, repeats.LENGTH + 30)]
    assert not given
    assert repeats.repeated_parts(np.array([4, 6, 6]), around, copies)[0] == merged[0]
    assert given == [around[1:]]


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
