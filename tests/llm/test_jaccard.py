"""Shingle similarity join against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from barlytics.llm.jaccard import similar_documents
from tests.llm.conftest import odd_texts, prose


def shingles(text: str | None, width: int = 3) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def all_pairs(texts: list[str | None], percent: int) -> list[int]:
    """Smallest position that links reach from each text."""
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and component[i] != component[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return component


def edited(text: str, seed: int, edits: int) -> str:
    r, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[r.randrange(len(words))] = f"new{r.randrange(99)}"
    return " ".join(words[r.randrange(3) :])


@pytest.fixture(scope="module")
def texts():
    found = [t for t in odd_texts() if len(t or "") < 60_000]
    for size in (9, 12, 15, 19, 25, 40, 90, 200, 600):
        base = prose(size, size)
        found += [base, *[edited(base, k, k * size // 150) for k in range(9)]]
    passage = prose(77, 60)
    return found + [f"{prose(300 + k, 40)} {passage}" for k in range(20)]


@pytest.mark.parametrize("percent, tile_shingles", [(90, 1 << 21), (90, 500), (60, 1 << 21)])
def test_components_match_all_pairs(make, texts, percent, tile_shingles):
    got = {r.id: r for r in similar_documents(make(texts), min_percent=percent, tile_shingles=tile_shingles).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == [len(shingles(t)) for t in texts]
    assert [got[i].component_id for i in range(len(texts))] == all_pairs(texts, percent)


def test_rows_without_an_id_and_repeated_ids(make):
    base = prose(1, 50)
    rows = similar_documents(make([base, base, None, base], doc_id=[None, 7, None, 7])).collect()
    assert sorted((r.id or 0, r.n_shingles, r.component_id or 0) for r in rows) == [(0, 0, 0), (0, 48, 7), (7, 48, 7), (7, 48, 7)]


def test_empty_table(make):
    assert similar_documents(make(["x"]).limit(0)).collect() == []
