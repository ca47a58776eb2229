"""Repetition finder against a plain search over all periods, on small texts made up for the test."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from barlytics.llm.repetitions import collapse_repetitions, find_runs, suffix_tree
from barlytics.llm.substrings import split_words
from tests.llm.conftest import odd_texts


def plain_runs(words: list, min_words: int) -> list[tuple[int, int, int]]:
    """Tries every period, the smallest first, and follows equal words as far as they go."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and (length := end + period - start) >= max(2 * period, min_words):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=60), st.integers(1, 9), st.integers(0, 60), st.sampled_from([2, 3, 5, 12]))
@settings(max_examples=400, deadline=None)
def test_runs_match_plain_search(words, period, tail, min_words):
    words = words + [words[-period:][i % min(period, len(words))] for i in range(tail if words else 0)]
    assert [tuple(r) for r in find_runs(words, min_words).tolist()] == plain_runs(words, min_words)


def test_tree_has_a_leaf_for_every_suffix():
    symbols = [1, 2, 1, 2, 2, 1, 1, 2, 0]
    children, first, last = suffix_tree(symbols)
    paths, stack = [], [(0, ())]
    while stack:
        node, path = stack.pop()
        path += tuple(symbols[first[node] : last[node]])
        if children[node] is None:
            paths.append(path)
        else:
            stack += [(child, path) for child in children[node].values()]
    assert sorted(paths) == sorted(tuple(symbols[i:]) for i in range(len(symbols)))


def test_collapses_whole_texts(spark, make):
    loop = "again and " * 30
    texts = [*odd_texts(), "before " + loop + "after", " ".join(f"w{i % 700}" for i in range(5_000))]
    rows = {r.id: r for r in collapse_repetitions(make(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = split_words(text)
        runs = plain_runs(words, 12) if len(words) < 6_000 else []
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert rows[i].n_words == len(words)
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].text == b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()


def test_empty_table(make):
    assert collapse_repetitions(make(["x"]).limit(0)).collect() == []
