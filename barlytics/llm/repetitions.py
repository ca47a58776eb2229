"""Finds passages that repeat themselves: loops of generated text, stuck scrapers, pasted blocks.

A run is a stretch of words with a smallest period, at least twice as long as that period, that no
neighbouring word continues. All runs of a text are found in four steps:

1. Suffix trees of the text and of its reversal, built by Ukkonen's method.
2. Euler tours of both trees. The longest common extension of two places is the depth of the lowest
   common ancestor of their leaves, a minimum over part of the tour that a sparse table gives at once.
3. The longest Lyndon word at every place, under the order of the symbols and under its reverse. Every run
   holds a period that is such a word (Bannai et al., "The Runs Theorem").
4. Each of these words is extended to both sides. Those that reach twice their length are runs.

Trees are built only over stretches in which every word belongs to a short sequence that occurs twice in
the stretch. No run reaches beyond one, and most texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.substrings import split_words

MIN_WORDS = 12


def suffix_tree(symbols: list[int]) -> tuple[list[dict[int, int] | None], list[int], list[int]]:
    """Children by first symbol, and where each node's edge label starts and ends in ``symbols``.

    The last symbol must occur once, so that every suffix has a leaf. Node 0 is the root; leaves have no children.
    """
    n = len(symbols)
    children: list[dict[int, int] | None] = [{}]
    first, last, link = [0], [0], [0]
    node = matched = waiting = 0  # the place reached, and how many suffixes are not in the tree yet
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            at = i - matched
            below = children[node]
            child = below.get(symbols[at])
            if child is None:
                below[symbol] = len(first)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                size = last[child] - first[child]
                if matched >= size:
                    node = child
                    matched -= size
                    continue
                middle = first[child] + matched
                if symbols[middle] == symbol:
                    matched += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                fork = len(first)
                below[symbols[at]] = fork
                children.append({symbols[middle]: child, symbol: fork + 1})
                first.append(first[child])
                last.append(middle)
                link.append(0)
                first[child] = middle
                if unlinked:
                    link[unlinked] = fork
                unlinked = fork
            children.append(None)
            first.append(i)
            last.append(n)
            link.append(0)
            waiting -= 1
            if node:
                node = link[node]
            elif matched:
                matched -= 1
    return children, first, last


def tour(tree: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank of every suffix in symbol order, the depths between neighbours there, and its rank in reversed order.

    The depths are the Euler tour without what no minimum needs: where it turns from one leaf to the next.
    The end of the text, symbol 0, comes before all others in both orders. The reversed order is therefore
    read backwards from the tour with such leaves put after the rest of their parent's.
    """
    children, first, last = tree
    nodes, end = len(first), last[-1] - 1
    ascending, turns, descending = [], [], []
    depth = [0] * nodes  # of the place above each node's edge
    stack = [0]
    while stack:
        node = stack.pop()
        if node < 0:
            turns.append(depth[~node] + last[~node] - first[~node])
        elif node >= nodes:
            descending.append(end - depth[node - nodes])
        elif (below := children[node]) is None:
            ascending.append(first[node] - depth[node])
            if first[node] < end:
                descending.append(first[node] - depth[node])
        else:
            if 0 in below:
                stack.append(below[0] + nodes)
            down = depth[node] + last[node] - first[node]
            for symbol in sorted(below, reverse=True):
                child = below[symbol]
                depth[child] = down
                stack.append(child)
                stack.append(~node)
            stack.pop()
    ranks = np.empty((2, len(ascending)), np.int64)
    ranks[0, ascending] = ranks[1, descending[::-1]] = np.arange(len(ascending))
    return ranks[0], np.array(turns, np.int64), ranks[1]


class Extensions:
    """Longest common extensions of places in a text, many at a time."""

    def __init__(self, rank: np.ndarray, turns: np.ndarray):
        self.rank, self.levels, step = rank, [turns], 1
        while 2 * step <= len(turns):
            self.levels.append(np.minimum(self.levels[-1][:-step], self.levels[-1][step:]))
            step *= 2

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        a, b = self.rank[one], self.rank[other]
        a, b = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((b - a).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            own = np.flatnonzero(level == k)
            table = self.levels[k]
            out[own] = np.minimum(table[a[own]], table[b[own] - (1 << int(k))])
        return out


def lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each place: up to the next suffix that is smaller."""
    values = rank.tolist()
    ends, open_places = [0] * len(values), []
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            ends[open_places.pop()] = i
        open_places.append(i)
    return np.array(ends[:-1], np.int64) - np.arange(len(values) - 1)


def runs_within(symbols: list[int], min_words: int) -> np.ndarray:
    """Rows (start, length, period) of all runs of a stretch, in this order. Symbols are above zero."""
    n = len(symbols)
    rank, turns, other_rank = tour(suffix_tree([*symbols, 0]))
    forward, backward = Extensions(rank, turns), Extensions(*tour(suffix_tree([*reversed(symbols), 0]))[:2])
    at = np.tile(np.arange(n), 2)
    period = np.concatenate([lyndon_lengths(rank), lyndon_lengths(other_rank)])
    right = forward(at, at + period)
    left = backward(n - at, n - at - period)
    found = np.stack([at - left, period + left + right, period], axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(2 * period, min_words)], axis=0)


def repeating_stretches(words: list[bytes], min_words: int) -> Iterator[tuple[int, int]]:
    """(start, end) of stretches that can hold runs of ``min_words`` words.

    A run repeats sequences of half that size, and all its words belong to such sequences. Equal hashes
    stand for equal sequences here; a chance hit only makes a stretch longer.
    """
    size = (min_words + 1) // 2
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    sequences = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for j in range(size):
        sequences = sequences * np.uint64(0xD6E8FEB86659FD93) + codes[j : j + len(sequences)]
    open_stretches = [(0, len(words))]
    while open_stretches:
        start, end = open_stretches.pop()
        if end - start < min_words:
            continue
        own = sequences[start : end - size + 1]
        ordered = np.sort(own)
        repeated = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(repeated):
            continue
        twice = repeated[np.minimum(np.searchsorted(repeated, own), len(repeated) - 1)] == own
        edge = np.zeros(end - start + 1, np.int32)
        edge[: len(own)] += twice
        edge[size : size + len(own)] -= twice
        bounds = np.flatnonzero(np.diff(np.cumsum(edge) > 0, prepend=False))
        pieces = [(start + a, start + b) for a, b in bounds.reshape(-1, 2).tolist()]
        if pieces == [(start, end)]:
            yield start, end
        else:
            open_stretches += pieces


def find_runs(words: list[bytes], min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs of at least ``min_words`` words, by start and period."""
    found = [np.empty((0, 3), np.int64)]
    for start, end in repeating_stretches(words, min_words):
        number: dict[bytes, int] = {}
        symbols = [number.setdefault(w, len(number) + 1) for w in words[start:end]]
        found.append(runs_within(symbols, min_words) + [start, 0, 0])
    rows = np.concatenate(found)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def collapse_repetitions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(``id``, ``n_words``, ``runs``, ``text``) per row: all runs, and the text with one period left of each.

    Words are separated by ASCII white space, unchanged, and numbered from 0. ``runs`` holds (start, length,
    period) by start and period. The text holds the remaining words, joined by blanks. NULL and blank texts have
    no words, no runs and an empty text. Every row is judged by itself, so repeated rows and ids have equal results.
    """

    @F.pandas_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = split_words(text)
            runs = find_runs(words, min_words)
            n = len(words)
            if len(runs):
                edge = np.zeros(n + 1, np.int64)
                np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
            listed = [{"start": s, "length": size, "period": p} for s, size, p in runs.tolist()]
            rows.append((n, listed, b" ".join(words).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "runs", "text"])

    return docs.select(F.col(f"`{id_col}`").alias("id"), collapse(F.col(f"`{text_col}`")).alias("found")).select("id", "found.*")
