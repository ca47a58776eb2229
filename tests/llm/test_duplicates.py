"""Exact copies, near copies and repeated passages against brute-force versions."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from barlytics.llm import simhash, substrings
from barlytics.llm.components import connected_components
from barlytics.llm.exact import exact_duplicates
from barlytics.llm.substrings import drop_repeated_passages
from tests.llm.conftest import odd_texts


def test_exact_groups_equal_grouping_by_text(odd_docs):
    rows = odd_docs.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(r.doc_id)
    expected = sorted(
        ((r.doc_id, r.text or "", max((i for i in groups[r.text or ""] if i is not None), default=None), len(groups[r.text or ""])) for r in rows), key=str
    )
    got = exact_duplicates(odd_docs)
    assert got.columns == [*odd_docs.columns, "keep_id", "group_size", "kept"]
    got = got.collect()
    assert sorted(((r.doc_id, r.text or "", r.keep_id, r.group_size) for r in got), key=str) == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_exact_groups_of_an_empty_table(odd_docs):
    assert exact_duplicates(odd_docs.limit(0)).count() == 0


def brute_fingerprint(text: str | None, width: int) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints: list[int], ids: list[int | None], bits: int) -> list[int | None]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, i in zip(group, ids):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    return [least.get(g) for g in group]


def test_fingerprints_and_components(odd_docs):
    rows = odd_docs.collect()
    prints = [brute_fingerprint(r.text, 4) for r in rows]
    components = brute_components(prints, [r.doc_id for r in rows], 4)
    expected = sorted(((r.doc_id, p, c) for r, p, c in zip(rows, prints, components)), key=str)
    got = simhash.near_duplicates(odd_docs, shingle_words=4).collect()
    assert sorted(((r.id, r.print % 2**64, r.component_id) for r in got), key=str) == expected
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("anchor_rows", [4096, 16])
def test_no_link_between_fingerprints_is_lost(spark, monkeypatch, anchor_rows):
    """Chains of changes of one to five bits around a few centres, with and without crowded anchors."""
    monkeypatch.setattr(simhash, "ANCHOR_ROWS", anchor_rows)
    r = random.Random(3)
    prints = []
    for _ in range(12):
        value = r.getrandbits(64)
        for _ in range(25):
            prints.append(value)
            for bit in r.sample(range(64), r.randint(1, 5)):
                value ^= 1 << bit
    prints = sorted(set(prints))
    expected = brute_components(prints, list(range(len(prints))), 4)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    edges = simhash.near_edges(spark.createDataFrame([(p,) for p in signed], "print long"))
    roots = dict(connected_components(edges).collect())
    got = [roots.get(p, p) for p in signed]
    assert len(set(expected)) == len(set(got)) == len(set(zip(expected, got)))


def test_components_of_long_chains_and_stars(spark):
    chain = [(i + 1, i) for i in range(300)]
    star = [(1000 + i, 999) for i in range(1, 200)]
    roots = dict(connected_components(spark.createDataFrame(chain + star, "high long, low long")).collect())
    assert roots == {i: 0 for i in range(1, 301)} | {1000 + i: 999 for i in range(1, 200)}


def brute_reduction(rows: list[tuple[int | None, str | None]], width: int) -> list[tuple]:
    split = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in split:
        for at in range(len(words) - width + 1):
            key = tuple(words[at : at + width])
            if i is not None:
                first[key] = min(i, first.get(key, i))
    out = []
    for i, words in split:
        covered = set()
        for at in range(len(words) - width + 1):
            if i is not None and first[tuple(words[at : at + width])] < i:
                covered.update(range(at, at + width))
        kept = [w for at, w in enumerate(words) if at not in covered]
        out.append((i, len(words), len(covered), b" ".join(kept).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("bits", [22, 10])
def test_repeated_passages_are_removed_from_later_documents(odd_docs, bits):
    """The small sketch is overfull, so nearly all windows reach the exact grouping."""
    expected = brute_reduction([(r.doc_id, r.text) for r in odd_docs.collect()], 13)
    got = sorted((tuple(r) for r in drop_repeated_passages(odd_docs, width=13, sketch_bits=bits).collect()), key=str)
    assert got == expected
    assert sum(r[2] for r in got) > 20_000


def test_repeated_passages_of_an_empty_table(odd_docs):
    assert drop_repeated_passages(odd_docs.limit(0), sketch_bits=20).count() == 0


def test_window_hashes_do_not_depend_on_batches(monkeypatch):
    texts = [*enumerate(odd_texts())]

    def windows() -> set[tuple]:
        return {row for part in substrings.window_hashes(iter(texts), 13) for row in zip(*map(np.ndarray.tolist, part))}

    whole = windows()
    monkeypatch.setattr(substrings, "BATCH_WORDS", 50)
    assert windows() == whole
    assert len(whole) == sum(max(0, len(substrings.split_words(t)) - 12) for _, t in texts)
