"""Finds test items of benchmarks inside documents, also when they were slightly changed.

An item of n characters may differ from a passage by k edits, a fixed share of n. It is cut into k + 1
pieces. At most k edits leave one piece untouched, so every such passage holds a piece exactly. An
Aho-Corasick automaton finds the pieces in one pass over a document. Around each hit, Myers' bit-parallel
algorithm computes the least edit distance between the item and any passage there. Short items must stand
there unchanged, as whole words.

Texts are compared in lower case, with every run of characters that are neither letters nor digits
as one blank.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.storage import stored

#: Edits allowed, as a share of an item's characters.
ERROR_RATE = 0.05
#: Items with fewer characters may have no edits and match whole words only. They also occur by chance.
MIN_CHARS = 20
#: Characters of items that are sent to the executors at a time.
BLOCK_CHARS = 4_000_000

_GAP = re.compile(r"[\W_]+")


def normalised(text: str | None) -> str:
    return _GAP.sub(" ", (text or "").lower()).strip()


def closest_passage(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``item`` and any passage of ``text``, and where that passage ends."""
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        places[char] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, distance = full, 0, len(item)
    best = (distance, 0)
    for at, char in enumerate(text, 1):
        match = places.get(char, 0)
        diagonal = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
        if distance < best[0]:
            best = (distance, at)
    return best


class ItemFinder:
    """Searches texts for a set of items given as (id, normalised text)."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_chars: int = MIN_CHARS):
        self.items = items
        self.min_chars = min_chars
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, text) in enumerate(items):
            count = int(len(text) * error_rate) + 1 if len(text) >= min_chars else 1
            cuts = [len(text) * i // count for i in range(count + 1)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((number, start))
        self.error_rate = error_rate
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item id, distance, end of the passage, item length) for each item within its budget; the closest passage counts."""
        starts: dict[int, set[int]] = defaultdict(set)
        whole: dict[int, int] = {}
        for last, (length, places) in self.automaton.iter(text):
            words = text[last + 1 : last + 2] in ("", " ") and (last + 1 == length or text[last - length] == " ")
            for number, offset in places:
                if len(self.items[number][1]) >= self.min_chars:
                    starts[number].add(last + 1 - length - offset)
                elif words:
                    whole.setdefault(number, last + 1)
        for number, end in whole.items():
            yield self.items[number][0], 0, end, len(self.items[number][1])
        for number, found in starts.items():
            item_id, item = self.items[number]
            budget, best = int(len(item) * self.error_rate), None
            window = None
            for start in [*sorted(found), None]:
                if window and start is not None and start - budget <= window[1]:
                    window = (window[0], start + len(item) + budget)
                    continue
                if window:
                    low = max(0, window[0])
                    distance, end = closest_passage(item, text[low : max(0, window[1])])
                    if distance <= budget and (best is None or distance < best[0]):
                        best = (distance, low + end)
                window = start is not None and (start - budget, start + len(item) + budget)
            if best:
                yield item_id, *best, len(item)


def find_test_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", error_rate: float = ERROR_RATE, min_chars: int = MIN_CHARS
) -> DataFrame:
    """(``doc_id``, ``item_id``, ``distance``, ``passage_end``, ``item_chars``) for each document and test item found in it.

    ``passage_end`` and ``item_chars``, the item's length, count normalised characters. Items are taken in blocks of about
    ``BLOCK_CHARS`` characters, each held against all documents, so any number of items works. NULL and
    empty texts match nothing; repeated rows give repeated results.
    """
    spark = docs.sparkSession
    items = items.select(F.col(f"`{item_id_col}`").cast("long").alias("id"), F.col(f"`{item_text_col}`").alias("text")).where("text is not null")
    docs = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, distance int, passage_end long, item_chars int"
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = None
    for block in range(blocks):
        own = [(i, n) for i, t in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect() if (n := normalised(t))]
        shared = spark.sparkContext.broadcast(own)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            finder = ItemFinder(shared.value, error_rate, min_chars) if shared.value else None
            for batch in batches:
                rows = [(d, *hit) for d, t in zip(batch["doc_id"], batch["text"]) if finder and t for hit in finder.find(normalised(t))]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "passage_end", "item_chars"])

        part = stored(docs.mapInPandas(search, schema), "test-items-found")
        shared.destroy()
        found = part if found is None else found.unionByName(part)
    return found
