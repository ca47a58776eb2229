"""Token counts by byte-pair merging, without producing tokens.

Reads the merge ranks of a byte-level BPE vocabulary with word ends (a ``tokenizers`` JSON file). A
word starts as one symbol per byte. Its symbols form a linked list, and a heap holds the mergeable
neighbours. The pair with the lowest rank is merged, again and again, until none is left. The word's
token count is its initial symbols minus its merges. Counts of recent words are kept per Python worker.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Words whose counts a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: its own if it has one, else the next from 256 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class TokenCounter(dict):
    """Counts tokens as the vocabulary's own library does. As a mapping: word to number of tokens."""

    def __init__(self, vocabulary: str):
        settings = json.loads(vocabulary)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in settings["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.word_end = settings["model"]["end_of_word_suffix"] or ""
        self.symbols = _byte_symbols()
        split = next(p for p in settings["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        special = [re.escape(t["content"]) for t in settings["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None

    def __missing__(self, word: str) -> int:
        symbols = [self.symbols[b] for b in word.encode("utf-8", "surrogatepass")]
        symbols[-1] += self.word_end
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count = len(symbols) - self.merges(symbols)
        return count

    def merges(self, symbols: list[str]) -> int:
        ranks, n = self.ranks, len(symbols)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heap = [(rank, i) for i in range(n - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        merged = 0
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if j < 0 or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # one of the two has been merged since
            merged += 1
            symbols[i] += symbols[j]
            symbols[j] = ""
            after[i] = k = after[j]
            after[j] = -1
            if k >= 0:
                before[k] = i
                if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (rank, i))
            if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (rank, h))
        return merged

    def count(self, text: str | None) -> int:
        """Tokens of a whole text. The vocabulary's special strings count as one token each."""
        if not text:
            return 0
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            total += sum(map(self.__getitem__, self.words(plain)))
        return total


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> TokenCounter:
    """One counter per Python worker, so that tasks share what it remembers."""
    return TokenCounter(vocabulary)


def token_count(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """Tokens of each text (bigint); 0 for NULL and empty texts. The driver reads the vocabulary file and sends it out."""
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(shared.value)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)
