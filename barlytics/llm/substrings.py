"""Removes passages that an earlier document already holds.

A window is a fixed number of consecutive words. Each word that lies in a window which also starts in a
document with a smaller id is removed.

Most windows occur once, and a count-min sketch keeps them out of the shuffle. Each task counts the
windows in a sketch whose cells stop at two. The sketches are merged by adding their cells. A window that
two documents hold always has two in all its cells, so the merged sketch may overestimate a window but
never misses a repeated one. A window is counted under the smallest hash among its shorter stretches of
words. Neighbouring windows mostly share that stretch, so the sketch holds far fewer entries. A second pass takes only the windows estimated
repeated, groups them exactly and finds the first document of each.

The sketch has a fixed size. With more text than it can tell apart, more windows reach the exact
grouping, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash functions of the sketch, and cells per function as a power of two.
SKETCH_ROWS = 3
SKETCH_BITS = 28
#: The sketch is merged and sent in pieces of this many 64-bit words.
PIECE_WORDS = 1 << 17
#: Words that are hashed together.
BATCH_WORDS = 1 << 18
REMEMBERED_WORDS = 500_000
#: Stretches of equal length that a window is made of, each one word on from the last.
STRETCHES = 5


class _WordHashes(dict):
    """Maps words to 64-bit hashes and remembers recent ones."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, unchanged."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def window_hashes(texts: Iterator[tuple[int, str | None]], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For numbered texts, arrays of (number, start, 64-bit hash, 32-bit check, least stretch hash) of their windows."""
    length = max(1, width - STRETCHES + 1)
    known = _WordHashes()

    def hashed(parts: list[tuple[int, int, np.ndarray]]) -> tuple[np.ndarray, ...]:
        words = np.concatenate([p for *_, p in parts])
        n = len(words) - width + 1
        main, check, other = np.zeros(n, np.uint64), np.zeros(n, np.uint64), _mixed(words)
        for j in range(width):
            main = main * np.uint64(0x9E3779B97F4A7C15) + words[j : j + n]
            check = check * np.uint64(0xC2B2AE3D27D4EB4F) + other[j : j + n]
        stretch = np.zeros(len(words) - length + 1, np.uint64)
        for j in range(length):
            stretch = stretch * np.uint64(0x9E3779B97F4A7C15) + words[j : j + len(stretch)]
        stretch = _mixed(stretch)
        least = np.minimum.reduce([stretch[j : j + n] for j in range(width - length + 1)])
        sizes = np.array([len(p) for *_, p in parts])
        first = np.cumsum(sizes) - sizes
        at = np.concatenate([np.arange(f, f + s - width + 1) for f, s in zip(first, sizes)])
        counts = sizes - width + 1
        starts = at - np.repeat(first, counts) + np.repeat([s for _, s, _ in parts], counts)
        return np.repeat([i for i, *_ in parts], counts), starts, _mixed(main[at]), (_mixed(check[at]) >> np.uint64(32)).astype(np.uint32), least[at]

    parts, total = [], 0
    for number, text in texts:
        words = split_words(text)
        for start in range(0, len(words) - width + 1, BATCH_WORDS):
            own = words[start : start + BATCH_WORDS + width - 1]
            parts.append((number, start, np.fromiter(map(known.__getitem__, own), np.uint64, len(own))))
            total += len(own)
            if total >= BATCH_WORDS:
                yield hashed(parts)
                parts, total = [], 0
    if parts:
        yield hashed(parts)


class Sketch:
    """Count-min sketch with cells that stop at two: one bit for "once", one for "twice or more".

    ``bits`` gives the cells of each of its rows as a power of two.
    """

    def __init__(self, bits: int):
        self.bits = bits
        words = -(-(SKETCH_ROWS << bits) // 64)
        self.once, self.twice = (np.zeros(-(-words // PIECE_WORDS) * PIECE_WORDS, np.uint64) for _ in range(2))

    def cells(self, windows: np.ndarray, row: int) -> np.ndarray:
        """The windows' cells in one row, as positions in the whole sketch."""
        salted = windows + np.uint64(row * 0x632BE59BD9B4E019 % 2**64)
        return (_mixed(salted) >> np.uint64(64 - self.bits)) + np.uint64(row << self.bits)

    def add(self, windows: np.ndarray) -> None:
        for row in range(SKETCH_ROWS):
            cells = np.sort(self.cells(windows, row))
            again = cells[1:][cells[1:] == cells[:-1]]
            if len(again):
                word, bits = self._bits(again)
                self.twice[word] |= bits
            word, bits = self._bits(cells)
            self.twice[word] |= self.once[word] & bits
            self.once[word] |= bits

    def repeated(self, windows: np.ndarray) -> np.ndarray:
        """Positions of the windows that are estimated to occur at least twice."""
        found = np.arange(len(windows))
        for row in range(SKETCH_ROWS):
            cells = self.cells(windows[found], row)
            found = found[(self.twice[(cells >> np.uint64(6)).astype(np.int64)] >> (cells & np.uint64(63)) & np.uint64(1)).astype(bool)]
        return found

    @staticmethod
    def _bits(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted cells as 64-bit words and the bits to set in each."""
        word = cells >> np.uint64(6)
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        return word[first].astype(np.int64), np.bitwise_or.reduceat(np.uint64(1) << (cells & np.uint64(63)), first)

    def pieces(self) -> Iterator[pd.DataFrame]:
        for i in range(0, len(self.once), PIECE_WORDS):
            once, twice = self.once[i : i + PIECE_WORDS], self.twice[i : i + PIECE_WORDS]
            if once.any():
                yield pd.DataFrame({"piece": [i // PIECE_WORDS], "once": [_packed(once)], "twice": [_packed(twice)]})


def _packed(words: np.ndarray) -> bytes:
    return pa.compress(words.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, PIECE_WORDS * 8, "zstd", asbytes=True), np.uint64)


def repeated_cells(docs: DataFrame, width: int, bits: int) -> dict[int, bytes]:
    """Bit planes of the cells that hold two, by piece: at most ``SKETCH_ROWS * 2**bits`` bits in all.

    Input partitions are read in as many tasks as run at once, so that the number of sketches
    follows the cluster and not the data.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketch = Sketch(bits)
        for batch in batches:
            for number, *_, least in window_hashes(enumerate(batch["text"]), width):
                sketch.add(least[np.append(True, (least[1:] != least[:-1]) | (number[1:] != number[:-1]))])
        yield from sketch.pieces()

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            for piece, *planes in zip(batch["piece"], batch["once"], batch["twice"]):
                more_once, more_twice = map(_unpacked, planes)
                if piece != current:
                    if current is not None:
                        yield pd.DataFrame({"piece": [current], "twice": [_packed(twice)]})
                    current, once, twice = piece, more_once, more_twice
                else:
                    once, twice = once | more_once, twice | more_twice | once & more_once
        if current is not None:
            yield pd.DataFrame({"piece": [current], "twice": [_packed(twice)]})

    tasks = docs.sparkSession.sparkContext.defaultParallelism
    sketches = docs.select("text").coalesce(tasks).mapInPandas(count, "piece int, once binary, twice binary")
    merged = sketches.repartition("piece").sortWithinPartitions("piece").mapInPandas(merge, "piece int, twice binary")
    return {piece: bytes(twice) for piece, twice in merged.collect()}


def later_windows(rows: pd.DataFrame, known: tuple | None = None) -> tuple[np.ndarray, tuple]:
    """Which rows repeat a window of a smaller id, for rows sorted by window, check and id.

    ``known`` is the last window of the rows before, with its smallest id; the same is returned for these.
    """
    window, check, ids = (rows[c].to_numpy() for c in ("window", "check", "id"))
    starts = np.append(True, (window[1:] != window[:-1]) | (check[1:] != check[:-1]))
    first = ids[np.flatnonzero(starts)]
    if known and known[:2] == (window[0], check[0]):
        first[0] = known[2]
    return ids > first[np.cumsum(starts) - 1], (window[-1], check[-1], first[-1])


def repeated_windows(docs: DataFrame, width: int, bits: int) -> DataFrame:
    """(``id``, ``version``, ``starts``): where windows start that also start in a document with a smaller id.

    Repeats within a batch of documents are settled on the spot (``done``). Of the others, a window has
    rows of one document per batch at most, so one that many documents hold does not pile up in one task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, width, bits))

    def estimated_repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketch = Sketch(bits)
        for piece, data in shared.value.items():
            sketch.twice[piece * PIECE_WORDS : (piece + 1) * PIECE_WORDS] = _unpacked(data)
        for batch in batches:
            ids, versions, found = batch["id"].to_numpy(), batch["version"].to_numpy(), []
            for number, start, window, check, least in window_hashes(enumerate(batch["text"]), width):
                at = sketch.repeated(least)
                own = number[at]
                found.append(pd.DataFrame({"window": window[at].view(np.int64), "check": check[at].view(np.int32), "id": ids[own], "version": versions[own], "start": start[at]}))
            if found and len(rows := pd.concat(found, ignore_index=True)):
                rows = rows.sort_values(["window", "check", "id"], ignore_index=True)
                rows["done"], _ = later_windows(rows)
                yield rows.sort_values(["id", "start"])

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = None
        for rows in batches:
            yield rows.loc[rows["done"], ["id", "version", "start"]]
            if len(rows := rows[~rows["done"]]):
                later, known = later_windows(rows, known)
                yield rows.loc[later, ["id", "version", "start"]]

    kind = docs.schema["id"].dataType.simpleString()
    found = docs.where("id is not null").mapInPandas(estimated_repeated, f"window long, check int, id {kind}, version int, start int, done boolean")
    dealt = found.repartition(F.when(F.col("done"), F.hash("id")).otherwise(F.hash("window")))
    later = dealt.sortWithinPartitions("done", "window", "check", "id").mapInPandas(settle, f"id {kind}, version int, start int")
    return later.groupBy("id", "version").agg(F.collect_set("start").alias("starts"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 13, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """(``id``, ``n_words``, ``n_removed``, ``text``) per row; the text holds the kept words, joined by blanks.

    NULL and blank texts have no words. Texts shorter than a window stay whole. Rows with equal ids
    do not count as earlier than each other, and rows with a NULL id neither lose words nor make others lose any.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).withColumn("version", F.hash("text"))
    marks = repeated_windows(docs, width, sketch_bits)

    @F.pandas_udf("n_words long, n_removed long, text string")
    def reduce_text(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, starts):
            words = split_words(text)
            total = len(words)
            if own is not None and len(own):
                edge = np.zeros(total + 1, np.int32)
                edge[own] += 1
                edge[np.asarray(own) + width] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
            rows.append((total, total - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    return docs.join(marks, ["id", "version"], "left").select("id", reduce_text("text", "starts").alias("reduced")).select("id", "reduced.*")
