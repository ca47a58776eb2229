"""Near-duplicate detection with SimHash fingerprints and anchor points.

A 64-bit fingerprint is the bitwise majority of the hashes of a text's word shingles. Fingerprints
that differ in at most four bits are linked, and linked documents form a component.

Finding the links. The fingerprint is cut into three blocks of 21, 21 and 22 bits. Of two
fingerprints within four bits, one block differs in at most one bit. In each block, a covering code
supplies the anchors: Hamming (15, 11) codewords on fifteen bits, joined with all values of the other
bits, so every block value has an anchor within one bit, its home. A fingerprint is copied to all
anchors within covering radius plus threshold, two bits. Any pair within one bit on the block then
meets at the home of either, where the whole fingerprints are compared. No link is lost.

Each distinct fingerprint takes part once, however many documents share it. An anchor with many
fingerprints is cut into blocks, and every pair of blocks is compared in a task of its own. Tasks
pass on a spanning forest of what they find rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.components import connected_components
from barlytics.llm.storage import stored

SEED = 42
MAX_BITS = 4
#: Start, in bits, of each block's code word, and the number of further bits of the block.
BLOCKS = ((0, 6), (21, 6), (42, 7))
#: Fingerprints that one anchor may hold before it is cut into blocks of about this size.
ANCHOR_ROWS = 4096


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit integer; zero for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and blanks only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    first, last = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        part = [xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(first[at : at + 65536], last[at : at + 65536])]
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(f"`{id_col}`").alias("id"), fingerprint(F.col(f"`{text_col}`")).alias("print"))


def _code_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each 15-bit word its syndrome, and the codewords within two bits, the nearest first.

    Flipping positions i and j, where position 0 stands for no flip, leads to a codeword exactly if
    i xor j is the syndrome. A word that is a codeword has no other one within two bits.
    """
    words = np.arange(1 << 15, dtype=np.int32)
    syndrome = np.zeros_like(words)
    for position in range(1, 16):
        syndrome ^= position * (words >> (position - 1) & 1)
    flip = np.array([0, *(1 << p for p in range(15))], np.int32)
    near = np.empty((len(words), 8), np.int32)
    for value in range(16):
        own = syndrome == value
        pairs = [(i, i ^ value) for i in range(16) if i < i ^ value] or [(0, 0)] * 8
        near[own] = words[own, None] ^ np.array([flip[i] ^ flip[j] for i, j in pairs], np.int32)
    return syndrome, near


def to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Copies each fingerprint to its anchors; ``home`` marks the nearest anchor of each block."""
    syndrome, near = _code_tables()
    for batch in batches:
        prints = batch["print"].to_numpy(np.int64)
        for at in range(0, len(prints), 4096):
            own = prints[at : at + 4096]
            anchors, copies, homes = [], [], []
            for number, (start, more) in enumerate(BLOCKS):
                word = (own >> start & 0x7FFF).astype(np.int32)
                rest = (own >> (start + 15) & ((1 << more) - 1)).astype(np.int32)
                is_code = syndrome[word] == 0
                two_flips = [1 << a | 1 << b for a in range(more) for b in range(a)]
                options = [(near[word, k], 0, np.full(len(own), k == 0) | ~is_code) for k in range(8)]
                options += [(near[word, 0], 1 << a, None) for a in range(more)] + [(word, f, is_code) for f in two_flips]
                for k, (code, flips, valid) in enumerate(options):
                    anchor = number << 22 | (rest ^ flips) << 15 | code
                    anchors.append(anchor if valid is None else anchor[valid])
                    copies.append(own if valid is None else own[valid])
                    homes.append(np.full(len(copies[-1]), k == 0))
            yield pd.DataFrame({"anchor": np.concatenate(anchors), "print": np.concatenate(copies), "home": np.concatenate(homes)})


def _forest(key: np.ndarray, prints: np.ndarray, home: np.ndarray) -> pd.DataFrame:
    """Links within runs of equal keys, as edges from each fingerprint to its tree's smallest one.

    Rows are sorted by key with homes first. Step d compares each home with the row d places on.
    """
    n = len(key)
    ends = np.append(np.flatnonzero(np.any(key[1:] != key[:-1], axis=1)) + 1, n)
    end = np.repeat(ends, np.diff(ends, prepend=0))
    root = np.arange(n)
    parent = root.tolist()

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    left, step = np.flatnonzero(home), 1
    while len(left := left[left + step < end[left]]):
        right = left + step
        near = np.bitwise_count((prints[left] ^ prints[right]).view(np.uint64)) <= MAX_BITS
        near &= root[left] != root[right]
        if near.any():
            for a, b in zip(left[near].tolist(), right[near].tolist()):
                a, b = find(a), find(b)
                if a != b:
                    a, b = (a, b) if prints[a] <= prints[b] else (b, a)
                    parent[b] = a
            root = np.array(parent)
            while (up := root[root]).tolist() != root.tolist():
                root = up
        step += 1
    edges = pd.DataFrame({"high": prints, "low": prints[root]})
    return edges[edges["high"] > edges["low"]].drop_duplicates()


def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compares the fingerprints of each (anchor, cell); rows arrive sorted, and the last run waits for its rest."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        key = rows[["anchor", "cell"]].to_numpy()
        cut = int(np.argmax(np.all(key == key[-1], axis=1)))
        held = rows.iloc[cut:]
        if cut:
            yield _forest(key[:cut], rows["print"].to_numpy()[:cut], rows["home"].to_numpy()[:cut])
    if held is not None:
        yield _forest(held[["anchor", "cell"]].to_numpy(), held["print"].to_numpy(), held["home"].to_numpy())


def near_edges(prints: DataFrame) -> DataFrame:
    """Edges (``high``, ``low``) that connect all distinct fingerprints within ``MAX_BITS``, directly or in steps."""
    copies = prints.select("print").mapInPandas(to_anchors, "anchor int, print long, home boolean")
    crowded = copies.groupBy("anchor").count().where(F.col("count") > ANCHOR_ROWS)
    crowded = stored(crowded.select("anchor", F.ceil(F.col("count") / ANCHOR_ROWS).cast("int").alias("blocks")), "anchor-blocks")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.least(own, j) * F.col("blocks") + F.greatest(own, j))
    cells = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pairs)
    return (
        copies.join(crowded, "anchor", "left")
        .select("anchor", F.explode(cells).alias("cell"), "print", "home")
        .repartition("anchor", "cell")
        .sortWithinPartitions("anchor", "cell", F.desc("home"))
        .mapInPandas(link, "high long, low long")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """(``id``, ``print``, ``component_id``) per row: the smallest id that links reach, the row's own included.

    Words are separated by ASCII white space, and A-Z are lower-cased. A text with fewer words than a
    shingle is one shingle. NULL and blank texts have fingerprint zero, which links like any other. A row
    with a NULL id gets its component's smallest non-NULL id. Repeated rows share their component.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_edges(nodes)).withColumnRenamed("node", "print")
    nodes = nodes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    first = stored(nodes.groupBy("root").agg(F.min("first").alias("component_id")), "component-ids")
    return prints.join(nodes.join(first, "root").select("print", "component_id"), "print").select("id", "print", "component_id")
