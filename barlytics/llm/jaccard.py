"""Links documents that share most of their word shingles, exactly, and groups linked ones.

Two documents are linked if the intersection of their shingle sets is a given share of the union. Equal
sets are linked at once and take part as one. For the others:

1. **Bands.** Sizes are cut into narrow bands. Linked sets are of similar size, so a set belongs to its own
   band and, as a guest, to that of the largest set it could be linked with. All pairs meet in the larger one's band.
2. **Blocks.** Linked sets of a band differ in a bounded number of shingles. The range of hashes is cut into
   more parts than that, so at least one part is untouched and equal in both. Sets that have a part in common
   are joined into blocks, through the first set with that part and not pair by pair. No link leaves a block.
3. **Tiles.** The sets of a block and band form a tile; one with many shingles is cut into several, one for each pair
   of its pieces. Within a tile, bitmaps of the hashes are compared first. Each bit that only one set has is a
   shingle the other lacks, which bounds the intersection from above. Pairs that may still be linked
   have their sorted hashes intersected. Sets already linked in steps are not compared again.

Only sets that share a block with another are read a second time.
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

SHINGLE_WORDS = 3
#: Two sets are linked if their intersection is at least this part of their union, in percent.
MIN_PERCENT = 90
#: Sizes in a band differ by this factor at most.
BAND_RATIO = 1.25
#: Parts with fewer shingles bring unlike sets together. They are used only for sets that have too few larger ones.
PART_SHINGLES = 3
#: Shingles in a tile from which it is cut into several.
TILE_SHINGLES = 1 << 21
#: Bits of the map that tells which texts are read again: 16 MB.
MAP_BITS = 1 << 27


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(32)) * np.uint64(0x9FB21C651E98DF25)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a text with fewer words is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and blanks only
    width = min(width, len(words))
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.full(len(words) - width + 1 if width else 0, width, np.uint64)
    for j in range(width):
        hashes = mixed(hashes + codes[j : j + len(hashes)])
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


class Bands:
    """Bands of set sizes, and how the sets of each are cut into parts."""

    def __init__(self, percent: int):
        self.percent = percent
        self.first = [1]
        self.cuts: dict[int, tuple[int, np.ndarray]] = {}

    def band(self, size: int) -> int:
        while self.first[-1] <= size:
            self.first.append(max(self.first[-1] + 1, int(self.first[-1] * BAND_RATIO)))
        return int(np.searchsorted(self.first, size, "right")) - 1

    def last_band(self, size: int) -> int:
        """The band of the largest set that one of this size can be linked with."""
        return self.band(size * 100 // self.percent)

    def parts(self, band: int) -> tuple[int, np.ndarray]:
        """In how many shingles linked sets differ at most if the larger is in this band, and where the parts start."""
        if band not in self.cuts:
            self.band(self.first[-1] if band + 1 >= len(self.first) else 1)
            apart = 2 * (self.first[band + 1] - 1) * (100 - self.percent) // (100 + self.percent)
            count = (apart + 1) * 8 // 7
            self.cuts[band] = apart, np.array([(i << 64) // count for i in range(count)], np.uint64)
        return self.cuts[band]

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """One hash per part, for all bands the set belongs to.

        A set with more large parts than can differ shares one of these with every set it is linked with. Two
        sets without as many both give all their parts.
        """
        sums = np.append(np.uint64(0), np.cumsum(mixed(hashes)))
        found = [np.empty(0, np.uint64)]
        for band in range(self.band(len(hashes)), self.last_band(len(hashes)) + 1):
            apart, starts = self.parts(band)
            if apart:
                bounds = np.append(np.searchsorted(hashes, starts), len(hashes))
                place = np.arange(len(starts), dtype=np.uint64) + np.uint64(band << 32)
                keys = mixed(sums[bounds[1:]] - sums[bounds[:-1]] + mixed(place))
                large = bounds[1:] - bounds[:-1] >= PART_SHINGLES
                found.append(keys[large] if large.sum() > apart else keys)
        return np.concatenate(found)


def describe_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(``id``, ``copy``, ``node``, ``size``, ``band``, ``last``, ``keys``) per row; ``node`` stands for the set.

    Of equal sets in one task, only the first has keys.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bands, seen = Bands(percent), set()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                hashes = shingle_set(text, width)
                size = len(hashes)
                node = int(mixed(mixed(hashes).sum(keepdims=True) + np.uint64(size)).view(np.int64)[0]) if size else 0
                keys = None if node in seen or not size else bands.keys(hashes).view(np.int64)
                seen.add(node)
                rows.append((node, size, bands.band(size) if size else None, bands.last_band(size) if size else None, keys))
            found = pd.DataFrame(rows, columns=["node", "size", "band", "last", "keys"], index=batch.index)
            yield pd.concat([batch[["id", "copy"]], found.astype({"band": "Int32", "last": "Int32"})], axis=1)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(describe, f"id {kind}, copy long, node long, size long, band int, last int, keys array<long>")


def to_first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edges from each set to the smallest one with the same key, for rows sorted by key and node."""
    last, low = None, None
    for batch in batches:
        key, node = batch["key"].to_numpy(), batch["node"].to_numpy()
        starts = np.append(True, key[1:] != key[:-1])
        first = node[starts]
        if last == key[0]:
            first[0] = low
        last, low = key[-1], first[-1]
        edges = pd.DataFrame({"high": node, "low": first[np.cumsum(starts) - 1]})
        yield edges[edges["high"] > edges["low"]].drop_duplicates()


def compare_tile(node: np.ndarray, home: np.ndarray, sets: list[np.ndarray], percent: int) -> pd.DataFrame:
    """Links between the sets of a tile, as many as connect them; at least one of a pair is at home. Homes come first."""
    n, sizes = len(node), np.array([len(s) for s in sets])
    bits = max(64, 1 << int(sizes.max()).bit_length())
    table = np.zeros((n, bits), bool)
    table[np.repeat(np.arange(n), sizes), (np.concatenate(sets) & np.uint64(bits - 1)).astype(np.int64)] = True
    table = np.packbits(table, axis=1).view(np.uint64)
    root, links = np.arange(n), []
    for i in range(int(home.sum())):
        other = i + 1 + np.flatnonzero(root[i + 1 :] != root[i])
        least = -(-percent * (sizes[i] + sizes[other]) // (100 + percent))  # shingles that linked sets share
        fits = np.minimum(sizes[i], sizes[other]) >= least
        other, least = other[fits], least[fits]
        only_own = np.bitwise_count(table[i] & ~table[other]).sum(axis=1, dtype=np.int64)
        only_other = np.bitwise_count(~table[i] & table[other]).sum(axis=1, dtype=np.int64)
        fits = np.minimum(sizes[i] - only_own, sizes[other] - only_other) >= least
        for j, shared in zip(other[fits].tolist(), least[fits].tolist()):
            if root[i] != root[j]:
                at = np.searchsorted(sets[i], sets[j])
                if (sets[i][np.minimum(at, sizes[i] - 1)] == sets[j]).sum() >= shared:
                    links.append((max(node[i], node[j]), min(node[i], node[j])))
                    root[root == root[j]] = root[i]
    return pd.DataFrame(links, columns=["high", "low"], dtype=np.int64)


def rows_with(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most of the rows whose ``copy`` is not among those of ``wanted``.

    The wanted values set bits in a map of bounded size, which every task can hold. It keeps unwanted
    texts out of the join that follows. With very many wanted rows more of the others pass, and the join drops them.
    """
    bit = F.pmod(F.hash("copy"), F.lit(MAP_BITS)).cast("long")
    bits = wanted.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    docs = docs.withColumn("bit", bit).join(F.broadcast(bits), F.bitmap_bucket_number("bit") == F.col("bucket"))
    place = F.bitmap_bit_position("bit")
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.where(F.getbit(byte, (place % 8).cast("int")) == 1).drop("bit", "bucket", "bits")


def set_links(sets: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int, tile_shingles: int) -> DataFrame:
    """Edges (``high``, ``low``) that connect all linked sets that are not equal, directly or in steps."""
    keyed = sets.select("node", F.explode("keys").alias("key")).repartition("key").sortWithinPartitions("key", "node")
    blocks = connected_components(keyed.mapInPandas(to_first, "high long, low long"))
    blocks = blocks.union(blocks.select("root", "root").distinct()).withColumnsRenamed({"node": "member", "root": "block"})
    places = nodes.join(blocks, F.col("node") == F.col("member")).withColumn("at", F.explode(F.sequence("band", "last"))).withColumn("home", F.col("at") == F.col("band"))
    places = stored(places.select("node", "block", "size", "of", "at", "home"), "shingle-places")
    tiles = places.groupBy("block", "at").agg(F.sum("size").alias("total"), F.count(F.lit(1)).alias("rows"), F.count_if("home").alias("homes"))
    tiles = tiles.where("rows > 1 and homes > 0").select("block", "at", F.ceil(F.col("total") / tile_shingles).cast("int").alias("pieces"))
    piece = F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda j: F.least(piece, j) * F.col("pieces") + F.greatest(piece, j))
    dealt = places.join(tiles, ["block", "at"]).withColumn("cell", F.explode(pairs))
    dealt = dealt.groupBy("node", "of").agg(F.collect_list(F.struct("block", "at", "cell", "home")).alias("tiles"))

    @F.pandas_udf("binary")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, width).tobytes() for t in texts])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.drop_duplicates("node")
            return compare_tile(rows["node"].to_numpy(), rows["home"].to_numpy(), [np.frombuffer(h, np.uint64) for h in rows["hashes"]], percent)

        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            groups = [own for _, own in rows.groupby(["block", "at", "cell"], sort=False)]
            held = groups.pop()
            yield from map(links, groups)
        if held is not None:
            yield links(held)

    dealt = stored(dealt, "shingle-tiles")
    texts = rows_with(docs, dealt.select("of.copy")).join(dealt, F.col("id").eqNullSafe(F.col("of.id")) & (F.col("copy") == F.col("of.copy")))
    rows = texts.select("node", "tiles", hashes("text").alias("hashes")).select("node", "hashes", F.inline("tiles"))
    rows = rows.repartition("block", "at", "cell").sortWithinPartitions("block", "at", "cell", F.desc("home"))
    return rows.mapInPandas(compare, "high long, low long")


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """(``id``, ``n_shingles``, ``component_id``) per row: the size of its set and the smallest id that links reach.

    Words are separated by ASCII white space, and A-Z are lower-cased. NULL and blank texts have no shingles and are
    linked with nothing. A row with a NULL id gets its component's smallest id, if it has one. Repeated rows are linked.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).withColumn("copy", F.xxhash64("text"))
    sets = stored(describe_sets(docs, shingle_words, min_percent), "shingle-sets")
    some = sets.where("size > 0")
    # Of equal sets, one row supplies the text.
    nodes = some.groupBy("node", "size", "band", "last").agg(F.min("id").alias("first"), F.min(F.struct("id", "copy")).alias("of"))
    nodes = stored(nodes, "shingle-nodes")
    roots = connected_components(set_links(some, nodes, docs, shingle_words, min_percent, tile_shingles)).withColumnRenamed("node", "member")
    nodes = nodes.join(roots, F.col("node") == F.col("member"), "left").select("node", "first", F.coalesce("root", "node").alias("root"))
    first = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    grouped = nodes.join(first, "root").select(F.col("node").alias("member"), "component_id")
    found = sets.join(grouped, (F.col("node") == F.col("member")) & (F.col("size") > 0), "left")
    return found.select("id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
