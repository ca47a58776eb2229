"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds the vectors of its letters,
each permuted by its place, by multiplying them. A text's profile bundles its trigrams by adding their
vectors. A language's prototype bundles the unit-length profiles of known texts, and a text gets the
language whose prototype has the largest cosine with its profile.

Texts are lower-cased letter by letter, and every run of other characters counts as one word boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSION = 1024
#: Letters whose code points differ by a multiple of this share a vector, which bounds the letter table.
LETTER_SLOTS = 4096
#: Known texts per language that a prototype is built from, at most about this many.
TEXTS_PER_LANGUAGE = 20_000
SLICE_CHARS = 1 << 18
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point the slot of its lower-case letter, from 1, or 0 if it is no letter."""
    slots = np.zeros(0x110000, np.int16)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            slots[code] = ord(low if len(low) == 1 else char) % (LETTER_SLOTS - 1) + 1
    return slots


@cache
def _vectors() -> tuple[np.ndarray, ...]:
    """Letter vectors for the three places of a trigram: the same ones, permuted by rotation."""
    base = np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (LETTER_SLOTS, DIMENSION))
    return base, np.roll(base, 1, axis=1), np.roll(base, 2, axis=1)


def profile(text: str | None) -> np.ndarray | None:
    """The text's bundle at unit length; None if it has no letter. Long texts are read slice by slice."""
    first, second, third = _vectors()
    total, tail, seen = np.zeros(DIMENSION, np.float32), np.zeros(1, np.int64), False
    for at in range(0, len(text or ""), SLICE_CHARS):
        codes = np.frombuffer(text[at : at + SLICE_CHARS].encode("utf-32-le", "surrogatepass"), np.uint32)
        slots = _letters()[codes]
        seen = seen or bool(slots.any())
        run = np.concatenate([tail, slots, [0] if at + SLICE_CHARS >= len(text) else []]).astype(np.int64)
        run = run[np.append(True, (run[1:] != 0) | (run[:-1] != 0))]
        grams, counts = np.unique((run[:-2] * LETTER_SLOTS + run[1:-1]) * LETTER_SLOTS + run[2:], return_counts=True)
        for part in range(0, len(grams), 2048):
            g = grams[part : part + 2048]
            bound = third[g // LETTER_SLOTS**2] * second[g // LETTER_SLOTS % LETTER_SLOTS] * first[g % LETTER_SLOTS]
            total += counts[part : part + 2048].astype(np.float32) @ bound.astype(np.float32)
        tail = run[-2:]
    length = float(np.linalg.norm(total))
    return total / length if seen and length else (total if seen else None)


def _bundles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            own = profile(text)
            if own is not None:
                sums[lang] = sums[lang] + own if lang in sums else own.astype(np.float64)
    if sums:
        yield pd.DataFrame({"lang": list(sums), "bundle": list(sums.values())})


def learn_prototypes(known: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """One unit-length prototype per language of ``known``; rows without a language are left out.

    A language with more than ``per_language`` texts is sampled down to about that many by a hash of
    the text. The result has ``DIMENSION`` numbers per language, however much text there is.
    """
    known = known.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang")).where("lang is not null and text is not null")
    shares = {r["lang"]: min(1.0, per_language / r["count"]) for r in known.groupBy("lang").count().collect()}
    if not shares:
        return {}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    parts = sample.mapInPandas(_bundles, "lang string, bundle array<double>")
    cells = parts.select("lang", F.posexplode("bundle").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
    found = {lang: np.zeros(DIMENSION) for lang in shares}
    for lang, place, value in cells.collect():
        found[lang][place] = value
    return {lang: v / n for lang, v in found.items() if (n := np.linalg.norm(v))}


def predicted_language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct of ``lang`` and ``score``, the cosine with its prototype, from 0 to 1.

    ``und`` and 0 stand for a text that is NULL or has no letter, and for all texts if nothing was
    learned. Equal cosines go to the language that sorts first.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(-1, DIMENSION)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            own = profile(text) if names else None
            if own is None:
                rows.append((UNDETERMINED, 0.0))
            else:
                cosines = matrix @ own
                best = int(np.argmax(cosines))
                rows.append((names[best], min(1.0, max(0.0, float(cosines[best])))))
        return pd.DataFrame(rows, columns=["lang", "score"])

    return predict(text)
