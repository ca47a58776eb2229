"""Rows for corpus tests. All texts are made up for the tests, personal data and test items included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size long, id long"


def prose(seed: int, words: int, letters: str = "aeionrstlm") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 8))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """NULL, empty, blank, short, repeated, near-identical, multi-byte and long texts."""
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    passage = prose(2, 40)
    return [
        None, "", "", " \t\n", "a", "word", base, base, base, " ".join(near), base + " ", base.upper(),
        prose(3, 30) + " " + passage, passage + " " + prose(4, 30), prose(5, 13), prose(5, 13), prose(5, 12),
        "  \u0085 x\u001cy\rz", "naïve Straße 日本語 😀 ΣΑΣ", "\n".join([prose(6, 5)] * 30), prose(7, 20_000), prose(7, 20_000),
        prose(7, 19_999), "x" * 70_000, "x" * 70_000, "x" * 69_999, None,
    ]


def rows_of(texts: list[str | None], **given: list) -> list[tuple]:
    """Rows in ``SCHEMA``; the last three columns carry names that an implementation might use itself."""
    get = lambda name, i, default: given[name][i] if name in given else default
    return [(get("doc_id", i, i), t, get("lang", i, "xx"), get("source", i, "s"), len(t or ""), "r", -1, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def make(spark):
    def frame(texts: list[str | None], **given: list):
        return spark.createDataFrame(rows_of(texts, **given), SCHEMA).repartition(5)

    return frame


@pytest.fixture(scope="session")
def odd_docs(make):
    """The odd texts, two of them under an id that is repeated and one without an id."""
    texts = odd_texts()
    ids = [*range(len(texts))]
    ids[7] = ids[6]
    return make([*texts, "no id"], doc_id=[*ids, None])
