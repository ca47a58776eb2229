"""Language, test items, token counts, personal data and boilerplate lines."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from barlytics.llm import bpe, decontaminate, language, pii
from barlytics.llm.lines import drop_boilerplate_lines
from tests.llm.conftest import prose

TONGUES = {"aa": "aeionrstlm", "bb": "uyöäkvptjh", "cc": "дежзиклмно"}


def test_languages_of_unseen_texts(make):
    known = [(lang, prose(100 * n + i, 60, letters)) for n, (lang, letters) in enumerate(TONGUES.items()) for i in range(20)]
    docs = make([t for _, t in known] + ["nolabel text", None], lang=[*(lang for lang, _ in known), None, "aa"])
    prototypes = language.learn_prototypes(docs.repartition(400))  # most partitions are empty
    assert sorted(prototypes) == sorted(TONGUES)
    unseen = [(lang, prose(9000 + i, 5, letters)) for lang, letters in TONGUES.items() for i in range(30)]
    unseen += [("und", t) for t in (None, "", " \n", "12 + 3!", "😀")]
    found = make([t for _, t in unseen], lang=[lang for lang, _ in unseen]).select("lang", language.predicted_language(F.col("text"), prototypes).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in found) >= 0.95 * len(found)
    assert all(r.p.lang == "und" and r.p.score == 0 for r in found if r.lang == "und")
    assert all(0 <= r.p.score <= 1 for r in found)


def test_nothing_learned_means_undetermined(make):
    docs = make(["some text", None], lang=[None, None])
    assert language.learn_prototypes(docs) == {}
    assert {r.p.lang for r in docs.select(language.predicted_language(F.col("text"), {}).alias("p")).collect()} == {"und"}


def test_a_profile_does_not_depend_on_slices(monkeypatch):
    text = prose(5, 400)
    whole = language.profile(text)
    monkeypatch.setattr(language, "SLICE_CHARS", 7)
    assert abs(whole - language.profile(text)).max() < 1e-5


def edit_distance_to_passage(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_closest_passage_equals_the_full_table():
    r = random.Random(1)
    for _ in range(200):
        item, text = ("".join(r.choice("abc ") for _ in range(n)) for n in (r.randint(1, 80), r.randint(0, 60)))
        assert decontaminate.closest_passage(item, text)[0] == edit_distance_to_passage(item, text)


@pytest.mark.parametrize("block_chars", [4_000_000, 100])
def test_changed_test_items_are_found(make, spark, odd_docs, monkeypatch, block_chars):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block_chars)
    r = random.Random(4)
    items = {i: prose(500 + i, 12) for i in range(6)}

    def changed(text: str, edits: int) -> str:
        for _ in range(edits):
            at = r.randrange(len(text))
            text = text[:at] + r.choice(["", "z", text[at] + "z"]) + text[at + 1 :]
        return text

    texts = [prose(600 + n, 50) + ". " + changed(items[n % 6], n % 9).upper() + "\n" + prose(700 + n, 30) for n in range(54)] + [None, "", prose(1, 5)]
    docs = make(texts)
    table = spark.createDataFrame([*items.items(), (90, None), (91, ""), (92, "aa"), (3, items[3])], "item_id long, text string")
    expected = set()
    for d, text in enumerate(texts):
        for i, item in items.items():
            own = decontaminate.normalised(item)
            distance = edit_distance_to_passage(own, decontaminate.normalised(text))
            if distance <= int(len(own) * decontaminate.ERROR_RATE):
                expected.add((d, i, distance))
        if "aa" in decontaminate.normalised(text).split():
            expected.add((d, 92, 0))
    found = decontaminate.find_test_items(docs, table).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == expected
    assert len([e for e in expected if e[1] != 92]) > 20
    assert decontaminate.find_test_items(docs, table.limit(0)).count() == 0
    assert decontaminate.find_test_items(docs.limit(0), table).count() == 0


def test_short_test_items_match_whole_words_only(make, spark):
    """Questions and documents are made up."""
    items = spark.createDataFrame([(1, "What is 7 x 8?"), (2, "Oslo"), (3, "?!")], "item_id long, text string")
    texts = ["Q: what is 7 X 8", "what is 7 x 80", "what is 7 x 9", "Oslo", "Osloer, in Oslo.", "Osloer", "?!", None]
    for rate in (decontaminate.ERROR_RATE, 0.2):
        found = decontaminate.find_test_items(make(texts), items, error_rate=rate).collect()
        assert sorted(map(tuple, found)) == [(0, 1, 0, 15, 13), (3, 2, 0, 4, 4), (4, 2, 0, 14, 4)]


VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_counts_equal_the_library(make, spark, odd_docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    r = random.Random(8)
    texts = ["".join(chr(r.choice([r.randrange(32, 127), r.randrange(0x3000), r.randrange(0x10000, 0x11000)])) for _ in range(60)) for _ in range(300)]
    texts += ["I'll say it's 2024<|endoftext|>, <|startoftext|><|endoftext|> don't", "é ﬁ İ ΑΣ", "a" * 3000, "<|endoftext"]
    counted = make(texts).unionByName(odd_docs).select("text", bpe.token_count(spark, F.col("text"), VOCABULARY).alias("n")).collect()
    wrong = [(x.text, x.n) for x in counted if x.n != len(library.encode(x.text or "", add_special_tokens=False).ids)]
    assert wrong == []


def luhn(digits: str) -> bool:
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(int(c) for c in reversed(digits))) % 10 == 0


def brute_spans(text: str | None) -> list[tuple[int, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, good) in enumerate(kinds) for m in re.finditer(p, text or "") if good(m[0]))


def test_personal_data_equals_plain_patterns(make, odd_docs):
    """Random strings of the characters that the patterns use, and some cases written out; all data is made up."""
    r = random.Random(6)
    parts = ["a.b@c.de", "@", ".", "-", " ", "4111 1111 1111 1111", "5500-0000-0000-0004", "10.0.0.255", "1.2.3.256", "+1 (555) 010-9999", "+", "é", "😀", "7", "x_y", "(", "00"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(1, 25))) for _ in range(500)]
    texts += ["a@b.c_d@e.f", "1" * 5000, "1.1.1.1.1.1.1.1.1", "a" * 50_000, "+1" * 5000, "12345678901234567890 4111111111111111", "x@y", "4-1" * 4000]
    docs = make(texts).unionByName(odd_docs).withColumn("personal_data", F.lit(1)).withColumn("email", F.lit("clash"))
    for row in pii.find_personal_data(docs).collect():
        assert [(s.start, s.kind, s.end) for s in row.personal_data if s.kind < 4] == brute_spans(row.text), row.text[:200]


def test_bank_accounts_and_context(make):
    """Account numbers from published examples of the format, one with a wrong digit."""
    texts = ["Your IBAN: DE89 3704 0044 0532 0130 00.", "GB82WEST12345698765432", "DE88 3704 0044 0532 0130 00", "my phone +1 555 010 9999", "see +1 555 010 9999"]
    found = {r.text: [(pii.KINDS[s.kind].name, round(s.score, 2)) for s in r.personal_data] for r in pii.find_personal_data(make(texts)).collect()}
    assert ("iban", 1.0) in found[texts[0]] and ("iban", 0.7) in found[texts[1]] and all(k != "iban" for k, _ in found[texts[2]])
    followed = "ES91 2100 0418 4502 0005 1332"
    spans = [r.personal_data for r in pii.find_personal_data(make([followed + " BIC", followed + " 2024"])).collect()]
    assert all((0, 4, len(followed)) in [(s.start, s.kind, s.end) for s in row] for row in spans)
    assert found[texts[3]] == [("phone", 0.8)] and found[texts[4]] == [("phone", 0.5)]


def test_boilerplate_lines_go_from_their_site_only(make, odd_docs):
    menu, other = "Home | News", "seen twice"
    texts = [f"{menu} \nstory {i} of a\n\n{other if i < 2 else i}" for i in range(20)] + [f"{menu}\nstory {i} of b" for i in range(3)] + [None, "", menu, menu]
    sites = ["a"] * 20 + ["b"] * 3 + [None, None, "a", "a"]
    docs = make(texts, source=sites)
    out = drop_boilerplate_lines(docs, max_ratio=0.3, min_pages=4)
    assert out.columns == [*docs.columns, "lines_dropped"]
    got = {r.doc_id: (r.text, r.lines_dropped) for r in out.collect()}
    assert got[0] == (f"story 0 of a\n\n{other}", 1) and got[5] == ("story 5 of a\n\n5", 1)
    assert got[20] == (texts[20], 0)
    assert [got[i] for i in (23, 24, 25, 26)] == [(None, 0), ("", 0), ("", 1), ("", 1)]
    assert drop_boilerplate_lines(odd_docs).count() == odd_docs.count()
    assert drop_boilerplate_lines(docs.limit(0)).count() == 0


def test_a_passage_of_near_copies_survives_once(make):
    """Groups of pages that differ in one line, at one place or at any, beside pages with a menu; all text is made up."""
    passage = [prose(50 + i, 9) for i in range(8)]
    own = lambda i: prose(900 + i, 9)
    menu = "Home\nNews\nContact"
    stories = [f"{menu}\n{prose(2000 + i, 9)}" for i in range(60)]
    for place in (lambda i: 4, lambda i: i % 8):
        for top in ("", menu + "\n"):
            copies = ["\n".join([*passage[: place(i)], own(i), *passage[place(i) + 1 :]]) for i in range(30)]
            got = {r.doc_id: r.text for r in drop_boilerplate_lines(make([top + c for c in copies] + stories), max_ratio=0.1).collect()}
            assert got[0] == copies[0]
            assert sum(got[i] == copies[i] for i in range(30)) <= 2
            assert all(got[i] in (copies[i], own(i)) for i in range(30))
            assert [got[i] for i in range(30, 90)] == [s.removeprefix(menu + "\n") for s in stories]


def test_menus_of_two_templates_go_however_short_the_pages(make):
    """200 pages, each with one of two menus of five lines, which thus stand on half of the pages; all text is made up."""
    menus = ["\n".join(prose(70 + 5 * k + i, 4) for i in range(5)) for k in range(2)]
    for words in (10, 6, 2):
        stories = [prose(5000 + i, words) for i in range(200)]
        got = {r.doc_id: r.text for r in drop_boilerplate_lines(make([f"{menus[i % 2]}\n{s}" for i, s in enumerate(stories)])).collect()}
        assert [got[i] for i in range(2, 200)] == stories[2:]


def test_the_same_share_of_pages_is_boilerplate_on_small_and_large_sites(make):
    """Sites of 9 to 600 pages with a menu on all, a notice on a tenth, and a line that two pages have by chance."""
    sizes = {"a": 9, "b": 50, "c": 600}
    pages = [(site, i, prose(10_000 * n + i, 12)) for n, (site, size) in enumerate(sizes.items()) for i in range(size)]
    has_notice = lambda site, i: sizes[site] >= 50 and i % 10 == 0
    texts = ["\n".join(["Home", *["Notice"] * has_notice(site, i), story, *["by chance"] * (i < 2)]) for site, i, story in pages]
    expected = ["\n".join([story, *["by chance"] * (i < 2)]) for _, i, story in pages]
    got = {r.doc_id: r.text for r in drop_boilerplate_lines(make(texts, source=[site for site, _, _ in pages])).collect()}
    assert [got[i] for i in range(len(pages))] == expected
