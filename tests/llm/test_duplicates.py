"""Exact and near-duplicate groups and benchmark passages against brute force."""

import re
import string
from collections import Counter

import duckdb
import numpy as np
import pytest

from cairn.llm import near_dedup
from cairn.llm.components import connected_components
from cairn.llm.decontaminate import contamination
from cairn.llm.exact_dedup import DOCUMENT_EXACT_DUPLICATES_SQL, document_exact_duplicates, exact_duplicates
from cairn.llm.near_dedup import near_duplicates
from tests.oracle import assert_same

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def texts():
    """Invented word salad: copies with a few words changed, short and odd texts."""
    rng = np.random.default_rng(7)
    out = []
    for _ in range(6):
        base = [f"w{i}" for i in rng.integers(0, 400, 120)]
        for edits in (0, 0, 1, 1, 2, 3, 3, 4, 6, 12):
            words = list(base)
            for at in rng.integers(0, 120, edits):
                words[at] = f"x{rng.integers(1000)}"
            out.append(" ".join(words))
    out += [None, None, "", " \n ", "one two", "ONE\ttwo", "one two three four five", "É", "é",
            "long " * 30_000]
    return list(enumerate(out))


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark, texts, monkeypatch):
    sets = {i: shingles(t) for i, t in texts}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    expected = {(i, len(sets[i]), g, g == i) for i, g in group.items()}
    assert max(Counter(group.values()).values()) > 3
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS component")
    assert set(map(tuple, near_duplicates(docs).collect())) == expected
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    assert set(map(tuple, near_duplicates(docs).collect())) == expected
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(k, k + 1) for k in range(1, 40)]
    star = [(100, 100 + k) for k in range(1, 50)] + [(100, 100), (None, 3)]
    found = connected_components(spark.createDataFrame(path + star, "a long, b long"))
    assert set(map(tuple, found.collect())) == (
        {(k, 1) for k in range(2, 41)} | {(100 + k, 100) for k in range(1, 50)})


def test_exact_duplicates_match_sql(spark, data_dir):
    for size in ("sf0.01", "odd"):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS FROM read_parquet('{data_dir}/{size}/documents.parquet')")
        assert_same(document_exact_duplicates(spark, f"{data_dir}/{size}"), con, DOCUMENT_EXACT_DUPLICATES_SQL)


def test_exact_duplicates_of_odd_rows(spark):
    rows = [(1, "A b"), (2, "a B"), (3, None), (4, ""), (5, "É"), (6, "é"), (None, "a b"), (None, "z"), (7, "y"), (7, "y")]
    rows += [(100 + k, "often") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS group_size")
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect())
    assert got == Counter(
        [(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (3, 4, 2, False), (4, 4, 2, True),
         (5, 5, 1, True), (6, 6, 1, True), (None, None, 1, True), (7, 7, 2, True), (7, 7, 2, True)]
        + [(100 + k, 399, 300, k == 299) for k in range(300)])
    assert exact_duplicates(docs.limit(0)).count() == 0


def brute_contamination(docs, items):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = word.findall((text or "").translate(LOWER))
        for k in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    for doc, text in docs:
        words = word.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if (w := tuple(words[k:k + size])) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[w]
        yield doc, len(words), len(hit), tuple(sorted(str(i) for i in found if i is not None)), bool(hit)


def test_contamination_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    salad = lambda n, k: " ".join(f"w{i}" for i in rng.integers(0, k, n))
    items = [(k, salad(25, 60)) for k in range(8)] + [
        (8, "w1"), (9, "w2, W3"), (10, None), (11, " . "), (None, salad(12, 60)), (12, "ÉCOLE é"), (12, "w1")]
    docs = [(k, salad(30, 60) + ". " + items[k % 8][1][5:].upper() + "! " + salad(9, 60)) for k in range(20)]
    docs += [(20, None), (21, ""), (22, "..."), (23, "w1"), (24, "(w2 w3)"), (25, "École É é Cole"),
             (26, items[3][1]), (27, " ".join([items[4][1]] * 200)), (28, "nothing here")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'w1' AS word", "1 AS start")
    bench = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS doc_id")
    got = {(r[0], r[1], r[2], tuple(r[3]), r[4]) for r in contamination(frame, bench).collect()}
    assert got == set(brute_contamination(docs, items))
    assert not any(r.contaminated for r in contamination(frame, bench.limit(0)).collect())
    assert contamination(frame.limit(0), bench).count() == 0
