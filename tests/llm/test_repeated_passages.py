"""Repeated passages against a dictionary of all windows."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cairn.llm import repeated_passages
from cairn.llm.repeated_passages import remove_repeated_passages
from cairn.llm.suffix_sort import Suffixes


def brute(docs):
    first = {}
    texts = sorted((i, (t or "").encode()) for i, t in docs)
    for i, data in texts:
        for k in range(len(data) - 49):
            first.setdefault(data[k:k + 50], i)
    for i, data in texts:
        gone = set()
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < i:
                gone.update(range(k, k + 50))
        spans = sum(k - 1 not in gone for k in gone)
        yield i, len(data), spans, bytes(b for k, b in enumerate(data) if k not in gone)


def test_matches_all_windows(spark, monkeypatch):
    rng = np.random.default_rng(5)
    salad = lambda n: " ".join(["été", "of", "the", "and", "wörd", "x"][i] for i in rng.integers(0, 6, n))
    passages = [salad(n) for n in (12, 15, 20, 40, 90)]
    docs = [(k, salad(rng.integers(0, 60)) + passages[k % 5] + salad(rng.integers(0, 60))) for k in range(60)]
    docs += [(k, docs[k % 7][1]) for k in range(60, 75)]
    docs += [(80, None), (81, ""), (82, "a" * 49), (83, "a" * 50), (84, "a" * 51), (85, "b" * 300),
             (86, "b" * 60 + "c" + "b" * 49), (87, salad(3000)), (88, "x" + passages[4])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS part", "2 AS id")
    expected = set(brute(docs))
    for size, piece in ((8 << 20, 1 << 20), (2000, 1 << 20), (4000, 700)):
        monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", size)
        monkeypatch.setattr(repeated_passages, "SLICE_BYTES", piece)
        got = {(r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeated_passages(frame).collect()}
        assert got == expected
    assert remove_repeated_passages(frame.limit(0)).count() == 0


def test_cuts_every_copy_within_a_document(spark, monkeypatch):
    rng = np.random.default_rng(7)
    salad = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    passages = [salad(n) for n in (60, 130, 400)]
    docs = [(k, salad(90) + passages[k % 3] + salad(70)) for k in range(6)]
    docs += [(k, salad(80).join([passages[k % 3]] * 4) + "-" * 200) for k in range(6, 30)]
    docs += [(30, "-" * 5000), (31, "ab" * 3000), (32, passages[1] + "ab" * 90 + passages[1])]
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 1500)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for frequent in (repeated_passages.FREQUENT, 4, 0):
        monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
        got = {(r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeated_passages(frame).collect()}
        assert got == set(brute(docs))


def test_no_block_takes_in_all_places_of_a_common_line():
    rng = np.random.default_rng(9)
    salad = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    line, blocks = salad(60), 32
    parts = [pa.table({"part": pa.array([p] * 500, pa.int32()), "id": range(500 * p, 500 * p + 500),
                       "text": [salad(60) + line + salad(60) for _ in range(500)]}) for p in range(4)]
    by_receiver = lambda rows: [rows.filter(pc.equal(rows["to"], to)) for to in pc.unique(rows["to"])]
    offers = pa.concat_tables(repeated_passages._offer(p, blocks) for p in parts)
    shared = pa.concat_tables(repeated_passages._shared(o, 10) for o in by_receiver(offers))
    sent = pa.concat_tables(repeated_passages._send(parts[s["to"][0].as_py()], s, blocks) for s in by_receiver(shared))
    places = [sum(int.from_bytes(p[:8], "little") for p in s["payload"].to_pylist())
              for s in by_receiver(sent.filter(pc.greater_equal(sent["to"], 0)))]
    assert len(places) == blocks and max(places) < 2 * sum(places) / blocks


def test_suffix_order():
    rng = np.random.default_rng(6)
    data = rng.integers(97, 99, 400).astype(np.uint8)
    data[100:260] = data[0:160]
    starts, group = np.arange(340), np.repeat(np.arange(4), 85)
    order = Suffixes(data, 50).sort(starts, group)
    key = lambda i: (group[i], data[i:i + 50].tobytes())
    assert [key(i) for i in order] == sorted(map(key, range(340)))
