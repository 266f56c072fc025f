"""Personal data, token counts and tool calls on rows made up for the tests."""

import json
import re
from collections import defaultdict
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from cairn.llm import personal_data
from cairn.llm.personal_data import KINDS, _features, all_spans, document_personal_data, find_personal_data, pattern_spans, train_tagger
from cairn.llm import token_counts
from cairn.llm.token_counts import section_token_counts
from cairn.llm.tool_calls import _parsed, argument_errors, canonical, link_tool_calls
from cairn.llm.word_tokens import tokenizer_path

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
# Invented addresses and numbers.
TEXTS = ["a@b.example, x.y@c.example.d@e.example @f.example a@@g.example h@i j@k.example..z",
         "1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.255 1.2.3 0000000001.2.3.4 9.9.9.9.", "4111 1111 1111 1111 and 4111-1111-1111-1112",
         "79927398713 4111111111111111 0000 0000 0000 1-2-3", "+1 (202) 555-0101 +12 +1 2 3 4 5 6 7 8 9. +1234567890123456 ++44 20 7946 0000",
         "é" * 20 + " mail é@x.example ü+1 202 555 0101", "", None, "9" * 50_000, "a" * 50_000 + "@x.example", "plain words only"]


def brute_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "phone" and 9 <= len(digits) <= 15
                    or kind == "card" and 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0):
                yield m.start(), kind, m.end()


def test_patterns_match_plain_searches():
    for text in TEXTS:
        if text and len(text) < 1000:
            assert pattern_spans(text) == sorted(brute_spans(text), key=lambda s: (s[0], KINDS.index(s[1])))
    assert pattern_spans(TEXTS[8]) == [] and pattern_spans(TEXTS[9]) == [(0, "email", 50_010)]


def test_tagger_adds_other_spellings(spark):
    texts = TEXTS + ["write to ann [at] mail.example now", "call 555 010 7788 today", "in 2020 we had 14 of 300"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS spans")
    found = {r.doc_id: r for r in find_personal_data(docs, train_tagger()).collect()}
    assert len(found) == len(texts)
    for r in found.values():
        assert set(r.base) <= set(r.spans)
    extra = lambda k: [(s.kind, texts[k][s.start:s.end]) for s in found[k].spans]
    n = len(TEXTS)
    assert extra(n) == [("email", "ann [at] mail.example")]
    assert extra(n + 1) == [("phone", "555 010 7788")]
    assert extra(n + 2) == [] and extra(7) == [] and extra(10) == []
    assert find_personal_data(docs.limit(0), train_tagger()).count() == 0


def test_decoding_finds_the_best_of_all_taggings():
    tagger, rng = train_tagger(), np.random.default_rng(3)
    words = ["call", "555", "010", "lena", "[at]", "x.example", "10.0.0.7:80", "the", "(dot)", "org"]
    sequences = [[words[i] for i in rng.integers(0, len(words), n)] for n in (1, 4, 2, 4, 3, 4)]
    for own, tags in zip(sequences, tagger.decode(sequences)):
        scores = tagger.states[_features(own)].sum(axis=1)
        total = lambda t: sum(scores[k, t[k]] for k in range(len(t))) + sum(tagger.steps[a, b] for a, b in zip(t, t[1:]))
        best = max(product(range(len(tagger.steps)), repeat=len(own)), key=total)
        assert len(tags) == len(own) and total(tuple(tags)) == pytest.approx(total(best))


def test_tagger_reads_lines_of_any_length(monkeypatch):
    # Invented addresses and numbers, some across the ends of pieces.
    parts = ["write to ann [at] mail.example now", "and the rest of it", "call 555 010 7788 today"]
    text = "\n\n" + " ".join(parts[k % 3] for k in range(400)) + "\n" + parts[0]
    tagger = train_tagger()
    monkeypatch.setattr(personal_data, "PIECE", 1 << 20)
    (_, whole), = all_spans([text], tagger)
    assert len(whole) > 250
    for piece, block in ((256, 1 << 17), (50, 100)):
        monkeypatch.setattr(personal_data, "PIECE", piece)
        monkeypatch.setattr(personal_data, "BLOCK", block)
        assert [spans for _, spans in all_spans(["", text, "x", text], tagger)] == [[], whole, [], whole]


def test_tagger_reads_long_words_whole():
    text = "write to " + "a" * 45 + "@localhost today"  # an invented address
    (base, spans), = all_spans([text], train_tagger())
    assert base == [] and spans == [(9, "email", 64)]


def test_tagger_leaves_other_long_numbers_alone():
    # Invented numbers; the first fails the checksum of cards.
    texts = ["card 4000123456789011 was charged", "card number 4000.1234.5678.9010 expires soon",
             "card 4000.1234.5678.9017 was charged"]
    assert [[k for _, k, _ in spans] for _, spans in all_spans(texts[:1], train_tagger())] == [[]]
    for (_, spans), text in zip(all_spans(texts[1:], train_tagger()), texts[1:]):
        assert all(sum(c.isdigit() for c in text[a:b]) <= 15 for a, k, b in spans if k == "phone")


def test_table_summary_matches_plain_searches(spark, data_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()}
    rows = document_personal_data(spark, f"{data_dir}/odd").collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = sorted(brute_spans(texts[r.doc_id]), key=lambda s: (s[0], KINDS.index(s[1])))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == k for s in base) for k in KINDS]
        joined = [f"{kind}:{start}:{end}" for start, kind, end in base]
        assert r.base_sha256 == sha256(",".join(joined).encode()).hexdigest()
        assert set(joined) <= set(r.spans.split(","))


def test_section_counts_add_up(spark):
    encoding, _ = token_counts._encoding(tokenizer_path(None, token_counts.RANKS))
    texts = [None, "", "\n", "\n\n\n  x\n", "one two\nthree  \n\n   four", "é\n日本語\n" * 40, "<|endoftext|>\n", "a b " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0 AS section")
    own = defaultdict(list)
    for r in section_token_counts(docs).collect():
        own[r.doc_id].append(r)
    for k, text in enumerate(texts):
        rows, data = sorted(own[k], key=lambda r: r.section), (text or "").encode()
        assert b"".join(data[r.start:r.end] for r in rows) == data
        assert [data[r.start:r.end] for r in rows] == (data.splitlines(keepends=True) or [b""])
        tokens = encoding.encode_ordinary(text or "")
        assert sum(r.n_tokens for r in rows) == len(tokens)
        expected, at = [0] * len(rows), 0
        for size in map(len, encoding.decode_tokens_bytes(tokens)):
            inside = [min(r.end, at + size) - max(r.start, at) for r in rows]
            expected[inside.index(max(inside))] += 1
            at += size
        assert [r.n_tokens for r in rows] == expected
    assert section_token_counts(docs.limit(0)).count() == 0


SCHEMA = {"type": "object", "required": ["q"], "additionalProperties": False,
          "properties": {"q": {"type": "string"}, "n": {"type": "integer"}, "u": {"enum": ["c", "f"]}}}


@pytest.mark.parametrize("arguments, errors", [
    ({"q": "x"}, []), ({"n": 1}, ["missing q"]), ({"q": 1, "n": True}, ["n is no integer", "q is no string"]),
    ({"q": "x", "z": 0, "u": "k"}, ["u is not allowed", "unexpected z"]), ([], ["arguments are no object"])])
def test_argument_errors(arguments, errors):
    assert argument_errors(arguments, SCHEMA) == errors
    assert argument_errors(arguments, None) == ["unknown tool"]


def test_unusual_json():
    # Made-up arguments that JSON allows but programs stumble over.
    kinds = {"properties": {"a": {"type": ["string", "null"]}, "b": {"type": "null"}}}
    assert argument_errors({"a": None, "b": None}, kinds) == []
    assert argument_errors({"a": 1, "b": 1}, kinds) == ["a is no string or null", "b is no null"]
    assert canonical(_parsed(r'{"a": "\ud800x"}')) == r'{"a":"\ud800x"}'
    assert [_parsed(t) for t in ('{"a": NaN}', "[1e999]", "[" * 200_000, '{"a": ' * 3000 + "1" + "}" * 3000, None)][:3] == [None] * 3
    assert canonical(_parsed("[" * 100 + "]" * 100)) == "[" * 100 + "]" * 100


@pytest.mark.parametrize("tail", ["", "x", "\n5"])
def test_long_white_space_counts_like_short(tail, monkeypatch):
    encoding, _ = token_counts._encoding(tokenizer_path(None, token_counts.RANKS))
    text = "a  b" + " \n" * 200 + "c" + " " * 300 + tail
    monkeypatch.setattr(token_counts, "LONG_SPACE", re.compile(r"\s{150,}"))
    assert list(token_counts._tokens(encoding, "y" * 100_001 + text)) == encoding.encode_ordinary("y" * 100_001 + text)


def test_a_million_spaces(spark):
    rows = section_token_counts(spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b")], "doc_id long, text string")).collect()
    assert [(r.start, r.end) for r in rows] == [(0, 1_000_002)] and rows[0].n_tokens > 2


def test_results_follow_their_calls(spark):
    call = lambda i, name="find", arguments='{"q": "é", "n": 2}': (i, name, arguments)
    # Made-up chat turns.
    rows = [(1, 0, "user", "hi", None, None), (1, 1, "tool", "early", None, "b"),
            (1, 2, "assistant", None, [call("a"), call("b", arguments="{oops")], None),
            (1, 3, "tool", "late", None, "a"), (1, 4, "tool", "again", None, "a"), (1, 5, "tool", "lost", None, "z"),
            (2, 0, "assistant", "x", [call("a", "other"), call(None)], None), (None, None, None, None, None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, "
                                  "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string") \
        .selectExpr("*", "1 AS step", "2 AS id")
    got = link_tool_calls(frame, {"find": SCHEMA}).collect()
    chat = sorted((r for r in got if r.conv_id == 1), key=lambda r: (r.turn, r.call, r.step, r.link or ""))
    assert [(r.turn, r.role, r.link) for r in chat] == [
        (0, "user", None), (2, "assistant", None), (2, "call", "answered"), (2, "tool", "repeated"),
        (2, "tool", "result"), (2, "call", "answered"), (2, "tool", "result"), (5, "tool", "orphan")]
    assert chat[2].message == '{"arguments":{"n":2,"q":"é"},"id":"a","name":"find"}'
    assert [r.errors for r in chat if r.role == "call"] == [[], ["arguments are no object"]]
    assert json.loads(chat[6].message) == {"role": "tool", "content": "early", "tool_call_id": "b"}
    assert {(r.link, *r.errors) for r in got if r.conv_id == 2 and r.role == "call"} == {("open", "unknown tool"), ("open",)}
    assert len(got) == 12
    assert link_tool_calls(frame.limit(0), {}).count() == 0
