"""Find personal data by patterns and a conditional random field.

Patterns find well-formed e-mail and IP addresses, card and phone numbers. A
linear-chain conditional random field over word shapes adds those written in
other ways. It is trained from a small labelled table, reads every word of a
text and is decoded by Viterbi, many word sequences at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.batches import by_text_size
from cairn.llm.personal_examples import EXAMPLES
from cairn.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match inside a run of digits would also match from the run's start.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CUE = re.compile(r"[0-9@]|[\[(](?:at|AT)[\])]|\b(?:dot|DOT)\b")
WORD = re.compile(r"\S+")
# Lines are decoded in pieces of PIECE words, each with up to CONTEXT words of its
# line on either side, and BLOCK words at a time.
PIECE = 256
CONTEXT = 16
BLOCK = 1 << 17
FEATURES = 1 << 12
UNSEEN = "unfamiliar"
TAGS = 1 + 2 * len(KINDS)  # outside; then first and later words of each kind
Span = tuple[int, str, int]


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses around each @, which spares a search from every letter."""
    done, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at + 1)
        while domain and start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, "email", done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Start, kind and end of all well-formed personal data, by start."""
    spans = list(_emails(text))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-9:]) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), "ip", m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), "card", m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), "phone", m.end()))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def _shape(word: str) -> tuple[str, ...]:
    """What a word looks like: its shape, its length in digits, and the word
    itself if it has no digits and is short. The end of a line is an empty word."""
    if not word:
        return ("",) * 4
    if word.isalpha():
        return ("a", "a", "digits 0", word.lower() if len(word) < 9 else "word")
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "0", word))
    digits = sum(c.isdigit() for c in word)
    return (shape, re.sub(r"0+", "0", shape), f"digits {digits}", word.lower() if not digits and len(word) < 9 else "word")


@lru_cache(maxsize=100_000)
def _places(feature: str) -> tuple[int, int, int]:
    """Where the weights of a feature stand: for its own word, the word after it and the word before it."""
    return tuple(crc32(f"{at} {feature}".encode("utf-8", "surrogatepass")) % FEATURES for at in ("", "before", "after"))


def _hashed(words: Iterable[str]) -> np.ndarray:
    """The places of each word's features, as (word, feature, own or before or after)."""
    return np.array([_places(f) for w in words for f in _shape(w)]).reshape(-1, 4, 3)


def _features(words: list[str]) -> np.ndarray:
    """Hashed features of each word, with those of the words beside it."""
    own = _hashed(["", *words, ""])
    return np.concatenate([own[1:-1, :, 0], own[:-2, :, 1], own[2:, :, 2]], axis=1)


@dataclass
class Tagger:
    """Weights of features for tags, and of tags for the tags after them, and
    the words of the examples. Other words of letters all count as one long word."""

    states: np.ndarray
    steps: np.ndarray
    words: frozenset[str]

    def scores(self, sequences: list[list[str]]) -> np.ndarray:
        """Tag scores of all words, one sequence after the other, each behind an empty word."""
        index: dict[str, int] = {}
        words = chain.from_iterable(chain([""], s) for s in sequences)
        codes = np.array([index.setdefault(w, len(index)) for w in chain(words, [""])])
        rows: dict[str, int] = {}
        codes = np.array([rows.setdefault(w if not w.isalpha() or w.lower() in self.words else UNSEEN, len(rows))
                          for w in index])[codes]
        places = _hashed(rows)
        table = sum(self.states[places[:, k]] for k in range(4))
        scores = table[codes, 0]
        scores[1:] += table[codes[:-1], 1]
        scores[:-1] += table[codes[1:], 2]
        return scores

    def decode(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """The best tags of each word sequence, all sequences in step. None may be empty."""
        scores = self.scores(sequences)
        lengths = np.array([len(s) for s in sequences])
        order = np.argsort(-lengths, kind="stable")  # the longer ones come first
        starts = (np.cumsum(lengths + 1) - lengths)[order]
        best = [scores[starts].T]
        for at in range(1, lengths[order[0]]):
            active = int(np.searchsorted(-lengths[order], -at))
            ways = (best[-1][:, None, :active] + self.steps[:, :, None]).max(axis=0)
            best.append(ways + scores[starts[:active] + at].T)
        tags, now, longer = np.zeros(len(scores), np.int64), np.zeros(len(order), np.int64), 0
        for at in range(len(best) - 1, -1, -1):
            active = best[at].shape[1]
            now[:longer] = (best[at][:, :longer] + self.steps[:, now[:longer]]).argmax(axis=0)
            now[longer:active] = best[at][:, longer:].argmax(axis=0)
            tags[starts[:active] + at] = now[:active]
            longer = active
        return [own[1:] for own in np.split(tags[:-1], np.cumsum(lengths + 1)[:-1])]


def _labelled(line: str) -> tuple[list[str], np.ndarray]:
    words, tags = [], []
    for plain, kind, marked in re.findall(r"([^{]+)|\{(\w+):([^}]*)\}", line):
        own = (plain or marked).split()
        first = 1 + 2 * KINDS.index(kind) if kind else 0
        words += own
        tags += [first + (k > 0) if kind else 0 for k in range(len(own))]
    return words, np.array(tags)


def train_tagger(examples: str = EXAMPLES, rounds: int = 60) -> Tagger:
    """Fit the field by gradient steps on the likelihood of marked lines."""
    data = [(_features(words), tags) for words, tags in map(_labelled, examples.strip().splitlines())]
    tagger = Tagger(np.zeros((FEATURES, TAGS)), np.zeros((TAGS, TAGS)),
                    frozenset(w.lower() for line in examples.splitlines() for w in _labelled(line)[0]))
    for turn in range(rounds):
        rate = 0.3 / (1 + turn / 20)
        for features, tags in data:
            scores = tagger.states[features].sum(axis=1)
            n, steps = len(tags), np.exp(tagger.steps)
            local = np.exp(scores - scores.max(axis=1, keepdims=True))
            ahead, behind = np.empty((n, TAGS)), np.ones((n, TAGS))
            ahead[0] = local[0] / local[0].sum()
            for k in range(1, n):
                ahead[k] = ahead[k - 1] @ steps * local[k]
                ahead[k] /= ahead[k].sum()
            for k in range(n - 2, -1, -1):
                behind[k] = steps @ (behind[k + 1] * local[k + 1])
                behind[k] /= behind[k].sum()
            belief = ahead * behind
            change = np.eye(TAGS)[tags] - belief / belief.sum(axis=1, keepdims=True)
            np.add.at(tagger.states, features, rate * change[:, None, :])
            for k in range(1, n):
                pair = ahead[k - 1][:, None] * steps * (local[k] * behind[k])
                tagger.steps -= rate * pair / pair.sum()
                tagger.steps[tags[k - 1], tags[k]] += rate
        tagger.states *= 0.999
        tagger.steps *= 0.999
    return tagger


def _tagged_lines(texts: list[str], tagger: Tagger) -> Iterator[tuple[int, int, str, np.ndarray]]:
    """Text number, start, line and tags of every line with a tag in it."""
    lines, pieces, counts = [], [], []
    for number, text in enumerate(texts):
        start = 0
        for line in text.split("\n"):
            words = line.split()
            lines.append((number, start, line))
            counts.append(-(-len(words) // PIECE))
            pieces += [words[max(0, k - CONTEXT): k + PIECE + CONTEXT] for k in range(0, len(words), PIECE)]
            start += len(line) + 1
    blocks = np.cumsum([len(p) for p in pieces], dtype=np.int64) // BLOCK
    cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(pieces)]
    tags = chain.from_iterable(tagger.decode(pieces[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b)
    for line, count in zip(lines, counts):
        own = [t[CONTEXT if k else 0:][:PIECE] for k, t in enumerate(islice(tags, count))]
        if any(map(np.any, own)):
            yield *line, np.concatenate(own)


def _plausible(kind: str, words: list[str]) -> bool:
    """Card and phone numbers have as many digits as the patterns ask for, a card's
    pass its checksum, and a phone number holds no letters."""
    digits = "".join(c for word in words for c in word if "0" <= c <= "9")
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn(digits)
    return kind != "phone" or len(digits) <= 15 and not any(c.isalpha() for word in words for c in word)


def _tagged_spans(start: int, line: str, tags: np.ndarray) -> Iterator[Span]:
    """Runs of one kind that hold a digit, an @ or a spelled-out "at" or "dot"."""
    words, end = list(WORD.finditer(line)), 0
    for at in np.flatnonzero(tags).tolist():
        if at < end:
            continue
        kind, end = int(tags[at] - 1) // 2, at + 1
        while end < len(tags) and tags[end] == 2 + 2 * kind:
            end += 1
        own = [m[0] for m in words[at:end]]
        if any(map(CUE.search, own)) and _plausible(KINDS[kind], own):
            last = own[-1].rstrip(".,;!?") or own[-1]
            yield start + words[at].start(), KINDS[kind], start + words[end - 1].start() + len(last)


def all_spans(texts: list[str], tagger: Tagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """Pattern spans of each text, and these with the tagger's own, which are
    added where they touch none of them."""
    added: dict[int, list[Span]] = {}
    for number, start, line, tags in _tagged_lines(texts, tagger):
        added.setdefault(number, []).extend(_tagged_spans(start, line, tags))
    for k, text in enumerate(texts):
        base = pattern_spans(text)
        ends = np.maximum.accumulate([0, *(e for _, _, e in base)])
        begins = np.array([s for s, _, _ in base])
        more = [s for s in added.get(k, ()) if ends[np.searchsorted(begins, s[2])] <= s[0]]
        yield base, sorted(base + more, key=lambda s: (s[0], KINDS.index(s[1])))


def find_personal_data(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """List the personal data of each text.

    Returns ``doc_id``, ``base`` and ``spans``: the pattern spans and all
    spans, each a list of ``kind``, ``start`` and ``end`` in code points, the
    end exclusive. Null and empty texts have none; other columns are ignored.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text"):
            found = all_spans([t or "" for t in batch.column("text").to_pylist()], tagger)
            columns = [[[{"kind": k, "start": s, "end": e} for s, k, e in own] for own in kind]
                       for kind in zip(*found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, span) for c in columns)], ["doc_id", "base", "spans"])
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    kind = "array<struct<kind:string,start:long,end:long>>"
    return rows.mapInArrow(find, f"doc_id long, base {kind}, spans {kind}")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    found = find_personal_data(read_table(spark, folder, "documents"), train_tagger())
    joined = lambda column: F.array_join(F.transform(
        column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS), F.sha2(joined("base"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
