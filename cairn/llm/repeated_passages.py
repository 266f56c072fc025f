"""Remove passages that repeat across documents.

Every window of ``LENGTH`` bytes holds an anchor, the piece of ``ANCHOR`` bytes
with the smallest hash, and equal windows hold equal anchors. So documents
first exchange only anchor hashes. Where an anchor occurs in several documents,
the bytes around it move to the anchor's block, and a suffix sort there finds
the equal windows and the smallest document of each. Around a very frequent
anchor the windows move one by one, each to the block of its own hash, so no
block has to take in all places of a common line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.hashing import mixed, prefix_hashes, range_hashes
from cairn.llm.suffix_sort import Suffixes
from cairn.sources.tables import read_table

LENGTH = 50
ANCHOR = 24
SPAN = LENGTH - ANCHOR + 1
BLOCK_BYTES = 4 << 20
SLICE_BYTES = 1 << 20
# An anchor is offered once by each part and once more for every OFFER_EACH
# places. Up to FREQUENT offers its places are sorted in one block, where each
# takes about 3 KB of memory.
OFFER_EACH = 16
FREQUENT = 4096


def _packed(columns: list[np.ndarray], text: bytes = b"") -> bytes:
    """Integer columns of one length and a text, compressed."""
    raw = np.stack([c.astype(np.int64) for c in columns]).tobytes() + text
    sizes = np.array([len(columns[0]), len(raw)], np.int64).tobytes()
    return sizes + pa.compress(raw, codec="zstd", asbytes=True)


def _unpacked(payloads: list[bytes], columns: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The columns of all payloads, their texts, and the rows of each payload."""
    tables, texts, counts = [np.empty((columns, 0), np.int64)], [b""], []
    for payload in payloads:
        rows, size = np.frombuffer(payload[:16], np.int64).tolist()
        raw = pa.decompress(payload[16:], size, codec="zstd", asbytes=True)
        tables.append(np.frombuffer(raw, np.int64, rows * columns).reshape(columns, rows))
        texts.append(raw[8 * rows * columns:])
        counts.append(rows)
    return np.concatenate(tables, axis=1), np.frombuffer(b"".join(texts), np.uint8), np.array(counts, np.int64)


def _short(hashes: np.ndarray) -> np.ndarray:
    """The even 40-bit number that stands for an anchor within its block.

    A block holds about as many anchors at any size of input, so chance
    equality stays rare, and it only moves some bytes in vain.
    """
    return (hashes >> np.uint64(24)) & np.uint64((1 << 40) - 2)


def _five_bytes(numbers: np.ndarray) -> bytes:
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _from_five_bytes(payloads: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b"".join(payloads), np.uint8).reshape(-1, 5)
    return np.pad(data, ((0, 0), (0, 3))).view("<u8").ravel()


def _by_value(values: np.ndarray) -> list[np.ndarray]:
    """Where each distinct value stands."""
    order = np.argsort(values, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(values[order])) + 1) if len(order) else []


def _windowed(x: np.ndarray, width: int, op: np.ufunc) -> np.ndarray:
    """``op`` over every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        x, size = op(x[:-size], x[size:]), 2 * size
    return op(x[: len(x) - (width - size)], x[width - size:]) if size < width else x


class _Texts:
    """The texts of one part as one run of bytes."""

    def __init__(self, texts: pa.Table):
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts.column("text").to_pylist()]
        self.ids = texts.column("id").to_numpy()
        self.ends = np.cumsum([len(r) for r in raw], dtype=np.int64)
        self.starts = self.ends - np.array([len(r) for r in raw], np.int64)
        self.data = np.frombuffer(b"".join(raw), np.uint8)

    def anchors(self) -> dict[str, np.ndarray]:
        """Anchors with the text that holds them, and the bytes ``low`` to
        ``high`` of all windows in which they are the smallest."""
        found = []
        # Slices overlap by a window, so each window is seen whole.
        for begin in range(0, max(1, len(self.data) - LENGTH + 1), SLICE_BYTES):
            data = self.data[begin: begin + SLICE_BYTES + LENGTH - 1]
            if len(data) < LENGTH:
                continue
            prefix, at = prefix_hashes(data), np.arange(len(data) - ANCHOR + 1)
            hashes = mixed(range_hashes(prefix, at, at + ANCHOR))
            edge = np.zeros(SPAN - 1, np.uint64)
            least = _windowed(hashes, SPAN, np.minimum)
            at = np.flatnonzero(_windowed(np.r_[edge, least, edge], SPAN, np.maximum) == hashes)
            own = hashes[at]
            low, high = at - SPAN + 1, at.copy()
            smaller = own[:-1] < own[1:]
            low[1:] = np.where(smaller, np.maximum(low[1:], at[:-1] + 1), low[1:])
            smaller = own[1:] < own[:-1]
            high[:-1] = np.where(smaller, np.minimum(high[:-1], at[1:] - SPAN), high[:-1])
            low, high = np.maximum(low, 0), np.minimum(high + LENGTH, len(data))
            row = np.searchsorted(self.ends, at + begin, side="right")
            low = np.maximum(low + begin, self.starts[row])
            high = np.minimum(high + begin, self.ends[row])
            fits = high - low >= LENGTH
            found.append([x[fits] for x in (own, at + begin, row, low, high)])
        columns = [np.concatenate(x) for x in zip(*found)] if found else [
            np.empty(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, np.int64)]
        return dict(zip(("hash", "at", "row", "low", "high"), columns))


def _firsts(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by ``keys``, and where in it the first one's values begin."""
    order = np.lexsort(keys[::-1])
    key = keys[0][order]
    return order, np.flatnonzero(np.r_[len(key) > 0, key[1:] != key[:-1]])


def _offer(texts: pa.Table, blocks: int) -> pa.Table:
    """Distinct anchors of a part, sent to their blocks; odd numbers stand for
    those that several of its documents have. Frequent ones are repeated."""
    part = texts.column("part")[0].as_py()
    texts = _Texts(texts)
    anchors = texts.anchors()
    ids = texts.ids[anchors["row"]]
    order, first = _firsts(anchors["hash"], ids)
    last = np.r_[first[1:], len(order)][: len(first)] - 1
    hashes = anchors["hash"][order[first]]
    numbers = _short(hashes) | (ids[order[first]] != ids[order[last]]).astype(np.uint64)
    offers = 1 + np.diff(np.r_[first, len(order)]) // OFFER_EACH
    numbers, block = np.repeat(numbers, offers), np.repeat((hashes % np.uint64(blocks)).astype(np.int32), offers)
    return _rows([(int(block[at[0]]), part, _five_bytes(numbers[at])) for at in _by_value(block)])


def _rows(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    to, part, payload = zip(*rows) if rows else ((), (), ())
    return pa.table({"to": pa.array(to, pa.int32()), "part": pa.array(part, pa.int32()),
                     "payload": pa.array(payload, pa.binary())})


def _shared(offers: pa.Table, frequent: int) -> pa.Table:
    """Tell each part which of its anchors occur in several documents; odd
    numbers stand for those with more than ``frequent`` offers."""
    payloads, block = offers.column("payload").to_pylist(), offers.column("to")[0].as_py()
    numbers = _from_five_bytes(payloads)
    part = np.repeat(offers.column("part").to_numpy(), [len(p) // 5 for p in payloads])
    order, first = _firsts(numbers >> np.uint64(1))
    sizes = np.diff(np.r_[first, len(order)])
    several = np.maximum.reduceat(numbers[order] & np.uint64(1), first) > 0
    numbers = numbers & ~np.uint64(1)
    numbers[order] |= np.repeat(sizes > frequent, sizes).astype(np.uint64)
    wanted = order[np.repeat((sizes > 1) | several, sizes)]
    return _rows([(int(part[wanted[at[0]]]), block, _five_bytes(numbers[wanted[at]]))
                  for at in _by_value(part[wanted])])


def _gathered(data: np.ndarray, low: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes from each ``low`` on, one range after the other."""
    shift = low - (np.cumsum(sizes) - sizes)
    return data[np.arange(sizes.sum()) + np.repeat(shift, sizes)]


def _repeats(data: np.ndarray, low: np.ndarray, sizes: np.ndarray, anchor: np.ndarray,
             ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into the first of each content, by smallest id, those that
    repeat it in a document of a larger id, and those that repeat it in its own
    document, with the first of each of these."""
    hashes = range_hashes(prefix_hashes(data), low, low + sizes) ^ anchor ^ mixed(sizes.astype(np.uint64))
    order, first = _firsts(hashes, ids)
    if not len(order):
        return order, order, order, order
    leader = np.repeat(order[first], np.diff(np.r_[first, len(order)]))
    equal = sizes[leader] == sizes[order]
    both = np.flatnonzero(equal & (leader != order))
    for begin in range(0, len(both), 100_000):
        pair = both[begin: begin + 100_000]
        size = sizes[order[pair]]
        differs = _gathered(data, low[order[pair]], size) != _gathered(data, low[leader[pair]], size)
        equal[pair] &= ~np.logical_or.reduceat(differs, np.cumsum(size) - size)
    within = equal & (leader != order) & (ids[leader] == ids[order])
    return (order[(leader == order) | ~equal], order[equal & (ids[leader] < ids[order])],
            order[within], leader[within])


def _windows(low: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The range and the place of every window in ranges."""
    windows = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(low)), windows)
    return row, low[row] + np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)


def _send(texts: pa.Table, shared: pa.Table, blocks: int) -> pa.Table:
    """Send the bytes around shared anchors to the anchors' blocks.

    Ranges that repeat one of a smaller document in this part are settled here.
    Their spans pass through a group of their own, so a passage in very many
    documents reaches its block once from each part. So do ranges that repeat
    one of their own document, with the place of that one, whose fate they share.
    """
    if not shared.num_rows:
        return _rows([])
    part = texts.column("part")[0].as_py()
    texts = _Texts(texts)
    anchors = texts.anchors()
    payloads = shared.column("payload").to_pylist()
    sender = np.repeat(shared.column("part").to_numpy().astype(np.uint64), [len(p) // 5 for p in payloads])
    wanted = np.sort((sender << np.uint64(40)) | _from_five_bytes(payloads))
    block = anchors["hash"] % np.uint64(blocks)
    own = (block << np.uint64(40)) | _short(anchors["hash"])
    answer = wanted[np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)]
    found = answer & ~np.uint64(1) == own
    anchors, frequent = {k: v[found] for k, v in anchors.items()}, (answer[found] & np.uint64(1)).astype(bool)

    row, low, sizes, hashes = anchors["row"], anchors["low"], anchors["high"] - anchors["low"], anchors["hash"]
    settled = []

    def distinct(row: np.ndarray, low: np.ndarray, sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        first, repeated, copies, originals = _repeats(texts.data, low, sizes, hashes, texts.ids[row])
        at, start = np.r_[repeated, copies], low - texts.starts[row]
        settled.append([texts.ids[row[at]], start[at], start[at] + sizes[at],
                        np.r_[np.full(len(repeated), -1), start[originals]]])
        return np.sort(first)

    first = distinct(row, low, sizes, hashes)
    split, first = first[frequent[first]], first[~frequent[first]]
    lead = (anchors["at"] - low)[first]
    if len(split):
        of, places = _windows(low[split], sizes[split])
        whole = row[split[of]], places, np.full(len(of), LENGTH), mixed(
            range_hashes(prefix_hashes(texts.data), places, places + LENGTH))
        at = distinct(*whole)
        row, low, sizes, hashes = (np.r_[x[first], y[at]] for x, y in zip((row, low, sizes, hashes), whole))
        lead = np.r_[lead, np.full(len(at), -1)]
    else:
        row, low, sizes, hashes = row[first], low[first], sizes[first], hashes[first]
    rows = [(-1 - part, part, _packed([np.concatenate(x) for x in zip(*settled)]))]
    ids, start, block = texts.ids[row], low - texts.starts[row], (hashes % np.uint64(blocks)).astype(np.int32)
    for at in _by_value(block):
        rows.append((int(block[at[0]]), part, _packed(
            [ids[at], start[at], sizes[at], lead[at]], _gathered(texts.data, low[at], sizes[at]).tobytes())))
    return _rows(rows)


def _removed(sent: pa.Table) -> pa.Table:
    """Spans of a block's documents that occur in a smaller document."""
    parts, payloads = sent.column("part").to_numpy(), sent.column("payload").to_pylist()
    if sent.column("to")[0].as_py() < 0:
        return _rows([(int(p), -1, payload) for p, payload in zip(parts, payloads)])
    (ids, start, sizes, lead), data, counts = _unpacked(payloads, 4)
    part, low = np.repeat(parts, counts), np.cumsum(sizes) - sizes
    # Windows that were sent one by one have no lead and are their own anchors.
    width, lead = np.where(lead < 0, LENGTH, ANCHOR), np.maximum(lead, 0)
    hashes = mixed(range_hashes(prefix_hashes(data), low + lead, low + lead + width))
    first, repeated, copies, _ = _repeats(data, low, sizes, hashes, ids)
    first = np.r_[first, copies]

    # Equal windows hold the anchor at the same place, so each place sorts alone.
    order, group = _firsts(hashes[first])
    members = np.diff(np.r_[group, len(order)])
    several = np.repeat(members > 1, members)
    number, rows = np.repeat(np.arange(len(group)), members)[several], first[order[several]]
    suffixes = Suffixes(_gathered(data, low[rows], sizes[rows]), LENGTH)
    low[rows] = np.cumsum(sizes[rows]) - sizes[rows]
    windows = sizes[rows] - LENGTH + 1
    at = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    rows, key = np.repeat(rows, windows), np.repeat(number * SPAN, windows)
    key += lead[rows] - at
    order = np.argsort(key, kind="stable")
    rows, at, key = rows[order], at[order], key[order]
    order = suffixes.sort(low[rows] + at, key)
    rows, at, key = rows[order], at[order], key[order]
    same = suffixes.same_as_previous(low[rows] + at)
    same[1:] &= key[1:] == key[:-1]
    gone = np.empty(0, np.int64)
    if len(rows):
        run = np.flatnonzero(~same)
        least = np.repeat(np.minimum.reduceat(ids[rows], run), np.diff(np.r_[run, len(rows)]))
        gone = np.flatnonzero(least < ids[rows])
    gone = gone[np.lexsort((at[gone], rows[gone]))]
    rows, at = rows[gone], at[gone]
    new = np.flatnonzero(np.r_[len(at) > 0, (rows[1:] != rows[:-1]) | (at[1:] != at[:-1] + 1)])
    last = np.r_[new[1:], len(at)][: len(new)] - 1
    owner = np.r_[repeated, rows[new]].astype(np.int64)
    begin = np.r_[start[repeated], start[rows[new]] + at[new]]
    end = np.r_[(start + sizes)[repeated], start[rows[new]] + at[last] + LENGTH]
    return _rows([(int(part[owner[i[0]]]), -1, _packed([ids[owner[i]], begin[i], end[i], np.full(len(i), -1)]))
                  for i in _by_value(part[owner])])


def _gone(size: int, start: np.ndarray, end: np.ndarray, original: np.ndarray) -> np.ndarray:
    """Which bytes of a text the removed spans cover.

    Where ``original`` is not negative, the span is no removed one but repeats
    the bytes from there on, and loses the windows that are removed there.
    """
    removed, copies = original < 0, np.flatnonzero(original >= 0)
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.minimum(start[removed], size), 1)
    np.add.at(change, np.minimum(end[removed] - LENGTH + 1, size), -1)
    windows = np.cumsum(change) > 0
    # Twice, as a repeated range may hold windows that are copies themselves.
    for _ in range(2 if len(copies) else 0):
        total = np.r_[0, np.cumsum(windows)]
        last = original[copies] + (end - start)[copies] - LENGTH + 1
        at = copies[total[np.minimum(last, size)] > total[np.minimum(original[copies], size)]]
        for k in range(SPAN if len(at) else 0):
            at = at[(end - start)[at] >= LENGTH + k]
            windows[np.minimum(start[at] + k, size)] |= windows[np.minimum(original[at] + k, size)]
    total = np.cumsum(windows[:size])
    return total > np.r_[np.zeros(LENGTH, np.int64), total][:size]


def _cut(texts: pa.Table, removed: pa.Table) -> pa.Table:
    """Apply the removed spans to a part's texts."""
    (ids, start, end, original), _, _ = _unpacked(removed.column("payload").to_pylist(), 4)
    own = {int(ids[at[0]]): at for at in _by_value(ids)}
    out = []
    for key, text in zip(texts.column("id").to_pylist(), texts.column("text").to_pylist()):
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
        if key not in own:
            out.append((key, len(data), [], data.tobytes()))
            continue
        at = own[key]
        gone = _gone(len(data), start[at], end[at], original[at])
        edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8))).reshape(-1, 2)
        out.append((key, len(data), edges.tolist(), data[~gone].tobytes()))
    ids, sizes, edges, kept = zip(*out) if out else ((), (), (), ())
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_bytes": pa.array(sizes, pa.int64()),
                     "spans": pa.array(edges, pa.list_(pa.list_(pa.int64()))),
                     "kept": pa.array(kept, pa.binary())})


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Cut every passage of 50 bytes or more that a smaller document also has.

    Texts are taken as UTF-8, null as empty; what repeats only within one
    document stays. Returns ``doc_id``, ``n_bytes``, ``spans`` (start and end
    of each removed run) and ``kept`` (the other bytes, which may begin or end
    inside a character). Ids must be longs, each on one row; rows without an id
    are left out and other columns ignored. Documents are dealt into parts of
    about ``BLOCK_BYTES``, and anchors into as many blocks.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .filter("id is not null")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    dealt = texts.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("part"), "id", "text")
    rows = "to int, part int, payload binary"
    parts = dealt.groupBy("part")
    offers = parts.applyInArrow(lambda table: _offer(table, blocks), rows)
    shared = offers.groupBy("to").applyInArrow(lambda table: _shared(table, FREQUENT), rows)
    sent = parts.cogroup(shared.groupBy("to")).applyInArrow(
        lambda left, right: _send(left, right, blocks), rows)
    removed = sent.groupBy("to").applyInArrow(_removed, rows)
    return parts.cogroup(removed.groupBy("to")).applyInArrow(
        _cut,
        "doc_id long, n_bytes long, spans array<array<long>>, kept binary")


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats across the whole ``documents`` table, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes",
                      (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
