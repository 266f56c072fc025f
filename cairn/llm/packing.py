"""Pack tokenised documents into training sequences of fixed length.

Groups of documents are packed by best-fit decreasing. Lower bounds from dual
feasible functions certify a group whose number of sequences cannot be beaten;
the others exchange documents and are packed again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.staging import staged
from cairn.llm.word_tokens import WORD_TOKENIZER, tokenizer_path, word_encoder
from cairn.sources.tables import read_table

CAPACITY = 4096
END = 1
GROUP = 20_000
ROUNDS = 5
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode whole texts, end each with id 1, and cut those over 4096 ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.array([END], "<u4").tobytes()
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                for start in range(0, len(ids), 4 * CAPACITY):
                    piece = ids[start: start + 4 * CAPACITY]
                    rows.append((key, start // (4 * CAPACITY), start // 4, len(piece) // 4, crc32(piece)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(encode, PIECES)


def least_bins(sizes: np.ndarray, capacity: int = CAPACITY) -> int:
    """A number of bins that no packing of ``sizes`` can go below.

    A dual feasible function maps sizes so that what fits into a bin still
    does; the mapped total over the capacity is then a bound. Tried are those
    that drop sizes below k and round up their complements, and those that
    round to multiples of 1 / (k + 1).
    """
    sizes = np.sort(sizes)
    total = np.concatenate(([0], np.cumsum(sizes)))
    k = np.arange(capacity // 2 + 1)
    low, high = np.searchsorted(sizes, k), np.searchsorted(sizes, capacity - k, side="right")
    bound = (-(-(total[high] - total[low]) // capacity) + len(sizes) - high).max()
    for k in range(1, 30):
        parts = (k + 1) * sizes
        whole = parts % capacity == 0
        # Mapped sizes times k, to stay with whole numbers.
        mapped = np.where(whole, k * sizes, parts // capacity * capacity)
        bound = max(bound, -(-int(mapped.sum()) // (k * capacity)))
    return int(bound)


def best_fit_decreasing(sizes: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Put each size, largest first, where the least room remains.

    Returns the bin and the offset of each size.
    """
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    room: dict[int, list[int]] = {}
    rooms = count = 0  # bit r of rooms: some bin has room for r more
    for at in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[at])
        fitting = rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            own = room[left].pop()
            if not room[left]:
                rooms ^= 1 << left
        else:
            own, left, count = count, capacity, count + 1
        bins[at], offsets[at] = own, capacity - left
        left -= size
        room.setdefault(left, []).append(own)
        rooms |= 1 << left
    return bins, offsets


def _packer(turn: int) -> Callable:
    return lambda key, pieces: _pack(key, pieces, turn)


def _pack(key: tuple, pieces: pa.Table, turn: int) -> pa.Table:
    sizes = pieces.column("length").to_numpy()
    bins, offsets = best_fit_decreasing(sizes)
    filled = np.bincount(bins, weights=sizes)
    # A certified group gives up its emptiest sequence only, any other all.
    settled = (bins != filled.argmin()) & (len(filled) == least_bins(sizes))
    ids = (turn << 56) + (key[0].as_py() << 24) + bins
    return pieces.drop_columns(["group"]).append_column("sequence_id", pa.array(ids)) \
        .append_column("offset", pa.array(offsets)).append_column("settled", pa.array(settled))


def pack(pieces: DataFrame) -> DataFrame:
    """Place every piece in a sequence of at most ``CAPACITY`` ids.

    Takes the columns of ``token_pieces`` and adds ``sequence_id`` and
    ``offset``. Groups hold about ``GROUP`` pieces at any size of input. What
    is not settled after ``ROUNDS`` rounds stays as the last round packed it.
    """
    done = []
    for turn in range(ROUNDS):
        groups = pieces.count() // GROUP + 1
        group = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)).alias("group")
        packed = staged(pieces.select("*", group).groupBy("group").applyInArrow(
            _packer(turn),
            f"{PIECES}, sequence_id long, offset long, settled boolean"), "packed")
        last = groups == 1 or turn == ROUNDS - 1
        done.append(packed if last else packed.filter("settled"))
        if last:
            break
        pieces = packed.filter("not settled").drop("sequence_id", "offset", "settled")
    return reduce(DataFrame.unionByName, done).drop("settled")


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenise and pack the rows of a table of ``doc_id`` and ``text``.

    A null text counts as empty and takes one id, its end. Returns one row per
    piece: ``doc_id``, ``piece``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Other columns
    are ignored; rows that repeat an id are packed each for itself.
    """
    path = tokenizer_path(tokenizers, WORD_TOKENIZER)
    return pack(staged(token_pieces(docs, path), "pieces"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences from the whole ``documents`` table."""
    return pack_documents(read_table(spark, folder, "documents"))
