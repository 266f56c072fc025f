"""Lines that many documents share, such as menus, notices and licence headers.

Every distinct line is known by a 128-bit hash. Lines found in several documents
are dealt into shards, and each shard keeps a minimal perfect hash with three
arrays behind it: fingerprint, number of documents, last document. The hashes of
a document's lines look themselves up there, so no line is joined with a line.

The most frequent lines form a shard of their own. It holds at most ``FREQUENT``
lines whatever the corpus, so every task gets a copy, and no line that fills a
large part of the corpus is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import perfect_hash
from cairn.llm.batches import by_text_size
from cairn.llm.hashing import mixed
from cairn.llm.staging import staged
from cairn.sources.tables import read_table

BLANKS = " \t\n\v\f\r"
#: A line in more than 1/FREQUENT of all (document, line) pairs is frequent.
FREQUENT = 10_000
#: (Document, line) pairs that look themselves up in one shard.
SHARD_PAIRS = 1 << 18
INDEX = "shard long, levels array<binary>, fingerprints binary, docs array<long>, last array<{id}>"


class Lines(NamedTuple):
    """Lines of a batch of texts; ``high`` and ``low`` hash those at ``long``."""

    text: pa.Array
    owner: np.ndarray
    long: np.ndarray
    high: np.ndarray
    low: np.ndarray


def _lines(texts: pa.Array, min_chars: int) -> Lines:
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    text = split.flatten()
    keys = pc.ascii_lower(pc.ascii_trim(text, BLANKS))
    long = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), min_chars).to_numpy(zero_copy_only=False))
    digests = b"".join(map(xxhash.xxh3_128_digest, keys.take(pa.array(long)).cast(pa.binary()).to_pylist()))
    high, low = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    return Lines(text, pc.list_parent_indices(split).to_numpy(), long, high, low)


def _hashes(min_chars: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text"):
            found = _lines(batch.column("text"), min_chars)
            owner = found.owner[found.long]
            order = np.lexsort((found.low, found.high, owner))
            rows = np.stack([owner.astype(np.uint64), found.high, found.low])[:, order]
            new = np.ones(len(order), bool)
            new[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
            owner, high, low = rows[:, new]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), pa.array(high.view(np.int64)), pa.array(low.view(np.int64))],
                ["id", "high", "low"])
    return find


def _halves(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(table.column(c).to_numpy().view(np.uint64) for c in ("high", "low"))


def _index(lines: pa.Table) -> pa.Table:
    """One shard's arrays, ordered by the lines' numbers."""
    high, low = _halves(lines)
    levels = perfect_hash.build(high, low)
    lines = lines.take(pa.array(np.argsort(perfect_hash.number(levels, high, low))))
    return pa.table({
        "shard": lines.column("shard")[:1],
        "levels": pa.array([[words.tobytes() for words in levels]], pa.list_(pa.binary())),
        "fingerprints": pa.array([_halves(lines)[1].tobytes()], pa.binary()),
        "docs": pa.ListArray.from_arrays([0, len(lines)], lines.column("docs").combine_chunks()),
        "last": pa.ListArray.from_arrays([0, len(lines)], lines.column("last").combine_chunks()),
    })


def _found(shard: pa.Table, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Which keys the shard holds, and their places in its arrays."""
    levels = [np.frombuffer(words, np.uint64) for words in shard.column("levels")[0].as_py()]
    fingerprints = np.frombuffer(shard.column("fingerprints")[0].as_py(), np.uint64)
    places = perfect_hash.number(levels, high, low)
    held = np.flatnonzero((places >= 0) & (fingerprints[places] == low))
    return held, pa.array(places[held])


def _look_up(lines: pa.Table, shard: pa.Table) -> pa.Table:
    held, places = _found(shard, *_halves(lines)) if len(shard) else (np.empty(0, np.int64), pa.array([], pa.int64()))
    out = lines.select(["id", "high", "low"]).take(pa.array(held))
    for name in ("docs", "last"):
        values = shard.column(name).combine_chunks().flatten()
        out = out.append_column(name, values.take(places))
    return out


def _goes(min_docs: int) -> Column:
    return (F.col("docs") >= min_docs) & ~F.col("id").eqNullSafe(F.col("last"))


def _keys_of(owner: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return mixed(high + mixed(low + owner.astype(np.uint64)))


def _cut(min_chars: int, min_docs: int, frequent: pa.Table):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text"):
            ids, gone = batch.column("id"), batch.column("gone")
            lines = _lines(batch.column("text"), min_chars)
            owner = lines.owner[lines.long]
            pairs = gone.flatten()
            listed = _keys_of(pc.list_parent_indices(gone).to_numpy(),
                              *(pairs.field(k).to_numpy().view(np.uint64) for k in (0, 1)))
            drop = np.isin(_keys_of(owner, lines.high, lines.low), listed)
            if len(frequent):
                held, places = _found(frequent, lines.high, lines.low)
                mine = ids.take(pa.array(owner[held]))
                last = frequent.column("last").combine_chunks().flatten().take(places)
                docs = frequent.column("docs").combine_chunks().flatten().take(places).to_numpy()
                same = pc.or_(pc.fill_null(pc.equal(mine, last), False),
                              pc.and_(pc.is_null(mine), pc.is_null(last))).to_numpy(zero_copy_only=False)
                drop[held] |= ~same & (docs >= min_docs)
            keep = np.ones(len(lines.owner), bool)
            keep[lines.long[drop]] = False
            n = len(batch)
            all_lines = np.bincount(lines.owner, minlength=n)
            kept = np.bincount(lines.owner[keep], minlength=n)
            ends = pa.array(np.concatenate(([0], np.cumsum(kept))), pa.int32())
            text = pc.binary_join(pa.ListArray.from_arrays(ends, lines.text.filter(pa.array(keep))), "\n")
            yield pa.RecordBatch.from_arrays([ids, pa.array(all_lines), pa.array(all_lines - kept), text],
                                             ["id", "n_lines", "n_dropped", "text"])
    return drop


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop lines that at least ``min_docs`` documents hold, but in the last of them.

    Returns one row per document: id, ``n_lines`` before dropping, ``n_dropped``
    and the ``text`` left. Lines end at \\n; they are alike when equal without
    ASCII white space at both ends and with A-Z made small. Shorter ones than
    ``min_chars`` characters always stay. The last document is the one with the
    largest id, null being the smallest.

    A null text counts as empty, which is one empty line. Every row counts as a
    document; of rows that share the largest id, all keep the line. Other
    columns are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    pairs = staged(source.mapInArrow(_hashes(min_chars), f"id {id_type}, high long, low long"), "line-hashes")
    total = pairs.count()
    shards = total // SHARD_PAIRS + 1
    # A line of a single document is no repeat. Being frequent takes more than
    # 1/FREQUENT of the pairs, so there are fewer than FREQUENT such lines.
    lines = staged(pairs.groupBy("high", "low").agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("last"))
                   .where("docs > 1")
                   .withColumn("shard", F.when(F.col("docs") * FREQUENT > total, -1)
                               .otherwise(F.pmod("high", F.lit(shards)))), "repeated-lines")
    schema = INDEX.format(id=id_type)
    frequent = lines.where("shard = -1")
    hot = frequent.groupBy("shard").applyInArrow(_index, schema).toArrow()
    index = lines.where("shard >= 0").groupBy("shard").applyInArrow(_index, schema)
    asking = (pairs.join(F.broadcast(frequent.select("high", "low")), ["high", "low"], "left_anti")
                   .withColumn("shard", F.pmod("high", F.lit(shards))))
    gone = (asking.groupBy("shard").cogroup(index.groupBy("shard"))
            .applyInArrow(_look_up, f"id {id_type}, high long, low long, docs long, last {id_type}")
            .where(_goes(min_docs)).groupBy(F.col("id").alias("of"))
            .agg(F.collect_list(F.struct("high", "low")).alias("gone")))
    none = F.array().cast("array<struct<high:bigint,low:bigint>>")
    return (source.join(gone, F.col("id").eqNullSafe(F.col("of")), "left")
            .select("id", "text", F.coalesce("gone", none).alias("gone"))
            .mapInArrow(_cut(min_chars, min_docs, hot), f"{id_col} {id_type}, n_lines long, n_dropped long, text string"))


def document_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: lines, lines dropped and a digest of what is left."""
    kept = without_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
