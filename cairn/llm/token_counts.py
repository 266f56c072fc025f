"""Count the tokens of each section of a document, encoding the document once."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.batches import by_text_size
from cairn.llm.word_tokens import tokenizer_path
from cairn.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
# How the rank file's tokenizer splits text before merging bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The pattern gives up on very long white space, which is one piece but for its last character.
LONG_SPACE = re.compile("[^\\S\x1c-\x1f]{100000,}")


@lru_cache(maxsize=1)
def _encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer and the length in bytes of each token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = list(map(len, ranks))
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def _tokens(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    parts, at = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) > 100_000 else ():
        end = run.end() - (run.end() < len(text))  # the last one goes with what follows
        parts += [encoding.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                  encoding._encode_single_piece(text[run.start():end])]
        at = end
    parts.append(encoding.encode_to_numpy(text[at:], disallowed_special=()))
    return np.concatenate(parts).astype(np.int64) if len(parts) > 1 else parts[0]


def attribute(ends: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """Number of tokens in each section.

    ``ends`` and ``sections`` are the ascending ends of tokens and sections in
    bytes; both begin at 0 and cover the text. A token that crosses a boundary
    goes to the section that holds most of its bytes, the earliest if equal.
    """
    starts = np.r_[0, ends][:-1]
    first = np.searchsorted(sections, starts, side="right")
    last = np.searchsorted(sections, ends, side="left")
    owner = first.copy()
    for k in np.flatnonzero(first < last):
        edges = np.r_[starts[k], sections[first[k]: last[k]], ends[k]]
        owner[k] = first[k] + np.diff(edges).argmax()
    return np.bincount(owner, minlength=len(sections))


def section_token_counts(docs: DataFrame, tokenizers: str | None = None, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Tokens of each line of each text, as the whole text is encoded.

    A line holds the break that ends it. Returns ``doc_id``, ``section`` (from
    0), ``start`` and ``end`` in bytes of UTF-8, and ``n_tokens``; the counts
    of a document add up to its number of tokens. A null or empty text is one
    section without tokens. Other columns are ignored; rows that repeat an id
    are counted each for itself.
    """
    path = tokenizer_path(tokenizers, RANKS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = _encoding(path)
        for batch in by_text_size(batches, "text"):
            parts = []
            for text in batch.column("text").to_pylist():
                data = np.frombuffer((text or "").encode(), np.uint8)
                sections = np.flatnonzero(data == 10) + 1
                if not len(sections) or sections[-1] < len(data):
                    sections = np.r_[sections, len(data)]
                tokens = _tokens(encoding, text or "")
                counts = attribute(np.cumsum(lengths[tokens]), sections)
                parts.append((np.arange(len(sections)), np.r_[0, sections[:-1]], sections, counts))
            ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])))
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts))],
                ["doc_id", "section", "start", "end", "n_tokens"])
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "doc_id long, section long, start long, end long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of the whole ``documents`` table."""
    return section_token_counts(read_table(spark, folder, "documents"))
