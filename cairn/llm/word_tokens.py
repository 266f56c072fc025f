"""Token ids of whole texts from a tokenizer that never joins words.

Such a tokenizer gives a run without white space the same ids wherever it
stands, so each distinct run is encoded once and then looked up.
"""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache
from unicodedata import normalize

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END = "</w>"
REMEMBERED = 1_000_000
#: New words encoded in one call.
TOGETHER = 50
# str.split() also parts at these four, which are no white space to the tokenizer.
NOT_SPACE = re.compile("[\x1c-\x1f]")
SPACE = re.compile("[^\\S\x1c-\x1f]+")


def tokenizer_path(folder: str | None, name: str) -> str:
    """A tokenizer's file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts; remembers a bounded number of runs."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[k for token, k in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}
        # Single words in small letters need neither normalising nor the patterns that find words.
        self.words = Tokenizer.from_file(path)
        self.words.normalizer = normalizers.Sequence([])
        self.words.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])

    @staticmethod
    def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, runs: list[str]) -> None:
        """Letters are one word and the ASCII punctuation behind them another;
        such words encode many at a time, all other runs one by one."""
        words, parts_of, marked, others = [], set(), [], []
        for run in runs:
            if run.isalpha() and run.islower():
                words.append(run)
                continue
            base = run.rstrip(string.punctuation)
            small, marks = base.lower(), run[len(base):]
            if small.isalpha() and "Σ" not in base or not base:  # its small form depends on its place
                parts = [part for part in (small, marks) if part]
                marked.append((run, parts))
                parts_of.update(parts)
            else:
                others.append(run)
        words += parts_of.difference(self.known, words)
        for at in range(0, len(words), TOGETHER):
            some = words[at: at + TOGETHER]
            ids = self._ids(self.words, " ".join(some))
            ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            self.known.update(zip(some, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))))
        for run, parts in marked:
            self.known[run] = b"".join(map(self.known.__getitem__, parts))
        for run in others:
            self.known[run] = self._ids(self.tokenizer, run).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        text = normalize("NFC", text or "")
        runs = SPACE.split(text) if NOT_SPACE.search(text) else text.split()
        found = [*map(self.known.get, runs)]
        missing = {run for run, ids in zip(runs, found) if ids is None}
        if missing:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self._learn(list(missing))
            # Looking up a run among many is slow, so only those just learned are looked up again.
            new = {run: self.known[run] for run in missing}
            found = [new[run] if ids is None else ids for run, ids in zip(runs, found)]
        return b"".join(found)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(path)
