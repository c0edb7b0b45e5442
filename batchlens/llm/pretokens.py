"""Byte-level BPE over whole columns: each distinct pre-token is encoded once.

A byte-level BPE tokenizer first splits a text into pre-tokens (contractions,
words, numbers, other marks, white space) and then merges bytes inside each.
Here the split is found for a whole slice of texts with array operations, the
distinct pre-tokens come from Arrow's dictionary encoding, and only those are
given to the tokenizer, many in one text where they surely come apart again.  Which characters are letters, numbers or white space
is asked of the tokenizer itself, once per character.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from batchlens.llm.arrow_text import encode_runs, text_slices, worker_cache

#: Encoded pre-tokens that a worker remembers; when full, it starts again.
REMEMBERED = 250_000
#: Pre-tokens that are given to the tokenizer as one text, where that is possible.
TOGETHER = 256

LETTER, NUMBER, OTHER, SPACE, UNKNOWN = range(5)


class PretokenCodec:
    """Splits texts as the tokenizer does and keeps the ids of each distinct pre-token."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        if parts.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError("the tokenizer must be byte-level BPE without normalizer and prefix space")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t["content"].encode() for t in parts.get("added_tokens", [])]
        self.special = re.compile(b"|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.spaced = not any(b" " in s for s in special)
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))  # one sign for each byte
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self.ids: dict[bytes, bytes] = {}

    def _learn(self, points: np.ndarray) -> None:
        """A character that stays with a preceding a, 1 or ! is of that one's kind."""
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        for p in points.tolist():
            together = [len(split(sign + chr(p))) == 1 for sign in "a1!"]
            self.kinds[p] = together.index(True) if any(together) else SPACE

    def _kind_of_bytes(self, data: np.ndarray) -> np.ndarray:
        """The kind of the character that each byte belongs to."""
        lead = np.flatnonzero(data >= 0xC0)
        points = data.astype(np.int32) if not len(lead) else np.where(data < 0x80, data, 0).astype(np.int32)
        size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
        value = data[lead] & (0x7F >> size)
        value = value.astype(np.int32)
        for k in (1, 2, 3):
            more = size > k
            value[more] = value[more] << 6 | data[lead[more] + k] & 0x3F
        for k in (0, 1, 2, 3):
            points[lead[size > k] + k] = value[size > k]
        kinds = self.kinds[points]
        if (kinds == UNKNOWN).any():
            self._learn(np.unique(points[kinds == UNKNOWN]))
            kinds = self.kinds[points]
        return kinds

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``starts, first``: where each pre-token starts, and how many there are before each row."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        kinds = self._kind_of_bytes(data)
        rows = np.unique(offsets[offsets < len(data)])
        whole = []
        if self.special:
            for m in self.special.finditer(data.tobytes()):
                if np.searchsorted(rows, m.start(), "right") == np.searchsorted(rows, m.end() - 1, "right"):
                    whole.append(m.span())
        if whole:
            ends = np.array(whole).ravel()
            rows = np.unique(np.concatenate([rows, ends[ends < len(data)]]))
        cut = np.zeros(len(data) + 2, bool)
        cut[rows] = True
        begins = cut[: len(data)].copy()
        begins[1:] |= kinds[1:] != kinds[:-1]
        # The last white space before other characters stands alone, or joins them if it is a plain space.
        after = np.flatnonzero(begins[1:] & (kinds[1:] != SPACE) & (kinds[:-1] == SPACE) & ~cut[1 : len(data)]) + 1
        last = after - 1
        for _ in range(3):
            last = np.where((data[last] & 0xC0) == 0x80, last - 1, last)
        begins[last] = True
        begins[after[data[last] == 32]] = False
        # 's 't 'm 'd 're 've 'll are pre-tokens where the apostrophe starts one.
        padded = np.append(data, np.zeros(3, np.uint8))
        mark = np.flatnonzero((data == 39) & begins)
        mark = mark[(mark + 1 < len(data)) & ~cut[mark + 1]]
        one, two = padded[mark + 1], padded[mark + 2]
        pair = ((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108)
        pair &= ~cut[mark + 2] & (mark + 2 < len(data))
        single = np.isin(one, np.frombuffer(b"stmd", np.uint8))
        short = mark[single | pair]
        stop = short + np.where(single, 2, 3)[single | pair]
        begins[short + 1] = False
        begins[stop[stop < len(data)]] = True
        for a, b in whole:
            begins[a + 1 : b] = False
        starts = np.flatnonzero(begins)
        return starts, np.searchsorted(starts, offsets)

    def _encode_each(self, words: list[bytes]) -> Iterator[bytes]:
        for e in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False):
            yield struct.pack(f"<{len(e.ids)}I", *e.ids)

    def _encode_spaced(self, words: list[bytes]) -> Iterator[bytes]:
        """As _encode_each, for words behind a plain space: joined, they split again at those spaces.

        Each word's ids are told by the bytes they stand for.
        """
        texts = [b"".join(words[i : i + TOGETHER]).decode() for i in range(0, len(words), TOGETHER)]
        found = [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, "<u4"), *found])
        reached, wanted = np.append(0, np.cumsum(self.n_bytes[ids])), np.cumsum([0, *map(len, words)])
        cuts = np.searchsorted(reached, wanted)
        if reached[-1] != wanted[-1] or (reached[cuts] != wanted).any():  # a vocabulary that lacks some bytes
            yield from self._encode_each(words)
            return
        data, cuts = ids.tobytes(), (4 * cuts).tolist()
        for a, b in zip(cuts, cuts[1:]):
            yield data[a:b]

    def encode(self, distinct: pa.Array) -> list[bytes]:
        """The token ids of each distinct pre-token, as little-endian unsigned 32-bit numbers."""
        values = distinct.to_numpy(zero_copy_only=False).tolist()
        known = self.ids
        new = [v for v in values if v not in known]
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = values
        spaced, others = [], []
        for v in new:
            (spaced if self.spaced and v[:1] == b" " and v[1:].decode()[:1].strip() else others).append(v)
        known.update(zip(spaced, self._encode_spaced(spaced)))
        known.update(zip(others, self._encode_each(others)))
        return [known[v] for v in values]

    def slices(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
        """For consecutive slices of rows: ``codes, first, ids``.

        Row i has the pre-tokens codes[first[i]:first[i + 1]]; ids[c] are the token ids of pre-token c, four bytes each.
        """
        for _, data, offsets in text_slices(column):
            starts, first = self.split(data, offsets)
            codes, distinct = encode_runs(data, starts, np.append(starts[1:], len(data)))
            yield codes, first, self.encode(distinct)


def worker_codec(definition: str) -> PretokenCodec:
    """This worker's codec for a tokenizer definition, loaded once."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    cache = worker_cache()
    if cache.get("definition") != definition:
        cache["definition"], cache["codec"] = definition, PretokenCodec(definition)
    return cache["codec"]
