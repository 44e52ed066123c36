"""Token ids of whole columns of texts, for byte-level vocabularies stored as ranks.

A byte-level vocabulary never joins a word to the word behind a single space
or newline, so texts are cut there and each distinct piece of a batch is
encoded once.  The ids equal those of encoding every text by itself.
"""

from __future__ import annotations

import base64
import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa

from emberlens.llm.words import span_hashes, text_bytes

# Distinct pieces that a process remembers between batches.
_REMEMBERED = 1_500_000


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where a piece may start: at a single space, and around a single newline, between other characters."""
    plain = (data > 32) & (data != 127)
    # Characters led by these bytes may be white space too; no cut is made beside them.
    odd = np.isin(data, np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8))
    ends, begins = plain.copy(), plain & ~odd
    for back in (1, 2):
        ends[back:] &= ~(odd[:-back] & (data[back:] >= 128))
    between = np.zeros(len(data), bool)
    between[1:-1] = ends[:-2] & begins[2:]
    start = between & ((data == 32) | (data == 10))
    start[1:] |= between[:-1] & (data[:-1] == 10)
    return start


# How a text is split before its parts are merged: contractions, words, numbers, signs, white space.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class Encoder:
    """Encodes batches of texts with the ranks stored in ``path``.

    The id after the last rank stands for ``<|endoftext|>``, also inside texts.
    """

    def __init__(self, path: str):
        import tiktoken
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._vocabulary = tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks,
                                             special_tokens={END_OF_TEXT: len(ranks)})
        self._bytes = np.ones(len(ranks) + 1, np.int64)
        self._bytes[list(ranks.values())] = [len(token) for token in ranks]
        self._forget()

    def _one(self, text: str) -> list[int]:
        if END_OF_TEXT in text:
            return self._vocabulary.encode(text, allowed_special="all")
        return self._vocabulary.encode_ordinary(text)

    def _forget(self) -> None:
        self._keys = np.empty(0, np.uint64)
        self._start, self._size = np.empty(0, np.int64), np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def _encode_pieces(self, data: np.ndarray, starts: np.ndarray,
                       ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An order of the pieces, and in that order their numbers of ids and all ids.

        Pieces that begin with a space and end in a plain character stay apart
        when joined, so they are encoded as one text.
        """
        signs = np.append(0, np.cumsum(data == ord("<")))
        joins = ((data[starts] == 32) & (ends - starts > 1) & (data[ends - 1] > 32) & (data[ends - 1] < 127)
                 & (signs[ends] == signs[starts]))
        together, alone = np.flatnonzero(joins), np.flatnonzero(~joins)
        sizes, flat = [np.empty(0, np.int64)], [np.empty(0, np.uint32)]
        if len(together):
            until = np.cumsum(ends[together] - starts[together])
            shift = starts[together] - np.append(0, until[:-1])
            text = data[np.arange(until[-1]) + np.repeat(shift, np.diff(until, prepend=0))]
            ids = self._vocabulary.encode_to_numpy(text.tobytes().decode(), disallowed_special=())
            sizes.append(np.diff(np.searchsorted(np.cumsum(self._bytes[ids]), until) + 1, prepend=0))
            flat.append(ids)
        if len(alone):
            lists = [self._one(data[a:b].tobytes().decode())
                     for a, b in zip(starts[alone].tolist(), ends[alone].tolist())]
            sizes.append(np.fromiter(map(len, lists), np.int64, len(lists)))
            flat.append(np.fromiter(chain.from_iterable(lists), np.uint32))
        return np.concatenate([together, alone]), np.concatenate(sizes), np.concatenate(flat).astype(np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the offset of each text; nulls have none."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(bounds), np.int64)
        start = _cuts(data)
        start[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(start)
        keys, first, piece = np.unique(span_hashes(data, starts, np.empty(0, np.int64)), return_index=True,
                                       return_inverse=True)
        at = self._learn(keys, first, data, np.append(starts, len(data)))
        size, source = self._size[at][piece], self._start[at][piece]
        ends = np.cumsum(size)
        ids = self._ids[np.arange(ends[-1]) + np.repeat(source - (ends - size), size)]
        return ids, np.append(0, ends)[np.searchsorted(starts, bounds)]

    def _learn(self, keys: np.ndarray, first: np.ndarray, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where the remembered ids of ``keys`` are, after encoding those not met before."""
        if len(self._keys) > _REMEMBERED:
            self._forget()
        known = np.zeros(len(keys), bool)
        if len(self._keys):
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            known = self._keys[at] == keys
        if not known.all():
            new = first[~known]
            by, sizes, flat = self._encode_pieces(data, starts[new], starts[new + 1])
            all_keys = np.concatenate([self._keys, keys[~known][by]])
            order = np.argsort(all_keys, kind="stable")
            self._start = np.concatenate([self._start, len(self._ids) + np.cumsum(sizes) - sizes])[order]
            self._size = np.concatenate([self._size, sizes])[order]
            self._keys, self._ids = all_keys[order], np.concatenate([self._ids, flat])
        return np.searchsorted(self._keys, keys)


@cache
def encoder(path: str) -> Encoder:
    """The encoder for ``path``, read once per process."""
    return Encoder(path)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
