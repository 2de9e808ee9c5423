"""Encode each distinct fragment of the texts once instead of every occurrence.

A subword tokenizer never joins two bytes that stand side by side in no entry of its
vocabulary.  Texts are cut at such places; the fragments (mostly words) repeat a lot, so each
task encodes the distinct ones and assembles the token ids of the texts from them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

#: Distinct fragments that a task remembers; when there are more it starts afresh.
MOST_FRAGMENTS = 400_000


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the lists, and their elements one after the other."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return sizes, np.fromiter((i for ids in lists for i in ids), np.int64, int(sizes.sum()))


def cut_table(vocabulary: Iterable[bytes]) -> np.ndarray:
    """Table of [byte, next byte]: whether a text may be cut between them."""
    cuts = np.ones((256, 256), bool)
    for entry in vocabulary:
        codes = np.frombuffer(entry, np.uint8)
        cuts[codes[:-1], codes[1:]] = False
    cuts[:, 0x80:0xC0] = False  # never inside a character
    return cuts


class FragmentEncoder:
    """Token ids of whole texts.

    ``encode`` gets a list of distinct fragments and returns how many ids each has, and the ids.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], cuts: np.ndarray):
        self.encode = encode
        self.cuts = cuts.ravel()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.bounds = np.zeros(1, np.int64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray,
                 whole: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in ``data`` and their bounds; texts marked in ``whole`` are not cut."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = self.cuts[data[:-1].astype(np.int32) * 256 + data[1:]]
        for text in np.flatnonzero(whole) if whole is not None else ():
            cut[offsets[text]:offsets[text + 1]] = False
        cut[offsets] = True
        places = np.flatnonzero(cut)
        fragments = pa.Array.from_buffers(
            pa.binary(), len(places) - 1, [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(data)]
        ).dictionary_encode()
        which = self._look_up(fragments.dictionary.to_pylist())[fragments.indices.to_numpy()]
        size = self.bounds[which + 1] - self.bounds[which]
        ends = np.cumsum(size)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.bounds[which] - ends + size, size)]
        return ids, np.concatenate([[0], ends])[np.searchsorted(places, offsets)]

    def _look_up(self, fragments: list[bytes]) -> np.ndarray:
        if len(self.known) > MOST_FRAGMENTS:
            self._forget()
        new = [f for f in fragments if f not in self.known]
        if new:
            sizes, ids = self.encode([f.decode() for f in new])
            first = len(self.known)
            self.known.update(zip(new, range(first, first + len(new)), strict=True))
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        return np.fromiter(map(self.known.__getitem__, fragments), np.int64, len(fragments))
