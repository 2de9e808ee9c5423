"""SentencePiece encoding over a lattice of pieces, and decoding.

The distinct fragments of a batch are encoded as relations: their substrings up to the longest
piece's length are joined with the piece table on a hash, the matches are the edges of the
fragment's lattice, and a fold over the edges picks a path.  A unigram model takes the path of
the largest summed score (Viterbi).  A BPE model does not: it joins neighbours in the order of
the piece scores, so its fold does that, and gives the same ids as the SentencePiece library.
"""

from __future__ import annotations

import functools
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from carelake.llm.common import map_batches, read_table
from carelake.llm.fragments import FragmentEncoder, cut_table, flat
from carelake.llm.words import mix, text_slices

SPACE = "▁"  # stands for a space in pieces

#: Fragments up to this many characters are folded together; longer ones one by one.
SHORT = 32

Edges = dict[tuple[int, int], int]


@dataclass(frozen=True)
class PieceTable:
    """Pieces by id with their scores, and the ids of the 256 byte pieces."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    normal: tuple[int, ...]
    byte_ids: tuple[int, ...]
    unigram: bool = False


def load_pieces(model_file: str) -> PieceTable:
    """The piece table of a SentencePiece model with byte pieces.

    A BPE model numbers its pieces by score, in whole numbers; a unigram model has log probabilities.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    every = range(model.vocab_size())
    scores = tuple(model.get_score(i) for i in every)
    normal = tuple(i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)))
    return PieceTable(tuple(model.id_to_piece(i) for i in every), scores, normal,
                      tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)),
                      unigram=any(not scores[i].is_integer() for i in normal))


class Lattice:
    """Joins the substrings of fragments with the piece table; the matches are the edges."""

    def __init__(self, table: PieceTable):
        self.longest = max((len(table.pieces[i]) for i in table.normal), default=1)
        by_length: dict[int, list[int]] = {}
        for i in table.normal:
            by_length.setdefault(len(table.pieces[i]), []).append(i)
        hashes, ids = [], []
        for length, group in by_length.items():
            codes = self.codes([table.pieces[i] for i in group]).reshape(len(group), length)
            *_, (_, last) = self._substrings(codes, length)
            hashes.append(last[:, 0])
            ids.append(group)
        order = np.argsort(keys := np.concatenate(hashes))
        self.keys, self.ids = keys[order], np.concatenate(ids)[order]
        self.taken = np.zeros(1 << 22, bool)  # most substrings are no piece and end here
        self.taken[self.keys & np.uint64(len(self.taken) - 1)] = True

    @staticmethod
    def codes(texts: list[str]) -> np.ndarray:
        return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)

    @staticmethod
    def _substrings(codes: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each length: hashes of the substrings from each place, for fragments as rows."""
        hashes = np.zeros(codes.shape, np.uint64)
        for length in range(1, min(longest, codes.shape[1]) + 1):
            hashes = mix(hashes[:, :codes.shape[1] - length + 1] + codes[:, length - 1:], length)
            yield length, hashes

    def edges(self, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: fragment (row), first place and piece id of the matching substrings."""
        for length, hashes in self._substrings(codes, self.longest):
            row, first = np.nonzero(self.taken[hashes & np.uint64(len(self.taken) - 1)])
            wanted = hashes[row, first]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            hit = self.keys[at] == wanted
            yield length, row[hit], first[hit], self.ids[at[hit]]


def join_all(codes: np.ndarray, lattice: Lattice, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """:func:`join_neighbours` for many fragments of one length at once (rows of ``codes``).

    Returns for each place the length of the part that starts there (0: none) and its piece
    (-1: a character without one).
    """
    n, width = codes.shape
    piece = np.full((n, width + 1, width + 1), -1, np.int32)
    for length, row, first, ids in lattice.edges(codes):
        piece[row, first, length] = ids
    cost = np.where(piece >= 0, -scores[piece], np.inf).astype(np.float32)
    size = np.ones((n, width + 1), np.int64)
    size[:, width] = 0
    places, active = np.arange(width), np.arange(n)
    while len(active) and width > 1:
        own = size[active]
        after = places + own[:, :width]
        joined = own[:, :width] + np.take_along_axis(own, after, 1)
        open_pair = (own[:, :width] > 0) & (after < width)
        price = np.where(open_pair, cost[active[:, None], places, np.minimum(joined, width)], np.inf)
        best = price.argmin(1)
        found = np.isfinite(price[np.arange(len(active)), best])
        rows, best = active[found], best[found]
        size[rows, best + size[rows, best]], size[rows, best] = 0, joined[found, best]
        active = rows
    size = size[:, :width]
    return size, np.take_along_axis(piece[:, :width], size[:, :, None], 2)[:, :, 0]


def join_neighbours(length: int, edges: Edges, scores: tuple[float, ...]) -> list[int]:
    """BPE fold: from single characters, join the neighbours whose piece has the best score,
    the leftmost first, until none is left.  Returns the starts of the parts and the end."""
    after, before = list(range(1, length + 2)), list(range(-1, length))
    queue = [(-scores[edges[i, i + 2]], i, i + 1, i + 2) for i in range(length - 1) if (i, i + 2) in edges]
    heapq.heapify(queue)
    while queue:
        _, start, middle, end = heapq.heappop(queue)
        if after[start] != middle or after[middle] != end:
            continue  # one of the two parts has been joined with another since
        after[start], after[middle] = end, -1
        if end < length:
            before[end] = start
            if (start, after[end]) in edges:
                heapq.heappush(queue, (-scores[edges[start, after[end]]], start, end, after[end]))
        if start > 0 and (before[start], end) in edges:
            heapq.heappush(queue, (-scores[edges[before[start], end]], before[start], start, end))
    starts = [0]
    while starts[-1] < length:
        starts.append(after[starts[-1]])
    return starts


def best_path(length: int, edges: Edges, scores: tuple[float, ...]) -> list[int]:
    """Viterbi fold: starts of the parts of the path with the largest sum of scores, and the end.

    A character without a piece costs 10 more than the worst piece.
    """
    missing = min(scores, default=0.0) - 10
    into: dict[int, list[tuple[int, float]]] = {end: [(end - 1, missing)] for end in range(1, length + 1)}
    for (start, end), piece in edges.items():
        into[end].append((start, scores[piece]))
    best, back = [0.0], [0]
    for end in range(1, length + 1):
        score, start = max((best[start] + score, start) for start, score in into[end])
        best.append(score)
        back.append(start)
    path = [length]
    while path[-1]:
        path.append(back[path[-1]])
    return path[::-1]


@functools.lru_cache(maxsize=1)
def piece_encoder(table: PieceTable) -> FragmentEncoder:
    """Encoder of texts in which each space is written as :data:`SPACE`; kept between tasks."""
    lattice, scores = Lattice(table), np.array(table.scores)
    fold = best_path if table.unigram else join_neighbours

    def spelt(text: str, piece: int) -> list[int]:
        return [piece] if piece >= 0 else [table.byte_ids[b] for b in text.encode()]

    def encode_one(text: str) -> list[int]:
        edges = {(start, start + length): piece for length, _, first, ids in lattice.edges(
            lattice.codes([text])[None]) for start, piece in zip(first.tolist(), ids.tolist(), strict=True)}
        starts = fold(len(text), edges, table.scores)
        return [i for a, b in zip(starts, starts[1:]) for i in spelt(text[a:b], edges.get((a, b), -1))]

    def encode(fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        out: list[list[int]] = [[]] * len(fragments)
        lengths = np.fromiter(map(len, fragments), np.int64, len(fragments))
        for length in np.unique(lengths).tolist():
            group = np.flatnonzero(lengths == length)
            if length > SHORT or table.unigram:
                for i in group.tolist():
                    out[i] = encode_one(fragments[i])
                continue
            for at in range(0, len(group), 1000):
                part = group[at:at + 1000].tolist()
                codes = lattice.codes([fragments[i] for i in part]).reshape(-1, length)
                size, piece = join_all(codes, lattice, scores)
                row, first = np.nonzero(size)
                ids, bounds = piece[row, first], np.searchsorted(row, np.arange(len(part) + 1)).tolist()
                plain, listed = np.bincount(row[ids < 0], minlength=len(part)) == 0, ids.tolist()
                for k, i in enumerate(part):
                    out[i] = listed[bounds[k]:bounds[k + 1]]
                for k in np.flatnonzero(~plain).tolist():
                    text, places = fragments[part[k]], first[bounds[k]:bounds[k + 1]].tolist()
                    out[part[k]] = [i for a, p in zip(places, out[part[k]], strict=True)
                                    for i in spelt(text[a:a + 1], p)]
        return flat(out)

    return FragmentEncoder(encode, cut_table(table.pieces[i].encode() for i in table.normal))


def encode_pieces(docs: DataFrame, table: PieceTable) -> DataFrame:
    """``doc_id`` and ``pieces``, the ids of each whole text.

    As in the library, a space is put before a text and an empty or null text has no ids.
    Rows are encoded one by one, so repeated rows and ids stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            text = batch.column("text").fill_null("")
            marked = pc.replace_substring(pc.binary_join_element_wise("", text, " "), " ", SPACE)
            marked = pc.if_else(pc.equal(text, ""), "", marked)
            marked = pa.RecordBatch.from_arrays([batch.column("doc_id"), marked], ["doc_id", "text"])
            for part, data, offsets in text_slices(iter([marked])):
                ids, bounds = encoder(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(bounds.astype(np.int32), ids)],
                    ["doc_id", "pieces"])

    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), rows, "doc_id long, pieces array<int>")


def decode_pieces(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """All columns of ``encoded`` and ``decoded``, the text that its ``pieces`` stand for.

    Null is decoded as empty.  Bytes that are no valid UTF-8 become U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(table)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        texts = [p.replace(SPACE, " ").encode() for p in table.pieces]
        for byte, piece in enumerate(table.byte_ids):
            texts[piece] = bytes([byte])
        texts = pa.array(texts, pa.binary())
        for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            pieces = batch.column("pieces").fill_null([])
            joined = pc.binary_join(pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(pieces.value_lengths().to_numpy())]).astype(np.int32),
                texts.take(pieces.flatten())), b"")
            decoded = [t[1:].decode(errors="replace") for t in joined.to_pylist()]  # less the space in front
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.string())],
                                             [*batch.schema.names, "decoded"])

    return map_batches(encoded, rows, f"{encoded._jdf.schema().toDDL()}, decoded string")


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's piece ids, with the text decoded from them."""
    table = load_pieces(model_file or default_model())
    return decode_pieces(encode_pieces(read_table(spark, data_dir, "documents"), table), table)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
