"""Removal of passages that an earlier document already has.

Every byte covered by a 50-byte string that also starts in a document with a smaller id goes.
Sorting all suffixes of a corpus would move many times its size between machines.  Instead each
50-byte string is filed under its anchor, the place in it whose 16 bytes hash lowest; neighbouring
strings mostly share their anchor, so only one byte in eighteen is an anchor.  Equal stretches
around equal anchors, compared by prefix polynomial hashes, are repeated as a whole.  Only where a
repeated passage begins or ends are single 50-byte strings compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.common import read_table, small, stored
from carelake.llm.words import mix, text_slices

STRING_BYTES, ANCHOR_BYTES = 50, 16
#: Bytes from the start of a string to its anchor, in groups.  Strings of a group have a core in
#: common, so a string is repeated only if the core of its group is.
GROUPS = [(0, 8), (9, 17), (18, 25), (26, STRING_BYTES - ANCHOR_BYTES)]
CORE_BITS = 9
SLICE_BYTES = 8_000_000

_BASE = 0x9E3779B97F4A7C15
_BYTE = mix(np.arange(256, dtype=np.uint64), 77)
#: Bytes that are hashed at a time.
_BLOCK = 1 << 16


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(_BLOCK - 1, base, np.uint64)]))


#: Powers 0, 1, 2, ... of the base and its inverse, and of the inverse's power for a whole block.
_POWERS, _INVERSE, _BLOCK_INVERSE = (
    _powers(base) for base in (_BASE, pow(_BASE, -1, 2**64), pow(_BASE, -_BLOCK, 2**64)))


class PrefixHashes:
    """Hash of any stretch of ``data`` in constant time, from polynomial hashes of its prefixes."""

    def __init__(self, data: np.ndarray):
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        for at in range(0, len(data), _BLOCK):  # in blocks, so that only the prefixes take memory
            part = _BYTE[data[at:at + _BLOCK]]
            part *= _POWERS[:len(part)]
            part *= np.uint64(pow(_BASE, at, 2**64))
            self.prefix[at + 1:at + 1 + len(part)] = part
        np.cumsum(self.prefix, out=self.prefix)

    def __call__(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        inverse = _INVERSE[first % _BLOCK] * _BLOCK_INVERSE[first // _BLOCK]
        return mix((self.prefix[end] - self.prefix[first]) * inverse + (end - first).astype(np.uint64))


def _anchor_of_strings(data: np.ndarray) -> np.ndarray:
    """Place of the anchor of the 50-byte string at each place of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (len(data),), (1,))
    grams = mix(eight[:len(data) - ANCHOR_BYTES + 1] * np.uint64(_BASE) ^ mix(eight[8:len(data) - 7]))
    lowest = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    wide, reach = 1, STRING_BYTES - ANCHOR_BYTES + 1
    while wide < reach:  # lowest of the next `wide` places, for growing `wide`
        step = min(wide, reach - wide)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        wide += step
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of 50-byte strings with a common anchor: text, first and last start, and anchor."""
    none = np.zeros(0, np.int64)
    if len(data) < STRING_BYTES:
        return none, none, none, none
    anchor = np.empty(len(data) - STRING_BYTES + 1, np.int64)
    for at in range(0, len(anchor), _BLOCK):
        anchor[at:at + _BLOCK] = _anchor_of_strings(data[at:at + _BLOCK + STRING_BYTES - 1]) + at
    size = np.maximum(np.diff(offsets) - STRING_BYTES + 1, 0)  # strings of each text
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, offsets[:-1], (size > 0).astype(np.int8))
    np.add.at(inside, offsets[:-1] + size, -(size > 0).astype(np.int8))
    valid = np.cumsum(inside[:len(anchor)], dtype=np.int8) > 0
    new, final = valid.copy(), valid.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~valid[:-1]
    final[:-1] &= new[1:] | ~valid[1:]
    first, last = np.flatnonzero(new), np.flatnonzero(final)
    return np.searchsorted(offsets, first, "right") - 1, first, last, anchor[first]


def _has_smaller(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether the same key also comes with a smaller document id."""
    order = np.lexsort((doc, keys))
    same = np.zeros(len(order), bool)
    same[1:] = keys[order[1:]] == keys[order[:-1]]
    lowest = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    out = np.zeros(len(order), bool)
    out[order] = doc[order] > doc[order[lowest]]
    return out


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``gram`` of the anchor, ``doc_id``, ``first`` byte and ``span`` of the stretch, ``ahead``, the
    bytes before its anchor, ``stretch``, a hash of all of it, and ``cores``, a short hash of each core.

    Stretches that a smaller id in the same slice has too are repeated for certain; they are
    joined to passages with ``cores`` 0.  So a passage that all documents share makes one row for
    each slice and not one for each document.
    """
    for batch, data, offsets in text_slices(batches, most_bytes=SLICE_BYTES):
        text, first, last, anchor = anchors(data, offsets)
        if not len(text):
            continue
        hashes = PrefixHashes(data)
        ids = batch.column("doc_id").to_numpy()
        end = last + STRING_BYTES
        gram = hashes(anchor, anchor + ANCHOR_BYTES)
        stretch = hashes(first, end) ^ mix((anchor - first).astype(np.uint64))
        cores = np.zeros(len(text), np.uint64)
        for group, (low, high) in enumerate(GROUPS):
            own = (anchor - first >= low) & (anchor - last <= high)  # else no string is of this group
            core = hashes(anchor[own] - low, anchor[own] - high + STRING_BYTES) % np.uint64(2**CORE_BITS - 1)
            cores[own] |= (core + np.uint64(1)) << np.uint64(CORE_BITS * group)
        doc = ids[text]
        known = _has_smaller(stretch, doc)
        yield _rows(*(x[~known] for x in (
            gram, stretch, cores, doc, first - offsets[text], end - first, anchor - first)))
        text, first, end = text[known], first[known], end[known]
        del hashes  # not needed while the next slice is read
        if len(text):
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (first[1:] > end[:-1])
            at = np.flatnonzero(new)
            stop = end[np.append(at[1:], len(text)) - 1]
            doc = ids[text[at]]
            none = np.zeros(len(at), np.uint64)
            yield _rows(mix(doc.astype(np.uint64) + first[at].astype(np.uint64)), none, none, doc,
                        first[at] - offsets[text[at]], stop - first[at], none)


def _rows(gram, stretch, cores, doc, first, span, ahead) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*(pa.array(x.view(np.int64)) for x in (gram, stretch, cores)), pa.array(doc),
         *(pa.array(x.astype(np.int32)) for x in (first, span, ahead))],
        ["gram", "stretch", "cores", "doc_id", "first", "span", "ahead"])


def _string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``string`` (hash), ``doc_id``, ``first`` byte of the 50-byte strings in the listed stretches.

    Those that a smaller id in the slice has too are ``known`` and get a key of their own.
    """
    for batch, data, offsets in text_slices(batches, most_bytes=SLICE_BYTES):
        hashes = PrefixHashes(data)
        places = batch.column("places")
        count = places.value_lengths().to_numpy()
        first, span = (places.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
        text = np.repeat(np.arange(len(batch)), count)
        strings = span - STRING_BYTES + 1
        start = np.arange(strings.sum()) + np.repeat(first - np.cumsum(strings) + strings, strings)
        text = np.repeat(text, strings)
        at = start + offsets[text]
        string, doc = hashes(at, at + STRING_BYTES), batch.column("doc_id").to_numpy()[text]
        known = _has_smaller(string, doc)
        string[known] = mix(doc[known].astype(np.uint64) + start[known].astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(string.view(np.int64)), pa.array(doc), pa.array(start.astype(np.int32)), pa.array(known)],
            ["string", "doc_id", "first", "known"])


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``first`` byte and ``span`` of what smaller ids have too; stretches may overlap."""
    rows = docs.mapInArrow(
        _anchor_rows, "gram long, stretch long, cores long, doc_id long, first int, span int, ahead int")
    by = lambda *keys: Window.partitionBy("gram", *keys)
    differ = lambda column, *keys: F.min(column).over(by(*keys)) < F.max(column).over(by(*keys))
    # All windows need the rows of an anchor together, so one shuffle serves them.
    rows = (rows.withColumn("several", differ("doc_id")).where("several or cores = 0")
            .withColumn("known", (F.col("cores") == 0) | (F.col("doc_id") > F.min("doc_id").over(by("stretch")))))
    parts = []
    for group, (low, high) in enumerate(GROUPS):
        core = F.shiftright("cores", CORE_BITS * group).bitwiseAND(2**CORE_BITS - 1)
        rows = rows.withColumn(f"core{group}", core)
        # Strings of the group are compared one by one if another stretch has the same core.
        rows = rows.withColumn(f"open{group}", (F.col(f"core{group}") > 0) & differ("stretch", f"core{group}"))
        first = F.greatest(F.lit(0), F.col("ahead") - high)
        end = F.least(F.col("span"), F.col("ahead") - low + STRING_BYTES)
        parts.append(F.when(~F.col("known") & F.col(f"open{group}"), F.struct(
            (F.col("first") + first).alias("first"), (end - first).alias("span"), F.lit(False).alias("known"))))
    parts.append(F.when(F.col("known"), F.struct("first", "span", "known")))
    rows = stored(rows.select("doc_id", F.inline(F.filter(F.array(*parts), lambda x: x.isNotNull()))))

    edges = rows.where("not known").groupBy("doc_id").agg(F.collect_list(F.struct("first", "span")).alias("places"))
    edges = stored(edges)
    texts = docs.join(small(edges.select("doc_id"), 1_000_000), "doc_id", "left_semi")
    strings = texts.join(edges, "doc_id").mapInArrow(
        _string_rows, "string long, doc_id long, first int, known boolean")
    single = (strings.withColumn("least", F.min("doc_id").over(Window.partitionBy("string")))
              .where("known or doc_id > least"))
    return rows.where("known").select("doc_id", "first", "span").union(
        single.select("doc_id", "first", F.lit(STRING_BYTES)))


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_slices(batches):
        places = batch.column("places").fill_null([])
        text = np.repeat(np.arange(len(batch)), places.value_lengths().to_numpy())
        first, span = (places.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, offsets[text] + first, 1)
        np.add.at(change, offsets[text] + first + span, -1)
        gone = np.cumsum(change[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        begins[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
        total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
        removed = total(gone)
        kept = pa.Array.from_buffers(pa.large_binary(), len(batch), [
            None, pa.py_buffer(offsets - np.concatenate([[0], np.cumsum(removed)])), pa.py_buffer(data[~gone])])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(total(begins)),
             kept.cast(pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and the ``kept`` bytes.

    Strings are judged on the texts as they came, and matches never cross documents.  Null texts
    are empty; texts under 50 bytes stay whole, and so do rows without an id.  Repeated rows have
    one id and so do not remove each other.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    places = stored(repeated_stretches(docs.where("doc_id is not null")).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "span")).alias("places")))
    ids = small(places.select("doc_id"), 1_000_000)  # keeps the texts without repeats out of the shuffle
    touched = docs.join(ids, "doc_id", "left_semi").join(places, "doc_id")
    whole = docs.join(ids, "doc_id", "left_anti").withColumn("places", F.lit(None).cast(places.schema["places"].dataType))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return touched.mapInArrow(_cut_rows, schema).union(whole.mapInArrow(_cut_rows, schema))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated from smaller ids, and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
