"""Removal of word passages that an earlier document already has, by seed and extend.

Every word goes that is covered by a window of 50 words which also starts in a document with a
smaller id.  The seeds are winnowed anchors: of the 16-word runs in a window, the one that hashes
lowest.  Neighbouring windows mostly share their anchor, so a seed stands for a stretch of them, and
equal windows always have equal anchors.

Documents are joined on their seeds.  A match is extended both ways to the whole stretch of the seed
where an earlier document has all of it.  Where texts part within a stretch, the match is extended
from the seed word by word, to each window around it.  Windows that overlap or touch make up the
maximal repeats, none shorter than a window.  Each join is with one row a seed or window, its
smallest document, so a passage that all documents share costs no more than its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import map_batches, read_table, small, stored
from carelake.llm.words import find_words, mix, text_slices

WINDOW_WORDS, SEED_WORDS = 50, 16
SLICE_BYTES = 4_000_000

#: Words are runs of anything but the space and the control characters 9 to 13.
_WORD_BYTE = np.arange(256, dtype=np.uint8)
_WORD_BYTE[0] = 9  # 0 marks separators, and 9 is not in use otherwise
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = 0


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the run of ``size`` words (a power of two) from each word on; empty if there is none."""
    runs, wide = words, 1
    while wide < size:
        runs = mix(runs[:-wide] * np.uint64(3) + mix(runs[wide:], wide)) if len(runs) > wide else runs[:0]
        wide *= 2
    return runs


def lowest_places(values: np.ndarray, reach: int) -> np.ndarray:
    """Place of the lowest of the ``reach`` values from each place on, the first one of equals."""
    places = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    wide = 1
    while wide < reach:
        step = min(wide, reach - wide)
        places = np.minimum(places[:-step], places[step:])
        wide += step
    return (places & np.uint64(0xFFFFFFFF)).astype(np.int64)


def least_of_equals(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each place, the lowest value among the places with the same key."""
    _, group = np.unique(keys, return_inverse=True)
    least = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, values)
    return least[group]


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``seed``, hash of the ``stretch`` of windows with this anchor, ``doc_id``, ``version``, ``first`` word, ``span``.

    Stretches that a smaller id in the same slice has too are ``known`` to be repeated.
    """
    for batch, data, offsets in text_slices(batches, most_bytes=SLICE_BYTES):
        words = find_words(data, offsets, _WORD_BYTE)
        windows = np.maximum(np.diff(words.bounds) - WINDOW_WORDS + 1, 0)  # of each text
        if not windows.any():
            continue
        runs = run_hashes(words.hashes, SEED_WORDS)
        anchor = lowest_places(runs, WINDOW_WORDS - SEED_WORDS + 1)
        text = np.repeat(np.arange(len(batch)), windows)
        start = np.arange(len(text)) + np.repeat(words.bounds[:-1] - np.cumsum(windows) + windows, windows)
        anchor = anchor[start]
        new = np.ones(len(text), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        at = np.flatnonzero(new)
        text, first, anchor = text[at], start[at], anchor[at]
        end = start[np.append(at[1:], len(start)) - 1] + WINDOW_WORDS
        # A stretch has 50 to 84 words, so two runs of 32 or 64 words cover it.
        half, full = run_hashes(words.hashes, 32), run_hashes(words.hashes, 64)
        long = end - first >= 64
        stretch = (end - first).astype(np.uint64)
        for runs_of, size, which in ((half, 32, ~long), (full, 64, long)):
            stretch[which] = mix(mix(runs_of[first[which]] + stretch[which]) + runs_of[end[which] - size], 1)
        doc, version = (batch.column(c).to_numpy()[text] for c in ("doc_id", "version"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(runs[anchor].view(np.int64)), pa.array(stretch.view(np.int64)), pa.array(doc), pa.array(version),
             pa.array((first - words.bounds[text]).astype(np.int32)), pa.array((end - first).astype(np.int32)),
             pa.array(doc > least_of_equals(stretch, doc))],
            ["seed", "stretch", "doc_id", "version", "first", "span", "known"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``low`` and ``high`` hash, ``doc_id``, ``version`` and ``first`` word of the windows in the listed ``places``."""
    for batch, data, offsets in text_slices(batches, most_bytes=SLICE_BYTES):
        words = find_words(data, offsets, _WORD_BYTE)
        runs = run_hashes(words.hashes, 32)
        places = batch.column("places")
        text = np.repeat(np.arange(len(batch)), places.value_lengths().to_numpy())
        first, span = (places.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
        windows = span - WINDOW_WORDS + 1
        start = np.arange(windows.sum()) + np.repeat(first - np.cumsum(windows) + windows, windows)
        text = np.repeat(text, windows)
        at = start + words.bounds[text]
        low, high = runs[at], runs[at + WINDOW_WORDS - 32]
        doc, version = (batch.column(c).to_numpy()[text] for c in ("doc_id", "version"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(low.view(np.int64)), pa.array(high.view(np.int64)), pa.array(doc), pa.array(version),
             pa.array(start.astype(np.int32)), pa.array(doc > least_of_equals(mix(low) + high, doc))],
            ["low", "high", "doc_id", "version", "first", "known"])


def repeated_places(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version``, ``first`` word and ``span`` of what smaller ids have too; places may overlap."""
    text = ["doc_id", "version"]
    seeds = stored(map_batches(
        docs, _seed_rows, "seed long, stretch long, doc_id long, version long, first int, span int, known boolean"))
    fresh = seeds.where("not known")
    stretches = fresh.groupBy("seed", "stretch").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    # Texts part at a seed if its stretches come from different documents.
    parting = (stretches.groupBy("seed").agg(F.min("least").alias("low"), F.max("least").alias("high"))
               .where("low < high").select("seed", F.lit(True).alias("parts")))
    shared = (stretches.join(parting, "seed", "left").where("parts or least < most")
              .select("seed", "stretch", "least", F.coalesce("parts", F.lit(False)).alias("parts")))
    matches = stored(fresh.join(shared, ["seed", "stretch"]).where("parts or doc_id > least")
                     .select(*text, "first", "span", (F.col("doc_id") > F.col("least")).alias("known")))

    edges = stored(matches.where("not known").groupBy(*text).agg(
        F.collect_list(F.struct("first", "span")).alias("places")))
    texts = docs.join(small(edges.select(*text), 1_000_000), text, "left_semi").join(edges, text)
    windows = stored(map_batches(texts, _window_rows, "low long, high long, doc_id long, version long, first int, known boolean"))
    repeated = (windows.where("not known").groupBy("low", "high")
                .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").drop("most"))
    single = (windows.where("not known").join(repeated, ["low", "high"]).where("doc_id > least").select(*text, "first")
              .union(windows.where("known").select(*text, "first")))
    place = [*text, "first", "span"]
    return (matches.where("known").select(*place).union(seeds.where("known").select(*place))
            .union(single.withColumn("span", F.lit(WINDOW_WORDS))))


def _kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_slices(batches):
        words = find_words(data, offsets, _WORD_BYTE)
        places = batch.column("places").fill_null([])
        text = np.repeat(np.arange(len(batch)), places.value_lengths().to_numpy())
        first, span = (places.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
        change = np.zeros(len(words.first) + 1, np.int32)
        np.add.at(change, words.bounds[text] + first, 1)
        np.add.at(change, words.bounds[text] + first + span, -1)
        keep = np.cumsum(change[:-1]) == 0
        kept = np.concatenate([[0], np.cumsum(keep)])[words.bounds]
        # Each kept word goes to its place with one space behind it; the last space of a text is cut.
        begin, size = words.first[keep], words.end[keep] - words.first[keep] + 1
        ends = np.cumsum(size)
        out = np.append(data, np.uint8(0))[np.arange(size.sum()) + np.repeat(begin - ends + size, size)]
        out[ends - 1] = 32
        cut = np.ones(len(out), bool)
        full = np.flatnonzero(np.diff(kept))
        cut[ends[kept[full + 1] - 1] - 1] = False
        bounds = np.concatenate([[0], ends])[kept]
        bounds[1:] -= np.cumsum(np.diff(kept) > 0)
        texts = pa.Array.from_buffers(pa.large_string(), len(batch), [
            None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out[cut])])
        total = np.diff(words.bounds)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(total), pa.array(total - np.diff(kept)), texts.cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"])


def remove_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one space.

    Windows are judged on the texts as they came and never cross documents.  Null texts have no words;
    texts under 50 words stay whole, and so do rows without an id.  Rows with the same id, repeated ones
    or other texts, do not remove each other.  Other columns are ignored.
    """
    text = ["doc_id", "version"]
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version"))
    places = stored(repeated_places(docs.where("doc_id is not null")).groupBy(*text).agg(
        F.collect_list(F.struct("first", "span")).alias("places")))
    ids = small(places.select(*text), 1_000_000)  # keeps the texts without repeats out of the shuffle
    touched = docs.join(ids, text, "left_semi").join(places, text)
    whole = docs.join(ids, text, "left_anti").withColumn("places", F.lit(None).cast(places.schema["places"].dataType))
    schema = "doc_id long, n_words long, n_removed long, kept string"
    return map_batches(touched, _kept_rows, schema).union(map_batches(whole, _kept_rows, schema))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are repeated from smaller ids, and a digest of the rest."""
    return remove_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
