"""Token ids of a corpus in ORC files, in document order.

ORC stores the ids in stripes with integer run-length encoding; row indexes, stripe
statistics and Bloom filters on ``doc_id`` let a reader skip all stripes that cannot hold a
wanted document, and stripes are read in parallel.  Each row also says where in its file the
document starts, so that a position in the whole corpus follows from the file totals alone.
"""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.common import read_table, shared_folder
from carelake.llm.fragments import FragmentEncoder, cut_table, flat
from carelake.llm.words import text_slices

END_ID = 0
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
               "orc.row.index.stride": "10000", "orc.stripe.size": str(64 << 20), "compression": "zstd"}
#: White space beyond ASCII, next to which byte-level tokenizers split differently.
_WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _byte_level_vocabulary(tokenizer_json: str) -> list[bytes]:
    """Entries as bytes: such vocabularies write printable bytes as themselves and the n-th
    other byte as character 256 + n."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(rest)}
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    return [bytes(byte_of[c] for c in entry) for entry in vocabulary if all(c in byte_of for c in entry)]


def _uncut_texts(tokenizer_json: str) -> str:
    """Pattern of what makes a text unfit for cutting: wide white space, and the strings of added
    tokens, which the tokenizer looks for before it splits a text."""
    added = [re.escape(token["content"]) for token in json.loads(tokenizer_json).get("added_tokens", [])]
    return "|".join([_WIDE_SPACE, *added])


@functools.lru_cache(maxsize=1)
def byte_level_encoder(tokenizer_json: str) -> FragmentEncoder:
    """Encoder of a byte-level BPE given as the text of its tokenizer file.

    A worker keeps it, with the fragments it has seen, for its later tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    cuts = cut_table(_byte_level_vocabulary(tokenizer_json))
    cuts[[9, 10, 11, 12, 13, 32]] = False  # how white space is split depends on what follows it
    cuts[:, ord("'")] = False  # and an apostrophe on what precedes it
    return FragmentEncoder(
        lambda texts: flat([e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]), cuts)


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``shard`` (the task), ``shard_start`` (ids before it in the task) and ``tokens``.

    Every whole text is encoded as the tokenizers library does with ``add_special_tokens=False``
    (the string of an added token gives that token) and ``end_id`` appended; a null text counts as empty and gives
    just the end id.  Row order and repeated rows are kept; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    uncut = _uncut_texts(tokenizer_json)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start, shard = byte_level_encoder(shared.value), 0, TaskContext.get().partitionId()
        for batch, data, offsets in text_slices(batches):
            whole = pc.match_substring_regex(batch.column("text").fill_null(""), uncut)
            ids, bounds = encoder(data, offsets, whole.to_numpy(zero_copy_only=False))
            tokens = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(batch), shard, np.int32)),
                 pa.array(start + bounds[:-1]), pa.ListArray.from_arrays(bounds.astype(np.int32), tokens)],
                ["doc_id", "shard", "shard_start", "tokens"])
            start += len(tokens)

    return docs.mapInArrow(rows, "doc_id long, shard int, shard_start long, tokens array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode ``docs`` into ORC files at ``path``, in ascending order of ``doc_id``."""
    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    encode_documents(ordered, tokenizer_file).write.options(**ORC_OPTIONS).orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Place and checksum of each document in the token files at ``path``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` covers its ids as
    little-endian unsigned 32-bit integers.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            values = memoryview(tokens.flatten().to_numpy().astype("<u4")).cast("B")
            size = tokens.value_lengths().to_numpy().astype(np.int64)
            ends = 4 * np.cumsum(size)
            crc = [zlib.crc32(values[a:b]) for a, b in zip(ends - 4 * size, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "shard", "shard_start")), pa.array(size),
                 pa.array(crc, pa.int64())], ["doc_id", "shard", "shard_start", "n_tokens", "ids_crc32"])

    files = spark.read.orc(path)
    totals = (files.groupBy("shard").agg(F.sum(F.size("tokens").cast("long")).alias("total"))
              .withColumn("before", F.coalesce(F.sum("total").over(
                  Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    return (files.mapInArrow(
        rows, "doc_id long, shard int, shard_start long, n_tokens long, ids_crc32 long")
        .join(F.broadcast(totals), "shard")  # one row for each file
        .select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read back where each one lies."""
    path = shared_folder(spark)
    write_token_files(read_table(spark, data_dir, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_index(spark, path)
