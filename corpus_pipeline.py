"""From raw documents to encoded training text, in stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before it kept; its
result is written as Parquet and read again, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.llm import contamination, exact_dedup, near_dups, pieces, quality
from carelake.llm.common import read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return exact_dedup.drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dups.drop_near_duplicates(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return contamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document, and the text decoded from them."""
    table = pieces.load_pieces(pieces.default_model())
    return pieces.decode_pieces(pieces.encode_pieces(docs, table), table)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("piece encoding", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
