"""UUID handling.

Catalog tables store UUIDs as text and fact rows sometimes spell them in
upper case, so every comparison goes through :func:`canonical_uuid`.
New KPI identifiers are name-based (RFC 4122 version 5) so that a retried
job derives the same identifier for the same KPI name.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 8-4-4-4-12 hexadecimal digits separated by hyphens, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Namespace of the name-based KPI identifiers.
KPI_NAMESPACE = uuid.UUID("3d6f4f3e-5b0a-4c53-9a52-6b1c2f0e7a11")


def canonical_uuid(col: Column | str) -> Column:
    """UUID text in lower case, the form used for every join."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


# Texts that are not packed get this many bytes in front, so they are always longer than a packed UUID.
_PLAIN = bytes(17)


def packed_uuid(col: Column | str) -> Column:
    """``col`` as bytes: a lower-case UUID in 16, any other text in full; for shuffles, undone by :func:`unpacked_uuid`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"),
                  F.unhex(F.replace(c, F.lit("-"), F.lit("")))).otherwise(F.concat(F.lit(_PLAIN), c.cast("binary")))


def with_packed_uuids(df: DataFrame, columns: Iterable[str], lower: bool = False) -> DataFrame:
    """``df`` with ``columns`` packed, in lower case if asked.

    One expression packs them all: Spark's generated code for several would be too long to be compiled.
    """
    columns = list(columns)
    packed = F.transform(F.array(*columns), lambda c: packed_uuid(F.lower(c) if lower else c))
    return df.withColumn("_packed", packed).withColumns({c: F.col("_packed")[i] for i, c in enumerate(columns)}).drop("_packed")


def unpacked_uuid(col: Column | str) -> Column:
    """The text that :func:`packed_uuid` packed."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(F.lower(F.hex(c)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    return F.when(F.length(c) == 16, text).otherwise(
        F.substring(c, len(_PLAIN) + 1, 2**31 - 1).cast("string"))


def is_uuid_text(col: Column | str) -> Column:
    """True when the text is a UUID in 8-4-4-4-12 layout (either case)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def name_based_uuid(name: Column | str, namespace: uuid.UUID = KPI_NAMESPACE) -> Column:
    """RFC 4122 version-5 UUID of ``name`` (UTF-8) in ``namespace``, lower case.

    Equal to Python's ``uuid.uuid5(namespace, name)``.
    """
    c = F.col(name) if isinstance(name, str) else name
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace.hex)), F.encode(c, "UTF-8")))
    # Version nibble 5 at hex position 13; variant bits 10xx at position 17.
    variant = F.lower(F.hex(
        (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(3)).bitwiseOR(8)))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )
