"""A fixed-size membership bitmap that is safe to broadcast.

Keys are hashed to one of ``bits`` slots and the occupied slots are kept as
4 KB bitmap pages, so the broadcast side never exceeds ``bits / 8`` bytes
whatever the number of keys. A set bit may belong to another key; every
caller therefore treats a hit as "look closer" and a miss as proof of
absence. A fuller bitmap costs time, never results.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 1 MB; raise it towards 2**30 (128 MB) for billions of keys.
DEFAULT_BITS = 1 << 23


_PAGE_BYTES = 4096


def _slot(keys: list[Column], bits: int) -> Column:
    return _numbered(F.xxhash64(*keys), bits)


def _numbered(hashed: Column, bits: int) -> Column:
    # Bitmap functions number the values of their first page from 1.
    return F.pmod(hashed, F.lit(bits)) + 1


def bitmap_pages(rows: DataFrame, keys: list[Column], bits: int = DEFAULT_BITS) -> DataFrame:
    """The bitmap of all ``keys`` in ``rows``: at most ``bits / 32768`` pages."""
    return _pages(rows.select(_slot(keys, bits).alias("_slot")))


def bitmap_array(rows: DataFrame, hashed: Column, bits: int) -> np.ndarray:
    """The bitmap of a column of well-mixed hashes, as ``bits / 8`` bytes for use in Python."""
    found = np.zeros(max(bits // 8, _PAGE_BYTES), dtype=np.uint8)
    for row in _pages(rows.select(_numbered(hashed, bits).alias("_slot"))).toLocalIterator():
        at = (row["_page"] - 1) * _PAGE_BYTES
        found[at:at + _PAGE_BYTES] = np.frombuffer(row["_bits"], dtype=np.uint8)
    return found


def in_bitmap(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``hashes`` may be in ``found``; its size is a power of two."""
    slots = hashes & np.uint64(len(found) * 8 - 1)
    return (found[(slots >> np.uint64(3)).astype(np.int64)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _pages(slots: DataFrame) -> DataFrame:
    return (slots.groupBy(F.bitmap_bucket_number("_slot").alias("_page"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits")))


def flag_members(rows: DataFrame, keys: list[Column], pages: DataFrame, name: str,
                 bits: int = DEFAULT_BITS) -> DataFrame:
    """Add boolean ``name``: false only when the row's keys are surely not in ``pages``."""
    slot = _slot(keys, bits)
    tagged = rows.withColumn("_page", F.bitmap_bucket_number(slot)) \
                 .withColumn("_bit", F.bitmap_bit_position(slot))
    byte = F.expr("cast(conv(hex(substring(_bits, cast(_bit div 8 as int) + 1, 1)), 16, 10) as bigint)")
    hit = F.getbit(byte, F.expr("cast(_bit % 8 as int)")) == 1
    return (tagged.join(F.broadcast(pages), "_page", "left")
                  .withColumn(name, F.coalesce(hit, F.lit(False)))
                  .drop("_page", "_bit", "_bits"))


def row_key(id_: Column, text: Column) -> Column:
    """The id in a struct, so that null ids meet in joins too; rows without one are told apart by their text."""
    return F.struct(id_.alias("id"), F.when(id_.isNull(), F.md5(text.cast("binary"))).alias("text"))


def attach_few(rows: DataFrame, key: str, few: DataFrame, bits: int = DEFAULT_BITS) -> DataFrame:
    """Left join ``few`` (one row per ``key``) when most rows have no partner.

    Rows that the bitmap rules out get nulls where they are; only the others
    are shuffled to meet ``few``.
    """
    added = [f for f in few.schema if f.name != key]
    flagged = flag_members(rows, [F.col(key)], bitmap_pages(few, [F.col(key)], bits), "_maybe", bits)
    alone = flagged.where(~F.col("_maybe")).drop("_maybe")
    for field in added:
        alone = alone.withColumn(field.name, F.lit(None).cast(field.dataType))
    met = flagged.where("_maybe").drop("_maybe").join(few, key, "left")
    return alone.unionByName(met)
