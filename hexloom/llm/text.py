"""Column helpers that several text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE_WORD = r"[^\x20\x09-\x0D]+"
"""A word as white space separates it: anything but space, tab and the line breaks of ASCII."""


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def hashed_sample(df: DataFrame, key: str, rows: int, seed: int = 0) -> DataFrame:
    """The ``rows`` rows of ``df`` whose ``key`` has the least hashes; ties go by ``key``.

    Rows with far larger hashes are left out where they are read, so the task
    that picks the rows sees some ``2 * rows``, whatever the size of ``df``.
    """
    draw, share = F.xxhash64(key, F.lit(seed)), 2 * rows / max(df.count(), 1)
    near = df if share >= 1 else df.where(draw < int(share * 2**64) - 2**63)
    return near.orderBy(draw, key).limit(rows)


def broadcast_if_small(df: DataFrame, rows: int, most: int) -> DataFrame:
    """``df`` marked for broadcast when its counted ``rows`` stay within ``most``; else left to a shuffle join."""
    return F.broadcast(df) if rows <= most else df


def without_rows(df: DataFrame, keys: DataFrame, same: Column, most: int) -> DataFrame:
    """``df`` without the rows that match ``keys``, a stored table of short rows.

    Up to ``most`` keys go to where the rows are, which then stay in place.
    More of them are joined by shuffle.
    """
    return df.join(broadcast_if_small(keys, keys.count(), most), same, "left_anti")
