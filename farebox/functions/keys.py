"""Row keys: fingerprints and surrogate keys built from column values.

Each field is written as ``<length>:<text>`` and a NULL as ``N``, so the
joined text is unambiguous: different tuples never give the same text (zones
``(1, 23)`` and ``(12, 3)`` stay apart) and NULLs match only NULLs. The digest
of that text is the key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, TimestampNTZType, TimestampType


def _field_text(c: Column, dtype: DataType | None = None) -> Column:
    if isinstance(dtype, TimestampNTZType):
        # Written without the session zone, in which clock changes would merge hours.
        plain = c.cast("string")
        text = F.concat(F.substring(plain, 1, 19), F.lit("."), F.rpad(F.substring(plain, 21, 6), 6, "0"))
    elif isinstance(dtype, TimestampType):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    elif isinstance(dtype, (DoubleType, FloatType)):
        text = (c + F.lit(0.0).cast(dtype)).cast("string")  # -0.0 becomes 0.0
    else:
        text = c.cast("string")
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("N"))


def key_text(columns: list[str | Column], types: list[DataType | None] | None = None) -> Column:
    """The unambiguous text of a tuple of columns."""
    types = types or [None] * len(columns)
    parts = [_field_text(F.col(c) if isinstance(c, str) else c, t) for c, t in zip(columns, types)]
    return F.concat_ws("|", *parts)


def row_fingerprint(columns: list[str | Column], binary: bool = False, types=None) -> Column:
    """MD5 of the tuple's text: hex text, or the 16 raw bytes if ``binary``."""
    digest = F.md5(key_text(columns, types))
    return F.unhex(digest) if binary else digest


def surrogate_key(columns: list[str | Column], types=None) -> Column:
    """Text surrogate key of a tuple (hex MD5 of its unambiguous text)."""
    return F.md5(key_text(columns, types))


def fingerprint_of(df, columns: list[str], binary: bool = False) -> Column:
    """``row_fingerprint`` using the frame's own column types."""
    types = [df.schema[c].dataType for c in columns]
    return row_fingerprint(columns, binary=binary, types=types)
