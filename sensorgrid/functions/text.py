"""Strict UTF-8 decoding of message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"
BAD_UTF8 = "bad_utf8"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(payload: Column | str) -> Column:
    """The payload as text when it is valid UTF-8, else NULL.

    Overlong forms, surrogates and stray bytes are invalid.  A byte-order mark
    is kept and nothing is trimmed; an empty payload gives ``''``.
    """
    return F.try_validate_utf8(_col(payload).cast("string"))


def utf8_status(payload: Column | str) -> Column:
    """``ok`` for a valid UTF-8 payload, ``bad_utf8`` for an invalid or NULL one."""
    return F.when(utf8_text(payload).isNotNull(), F.lit(OK)).otherwise(F.lit(BAD_UTF8))
