"""Pseudonyms that only the holder of a secret can compute."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of a pseudonym: 128 bits, so that different values never meet in practice.
LENGTH = 32
#: A user id inside a URL.
USER_ID = r"(?<=[?&]userId=)[^&#\s]+"


def pseudonym(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text, as lower-case hex digits.

    A plain hash could be undone by hashing every address there is; this one needs the secret.
    The query plan holds a key derived from it, so treat plans and event logs as confidential too.
    """
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))
    return F.substring(F.sha2(F.concat(outer, digest), 256), 1, LENGTH)


def hide_field(value: Column, secret: str) -> Column:
    """The pseudonym of a log field; ``-``, which stands for no value, stays."""
    return F.when(value == "-", value).otherwise(pseudonym(value, secret))


def hide_user_ids(text: Column, secret: str) -> Column:
    """A text with the pseudonym of each ``userId`` value in its place."""
    hidden = F.transform(F.regexp_extract_all(text, F.lit(USER_ID), F.lit(0)), lambda v: pseudonym(v, secret))
    parts = F.zip_with(F.split(text, USER_ID, -1), hidden, lambda part, v: F.concat(part, F.coalesce(v, F.lit(""))))
    return F.when(text.contains("userId="), F.array_join(parts, "")).otherwise(text)
