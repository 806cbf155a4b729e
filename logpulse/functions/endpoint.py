"""Request endpoints: search words, checkouts and query parameters."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path markers of the shop's search and checkout requests (case-sensitive).
SEARCH_MARKER = "/store/search?name="
CHECKOUT_MARKER = "/store/checkout"
SEARCH_PATH = "/store/search"


def is_search(endpoint: Column) -> Column:
    """A search request: the endpoint contains ``/store/search?name=``."""
    return F.coalesce(endpoint.contains(SEARCH_MARKER), F.lit(False))


def is_checkout(endpoint: Column) -> Column:
    """A checkout request, whatever its method or status."""
    return F.coalesce(endpoint.contains(CHECKOUT_MARKER), F.lit(False))


def search_keyword(endpoint: Column) -> Column:
    """Raw search word: the text between the first and second ``=``.

    No decoding, trimming or case folding: ``name=tent&page=2`` gives
    ``tent&page`` and ``name=`` gives the empty string.
    """
    return F.split_part(endpoint, F.lit("="), F.lit(2))


def query_param(endpoint: Column, name: str) -> Column:
    """First value of query parameter ``name`` up to ``&``, ``#`` or the end.

    The name must follow ``?`` or ``&`` exactly (``xitemId=`` is not
    ``itemId``); an absent or empty value gives NULL. No decoding.
    """
    pattern = r"[?&]" + re.escape(name) + r"=([^&#]*)"
    value = F.regexp_extract(endpoint, pattern, 1)
    return F.when(endpoint.isNotNull(), F.nullif(value, F.lit("")))


def path_of(endpoint: Column) -> Column:
    """The endpoint before its first ``?``."""
    return F.split_part(endpoint, F.lit("?"), F.lit(1))
