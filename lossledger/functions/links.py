"""Parse evidence URLs. All public functions return null for text that is not an HTTP(S) URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    when,
)

from lossledger.functions.text import ascii_lower

SCHEME = r"\A(?i:https?)://"


def canonicalize_link(proof: Column) -> Column:
    """Strip a URL's scheme, ``www.``, fragment and trailing slashes, and lowercase its host.

    The port, query string and path case are preserved because they can identify a different page.
    """
    url = btrim(proof, lit(" \t"))
    url_pattern = SCHEME + r"([^/?#]*)([^#]*)"
    normalized_url = concat(
        _normalize_host(regexp_extract(url, url_pattern, 1)),
        regexp_extract(url, url_pattern, 2),
    )
    return when(url.rlike(SCHEME), rtrim(normalized_url, lit("/")))


def extract_host(proof: Column) -> Column:
    """Extract the lowercase host without ``www.`` or the port, or null if it is empty."""
    return nullif(
        _normalize_host(regexp_extract(proof, SCHEME + r"([^/:?#]*)", 1)), lit("")
    )


def _normalize_host(host: Column) -> Column:
    return regexp_replace(ascii_lower(host), r"\Awww\.", "")
