"""Parsing and validation of download URLs.

URLs are parsed with regular expressions because real ones contain spaces, which `parse_url`
rejects.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_ORIGIN_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)"


def scheme(url: Column | str) -> Column:
    """Extract the lowercased scheme; empty if the URL has none."""
    return F.lower(F.regexp_extract(url, _ORIGIN_PATTERN, 1))


def authority(url: Column | str) -> Column:
    """Extract the user info, host and port verbatim; empty if the URL has no scheme."""
    return F.regexp_extract(url, _ORIGIN_PATTERN, 2)


def is_allowed_url(url: Column | str, allowed_hosts: Sequence[str]) -> Column:
    """Check that the URL is HTTPS and its full authority exactly matches one of `allowed_hosts`."""
    return (scheme(url) == "https") & authority(url).isin(*allowed_hosts)


def strip_query_and_fragment(url: Column | str) -> Column:
    """Remove the query string and fragment, which may contain access tokens."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def first_workbook_link(html: Column | str, host: str) -> Column:
    """Extract the first double-quoted `href` to an `.xls` or `.xlsx` file on `host`, or null."""
    pattern = rf'href="(https://{re.escape(host)}/[^"]+\.xlsx?)"'
    return F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
