"""Column expressions for parsing and normalising URLs. All accept arbitrary strings."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures the host, path and query after the first `://`.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid)(=|\z)"


def _extract_url_part(url: str | Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def ascii_lower(text: str | Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first `://` to the next `/`, `?` or `#`.
    """
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: str | Column) -> Column:
    """Extract the path up to `?` or `#`, or an empty string if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def _normalise_host(url: str | Column) -> Column:
    """Return the host without userinfo, a trailing dot or a default port."""
    return F.regexp_replace(extract_host(url), r"(?s)^.*@|\.?(:80|:443)?\z", "")


def _normalise_path_and_query(url: str | Column) -> Column:
    """Return the path (`/` if empty) and the sorted query, with tracking parameters removed."""
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.array_join(F.sort_array(parameters), "&")
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat_ws("?", path, F.nullif(query, F.lit("")))


def normalise_url(url: str | Column) -> Column:
    """Normalise equivalent URLs to one canonical form, without scheme or fragment.

    Returns null for a URL without a host.
    """
    return F.when(
        extract_host(url) != "",
        F.concat(_normalise_host(url), _normalise_path_and_query(url)),
    )


def surt_key(url: str | Column) -> Column:
    """Build the SURT key used in web archive indexes, such as `com,example,blog)/post?id=1`.

    A leading `www` is stripped and the host labels are reversed, so a site's pages sort together.
    A URL without a host is returned unchanged, and null becomes an empty string.
    """
    authority = F.regexp_replace(_normalise_host(url), r"^www\d*\.", "")
    hostname = F.regexp_replace(authority, r":\d+\z", "")
    port = F.regexp_extract(authority, r":\d+\z", 0)
    reversed_host = F.array_join(F.reverse(F.split(hostname, r"\.")), ",")
    key = F.concat(
        reversed_host, port, F.lit(")"), ascii_lower(_normalise_path_and_query(url))
    )
    return F.coalesce(F.when(extract_host(url) != "", key), url, F.lit(""))
