"""Canonicalize URLs so that equivalent forms cannot bypass a filter rule."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CREDENTIALS_OR_PORT = r"(?s)\A.*@|:[0-9]*\z"
_REDUNDANT_DOTS = r"(?<![^.])\.+|\.+\z"
_UNESCAPED_PERCENT = "%(?![0-9A-Fa-f]{2})"
# Escapes for "#", "%", "/" and "?", which would change the URL's meaning if decoded.
_DELIMITER_ESCAPE = "%(?=2[35F]|3F)"


def clean_url(url: Column) -> Column:
    """Trim a URL, remove tabs and line breaks, and turn backslashes into slashes, as browsers do."""
    return F.trim(F.translate(url, "\\\t\r\n", "/"))


def canonical_host(host: Column) -> Column:
    """Percent-decode and lowercase a host, removing credentials, the port and empty labels."""
    hostname = percent_decode(F.regexp_replace(host, _CREDENTIALS_OR_PORT, ""))
    return F.lower(F.regexp_replace(hostname, _REDUNDANT_DOTS, ""))


def canonical_path(path: Column) -> Column:
    """Decode a path, resolve ``.`` and ``..``, and collapse slashes. Empty paths become ``/``."""
    decoded = F.regexp_replace(percent_decode(path), r"/\.\.?\z", "$0/")
    subpaths = F.split(F.regexp_replace(decoded, r"/\.(?=/)", ""), r"/\.\.(?=/)")

    def append_to_parent(acc: Column, subpath: Column) -> Column:
        parent_length = F.length(acc) - F.length(F.substring_index(acc, "/", -1)) - 1
        return F.concat(F.left(acc, parent_length), subpath)

    resolved = F.aggregate(subpaths, F.lit(""), append_to_parent)
    return F.regexp_replace(F.concat(F.lit("/"), resolved), "/{2,}", "/")


def percent_decode(text: Column) -> Column:
    """Decode percent escapes as UTF-8, except escaped delimiters. Invalid bytes become U+FFFD."""
    escaped = F.regexp_replace(
        F.regexp_replace(text, _UNESCAPED_PERCENT, "%25"), "%([23])f", "%$1F"
    )
    double_escaped = F.regexp_replace(escaped, _DELIMITER_ESCAPE, "%25")
    return F.url_decode(F.replace(double_escaped, F.lit("+"), F.lit("%2B")))
