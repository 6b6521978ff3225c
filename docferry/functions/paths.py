"""Path handling for media URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URI scheme (a letter, then letters, digits, '+', '.' or '-'), '://', and
# the authority up to the next '/'.  Matched case-insensitively.
SCHEME_AND_AUTHORITY = "^[A-Za-z][A-Za-z0-9+.-]*://[^/]*"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_authority(uri: Column | str) -> Column:
    """Remove a leading scheme and authority; a URI without them is kept whole."""
    return F.regexp_replace(_c(uri), SCHEME_AND_AUTHORITY, "")


def rebase(uri: Column | str, base: str) -> Column:
    """Prefix the configured file-system base to the URI's path."""
    return F.concat(F.lit(base), strip_authority(uri))


def file_name(uri: Column | str) -> Column:
    """The last '/' segment once trailing slashes are removed."""
    return F.substring_index(F.regexp_replace(_c(uri), "/+$", ""), "/", -1)


def store_location(path: Column | str, name: Column | str) -> Column:
    """Blob-store location: SHA-256 hex of the source path, '/', file name.

    Hashing the folder keeps equal file names from different folders apart.
    """
    return F.concat(F.sha2(_c(path), 256), F.lit("/"), _c(name))


def folder_name(name: Column | str) -> Column:
    """A folder for the data of ``name``: the name, or its hash where it is too
    long for a file system (255 bytes, special characters written as three)."""
    name = _c(name)
    return F.when(F.length(F.url_encode(name)) <= 200, name).otherwise(F.concat(F.lit("sha256-"), F.sha2(name, 256)))
