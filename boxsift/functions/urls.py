"""Column expressions for parsing URLs and classifying HTTP status codes."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    octet_length,
    regexp_extract,
    substring_index,
    translate,
)

MAX_NAME_BYTES = 255


def file_name(url: Column | str) -> Column:
    """Return the file name for a download: everything after the URL's last ``/``, including any query and fragment."""
    return substring_index(url, "/", -1)


def is_valid_file_name(name: Column) -> Column:
    """Check whether ``name`` can be used to create a file in a directory."""
    return (
        ~name.isin("", ".", "..")
        & (octet_length(name) <= MAX_NAME_BYTES)
        & ~name.contains("\0")
    )


def host(url: Column | str) -> Column:
    """Extract the text between ``://`` and the next ``/``, lowercasing ASCII letters. Empty if there is no ``://``."""
    return translate(
        regexp_extract(url, "://([^/]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def is_http_error(status: Column) -> Column:
    return status.between(400, 599)


def is_http_success(status: Column) -> Column:
    """Check whether a request received a response with a non-error status. The result is never null."""
    return status.isNotNull() & ~is_http_error(status)
