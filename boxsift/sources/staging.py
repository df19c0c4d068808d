"""Stage remote input files on shared storage so that every executor can read them."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing

from pyspark.sql import DataFrame

from boxsift.functions.python import foreach_row
from boxsift.session import get_num_cores
from boxsift.sources.storage import Storage, qualify_path
from boxsift.sources.transports import HttpConnection

MAX_ATTEMPTS = 3


def download_over_http(row: dict) -> Iterator[bytes]:
    with closing(HttpConnection(timeout=60.0)) as connection:
        yield from connection.stream(row["url"])


def stage_files(
    files: DataFrame,
    folder: str,
    download: Callable[[dict], Iterable[bytes]] = download_over_http,
) -> int:
    """Stream ``download(row)`` to ``<folder>/<staged_path>`` for each row and return the number of files copied.

    Writes are atomic, so existing files are complete and can be skipped. Failed transfers are retried.
    """
    root = qualify_path(files.sparkSession, folder)
    storage = Storage()
    storage.make_folder(root)

    def stage_file(row: dict) -> bool:
        if storage.exists(f"{root}/{row['staged_path']}"):
            return False
        for retries_left in reversed(range(MAX_ATTEMPTS)):
            try:
                storage.write(root, row["staged_path"], download(row))
                return True
            except OSError:
                if not retries_left:
                    raise

    return foreach_row(
        files.repartition(get_num_cores(files.sparkSession), "staged_path"), stage_file
    )
