"""File-level I/O on the cluster's shared storage, for use on both the driver and the executors."""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

PARTIAL_FOLDER = ".partial"
CHUNK_BYTES = 1 << 20

_URI_PATTERN = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(/.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_STORES_WITHOUT_FOLDERS = ("s3", "gcs")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, so that it is the same on every node."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def expand_glob(spark: SparkSession, pattern: str) -> dict[str, bool]:
    """Expand ``pattern`` as Spark's readers do, mapping each matching URI to whether it is a folder."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(pattern))
    matches = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
        hadoop_path
    )
    return {match.getPath().toString(): match.isDirectory() for match in matches or ()}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Storage:
    """Reads and writes files by qualified URI, caching one client per file system."""

    def __init__(self) -> None:
        self._clients: dict[str, tuple[fs.FileSystem, str]] = {}
        self._folders_made: set[str] = set()
        # Give each writer its own temporary folder to avoid lock contention on a shared one.
        self._partial_folder = f"{PARTIAL_FOLDER}/{uuid.uuid4().hex}"

    def __reduce__(self) -> tuple:
        """Pickle without state, so that each task creates its own clients with its own credentials."""
        return type(self), ()

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve ``uri`` to a file system client and a path within that file system."""
        # Only the scheme and host are parsed as a URI, because file names may contain "?", "#" and "%".
        scheme, host, path = _URI_PATTERN.fullmatch(uri).groups(default="")
        root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
        if root_uri not in self._clients:
            self._clients[root_uri] = fs.FileSystem.from_uri(root_uri)
        client, prefix = self._clients[root_uri]
        return client, prefix.rstrip("/") + path

    def exists(self, uri: str) -> bool:
        client, path = self.locate(uri)
        return client.get_file_info(path).type != fs.FileType.NotFound

    def children(self, uri: str) -> list[fs.FileInfo]:
        """List a folder's direct children, or return an empty list if it does not exist."""
        client, path = self.locate(uri)
        return client.get_file_info(fs.FileSelector(path, allow_not_found=True))

    def read(self, uri: str) -> bytes:
        client, path = self.locate(uri)
        with client.open_input_stream(path, compression=None) as stream:
            return stream.read()

    def chunks(self, uri: str) -> Iterator[bytes]:
        client, path = self.locate(uri)
        with client.open_input_stream(path, compression=None) as stream:
            yield from iter(lambda: stream.read(CHUNK_BYTES), b"")

    def size(self, uri: str) -> int | None:
        """Return a file's size in bytes without opening it, or None if it is missing."""
        client, path = self.locate(uri)
        return client.get_file_info(path).size

    def renames_folders(self, uri: str) -> bool:
        """Return whether the file system renames a folder in one operation rather than file by file."""
        return self.locate(uri)[0].type_name not in _STORES_WITHOUT_FOLDERS

    def digest(self, uri: str) -> tuple[int, str] | None:
        """Return a file's size in bytes and MD5 hex digest, or None if it is missing."""
        client, path = self.locate(uri)
        md5 = hashlib.md5(usedforsecurity=False)
        try:
            with client.open_input_file(path) as stream:
                length = stream.size()
                for offset in range(0, length, CHUNK_BYTES):
                    md5.update(stream.read(min(CHUNK_BYTES, length - offset)))
        except FileNotFoundError:
            return None
        return length, md5.hexdigest()

    def write(self, root: str, relative_path: str, chunks: Iterable[bytes]) -> None:
        """Atomically create or overwrite a file under ``root``."""
        with self.creating(root, relative_path) as stream:
            for chunk in chunks:
                stream.write(chunk)

    @contextmanager
    def creating(self, root: str, relative_path: str) -> Iterator[NativeFile]:
        """Yield an output stream to a temporary file, which is moved into place if the block succeeds."""
        if any(segment in ("", ".", "..") for segment in relative_path.split("/")):
            raise ValueError(f"{relative_path!r} does not name a file under {root}")
        client, path = self._make_room(f"{root}/{relative_path}")
        _, temp_path = self._make_room(
            f"{root}/{self._partial_folder}/{uuid.uuid4().hex}"
        )
        stream = client.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
            client.move(temp_path, path)
        except Exception:
            client.delete_file(temp_path)
            raise

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder within one file system."""
        client, path = self.locate(source)
        if not self.renames_folders(source) and not client.get_file_info(path).is_file:
            for child in self.children(source):
                self.move(f"{source}/{child.base_name}", f"{target}/{child.base_name}")
        else:
            client.move(path, self._make_room(target)[1])

    def make_folder(self, uri: str) -> None:
        if uri not in self._folders_made:
            client, path = self.locate(uri)
            client.create_dir(path)
            self._folders_made.add(uri)

    def _make_room(self, uri: str) -> tuple[fs.FileSystem, str]:
        self.make_folder(posixpath.dirname(uri))
        return self.locate(uri)
