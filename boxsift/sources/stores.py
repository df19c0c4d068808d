"""Parquet tables with atomic, idempotent batch commits that stay readable if a job is interrupted.

Each batch is a regular Spark write to its own folder, followed by a commit marker file. Readers see only
committed batches, and writing an already committed batch name is a no-op. A table supports one writer at a
time. This module never deletes data; ``superseded`` lists the folders that are safe to delete.
"""

import json
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from boxsift.operators.skew import join_summary
from boxsift.sources.storage import Storage, escape_glob, qualify_path


class _Marker(NamedTuple):
    number: str
    action: str
    name: str
    token: str

    def __str__(self) -> str:
        return ".".join(self)


class BatchTable:
    """A durable table of named batches. Pass ``schema`` to allow reads before the first commit."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str | None = None
    ) -> None:
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._storage = Storage()

    def has(self, name: str) -> bool:
        return any(marker.name == name for marker in self._markers())

    def n_batches(self) -> int:
        """Return the number of batches in the current snapshot."""
        return len(self._current())

    def append(self, rows: DataFrame, name: str | None = None) -> str:
        """Append ``rows`` unless batch ``name`` is already committed, and return the batch name."""
        return self._commit("append", rows, name)

    def replace(self, rows: DataFrame, name: str | None = None) -> str:
        """Overwrite the table with ``rows`` unless batch ``name`` is already committed, and return the batch name."""
        return self._commit("replace", rows, name)

    def clear(self) -> None:
        """Truncate the table."""
        self._commit("clear", None, None)

    def read(self) -> DataFrame:
        """Read the current snapshot. Batches committed later are not visible in the returned DataFrame."""
        return self._scan(self._current())

    def read_batches(self, *names: str) -> DataFrame:
        return self._scan(
            [marker for marker in self._markers() if marker.name in names]
        )

    def superseded(self) -> list[str]:
        """List the folders of overwritten or uncommitted batches, which can be deleted while no job is running."""
        current = {str(marker) for marker in self._current()}
        names = (
            child.base_name for child in self._storage.children(f"{self.folder}/data")
        )
        return [
            f"{self.folder}/data/{name}"
            for name in sorted(names)
            if name not in current
        ]

    def _markers(self) -> list[_Marker]:
        children = self._storage.children(f"{self.folder}/markers")
        return sorted(_Marker(*child.base_name.split(".")) for child in children)

    def _current(self) -> list[_Marker]:
        markers = self._markers()
        start = max(
            (i for i, marker in enumerate(markers) if marker.action != "append"),
            default=0,
        )
        return [marker for marker in markers[start:] if marker.action != "clear"]

    def _commit(self, action: str, rows: DataFrame | None, name: str | None) -> str:
        token = uuid.uuid4().hex
        name = name or token
        if not re.fullmatch(r"[A-Za-z0-9_-]+", name):
            raise ValueError(
                f"A batch name may hold letters, digits, '_' and '-', not {name!r}."
            )
        markers = self._markers()
        if all(marker.name != name for marker in markers):
            marker = _Marker(f"{len(markers):09d}", action, name, token)
            if rows is not None:
                rows.write.parquet(f"{self.folder}/data/{marker}")
            schema = StructType() if rows is None else rows.schema
            self._storage.write(
                self.folder, f"markers/{marker}", [schema.json().encode()]
            )
        return name

    def _scan(self, markers: list[_Marker]) -> DataFrame:
        if markers:
            schema = StructType.fromJson(
                json.loads(self._storage.read(f"{self.folder}/markers/{markers[-1]}"))
            )
            folders = (
                escape_glob(f"{self.folder}/data/{marker}") for marker in markers
            )
            return self.spark.read.schema(schema).parquet(*folders)
        if self._schema is None:
            raise LookupError(f"Nothing is stored in {self.folder}.")
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        )
        return self.spark.range(0).select(*null_columns).limit(0)


class KeyedTable:
    """A durable merge-on-read table with one row per key.

    An upsert writes only the changed rows, and reads return the latest version of each key. Once there are
    ``compact_at`` batches, the next upsert compacts the table into a single batch; None disables compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: str,
        compact_at: int | None = 32,
    ) -> None:
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self.batches = BatchTable(spark, folder, f"{schema}, _version int")
        self._compact_at = compact_at

    def upsert(self, rows: DataFrame, name: str | None = None) -> str:
        """Upsert ``rows``, which must be unique by key, unless batch ``name`` is already committed."""
        rows = rows.select(self.columns)
        version = self.batches.n_batches()
        if self._compact_at is None or version < self._compact_at:
            return self.batches.append(rows.withColumn("_version", lit(version)), name)
        history = self.batches.read().unionByName(
            rows.withColumn("_version", lit(version))
        )
        return self.batches.replace(
            self._newest(history, self.columns).withColumn("_version", lit(0)), name
        )

    def read(self, *columns: str) -> DataFrame:
        """Read the latest row for each key. Pass ``columns`` to prune the other non-key columns before the shuffle."""
        projection = [*self.keys, *columns] if columns else self.columns
        history = self.batches.read()
        return (
            self._newest(history, projection)
            if self.batches.n_batches() > 1
            else history.select(projection)
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows matching ``keys_df``, whose columns must be keys or functionally dependent on them.

        A small ``keys_df`` filters the scan, so that a small batch does not shuffle a large table.
        """
        if not self.batches.n_batches():
            return self.read()
        history = join_summary(
            self.batches.read(), keys_df.distinct(), keys_df.columns, "left_semi"
        )
        return (
            self._newest(history, self.columns)
            if self.batches.n_batches() > 1
            else history.select(self.columns)
        )

    def _newest(self, history: DataFrame, columns: Sequence[str]) -> DataFrame:
        values = struct(*(name for name in columns if name not in self.keys))
        latest = history.groupBy(self.keys).agg(
            max_by(values, "_version").alias("_row")
        )
        return latest.select(*self.keys, "_row.*").select(*columns)
