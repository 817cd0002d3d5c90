"""A job's output folder: named tables that are updated through atomic commits.

    <root>/<table>/<folder>     rows written or compacted by one commit
    <root>/_commits/<number>    manifest listing each table's folders; written last

Readers use only the latest commit, so a job that fails midway leaves the previous tables intact,
and opening a table stays cheap after a million commits. Published data is never renamed,
overwritten or deleted, which keeps this safe on object stores and lets a job read the table it is
replacing. Concurrent writers to the same folder are not supported.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.concurrency import run_concurrently
from shelfcast.sources import filesystem

logger = logging.getLogger(__name__)

# Tiered compaction: this many folders at one level are merged into one at the next level. This
# keeps the folder count low as batches are added, and older rows are rewritten less and less often.
FOLDERS_PER_MERGE = 8


class TableStore:
    """Reads and publishes the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.known_schemas: dict[str, StructType] = {}
        self._number = 0
        self._state = {"tables": {}, "progress": {}}

    @contextmanager
    def commit(self, label: str = "run", progress: object = None) -> Iterator["Commit"]:
        """Atomically publish the writes made in the `with` block, unless it raises.

        `progress` is any JSON value that tells the job named `label` where to resume.
        """
        state = self._newest()
        version = self._number + 1
        commit = Commit(
            self, f"{version:08d}_{uuid.uuid4().hex[:8]}_{label}", dict(state["tables"])
        )
        yield commit
        new_state = {
            "tables": commit.tables,
            "progress": state["progress"] | {label: progress},
        }
        filesystem.write_text(self.spark, self._marker(version), json.dumps(new_state))
        logger.info("Published %s as commit %d under %s", label, version, self.root)

    def progress(self, label: str) -> object:
        """Return the progress recorded by the latest commit with this label, or None."""
        return self._newest()["progress"].get(label)

    def tables(self) -> list[str]:
        return sorted(self._newest()["tables"])

    def has_table(self, table: str) -> bool:
        return table in self._newest()["tables"]

    def folders(self, table: str) -> list[str]:
        """Return a table's current folders, oldest first."""
        return [self.path(table, part["folder"]) for part in self._parts(table)]

    def superseded(self, table: str) -> list[str]:
        """Return a table's replaced or compacted folders, for a retention policy to expire."""
        current = self.folders(table)
        names = filesystem.list_names(self.spark, f"{self.root}/{table}")
        paths = [self.path(table, name) for name in names]
        return [path for path in paths if path < current[-1] and path not in current]

    def location(self, table: str) -> str:
        """Return the folder of a table that is always fully replaced, such as a CSV export."""
        return self.folders(table)[-1]

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a Parquet table."""
        return self.scan(table, self._parts(table))

    def scan(self, table: str, parts: Sequence[dict]) -> DataFrame:
        """Read consecutive parts of a table. For upserted parts, keep the latest row per key."""
        base, *deltas = (self.path(table, part["folder"]) for part in parts)
        key = parts[-1]["key"]
        if not key or not deltas:
            return self._parquet(table, base, *deltas)
        # Folder names sort in commit order, so the greatest file path holds a key's latest row.
        newest_first = Window.partitionBy(*key).orderBy(F.desc("_file"))
        changes = (
            self._parquet(table, *deltas)
            .withColumn("_file", F.col("_metadata.file_path"))
            .withColumn("_age", F.row_number().over(newest_first))
            .filter(F.col("_age") == 1)
            .drop("_file", "_age")
        )
        changed_keys = self._parquet(table, *deltas).select(*key)
        return changes.unionByName(
            self._parquet(table, base).join(changed_keys, key, "left_anti")
        )

    def path(self, table: str, folder: str) -> str:
        return f"{self.root}/{table}/{folder}"

    def _parquet(self, table: str, *folders: str) -> DataFrame:
        reader = self.spark.read
        if table in self.known_schemas:
            reader = reader.schema(self.known_schemas[table])
        return reader.parquet(*folders)

    def _parts(self, table: str) -> list[dict]:
        if not self.has_table(table):
            raise FileNotFoundError(
                f"No table '{table}' has been published under {self.root}"
            )
        return self._state["tables"][table]

    def _newest(self) -> dict:
        """Load the latest manifest. Commit numbers have no gaps, so probe instead of listing."""
        version, step = self._number, 1
        while step:
            if filesystem.exists(self.spark, self._marker(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version > self._number:
            self._state = json.loads(
                filesystem.read_text(self.spark, self._marker(version))
            )
            self._number = version
        return self._state

    def _marker(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}"


class Commit:
    """A set of writes that becomes visible atomically."""

    def __init__(self, store: TableStore, name: str, tables: dict[str, list[dict]]):
        self.tables = tables
        self._store = store
        self._name = name

    def location(self, table: str) -> str:
        """Return the output path for a non-Parquet replacement, such as CSV or a tree model."""
        return self._add_part(table, [])

    def added_location(self, table: str) -> str:
        """Like `location`, but add a folder to the table and keep its existing ones."""
        return self._add_part(table, self.tables.get(table, []))

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace a table and return the written rows for downstream steps."""
        return self._write(table, rows, [])

    def append(
        self, table: str, rows: DataFrame, sort_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append to a table and return the written rows for downstream steps.

        Files are clustered by the `sort_by` columns, so filters on them benefit from data skipping.
        """
        return self._grow(table, rows, sort_by, key=())

    def upsert(self, table: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert or replace rows by a non-null key that is unique within `rows`.

        Files are clustered by the key.
        """
        self._grow(table, rows, key, key)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        writes = [partial(self.replace, *entry) for entry in tables.items()]
        return dict(zip(tables, run_concurrently(self._store.spark, *writes)))

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Append to several independent tables concurrently."""
        writes = [partial(self.append, *entry) for entry in tables.items()]
        return dict(zip(tables, run_concurrently(self._store.spark, *writes)))

    def _grow(
        self, table: str, rows: DataFrame, sort_by: Sequence[str], key: Sequence[str]
    ) -> DataFrame:
        sorted_rows = rows.sortWithinPartitions(*sort_by) if sort_by else rows
        written = self._write(table, sorted_rows, self.tables.get(table, []), key)
        level = 0
        while (
            len(parts_to_compact := self._newest_parts(table, level))
            >= FOLDERS_PER_MERGE
        ):
            merged = self._store.scan(table, parts_to_compact)
            level += 1
            compacted = (
                merged.orderBy(*sort_by) if sort_by else merged.hint("rebalance")
            )
            self._write(
                table,
                compacted,
                self.tables[table][: -len(parts_to_compact)],
                key,
                level,
            )
        return written

    def _newest_parts(self, table: str, level: int) -> list[dict]:
        """Return the parts at `level`, excluding the table's first part, which may be a full load.

        Levels never increase from older to newer parts, so the result is contiguous.
        """
        return [part for part in self.tables[table][1:] if part["level"] == level]

    def _write(
        self,
        table: str,
        rows: DataFrame,
        retained_parts: list[dict],
        key: Sequence[str] = (),
        level: int = 0,
    ) -> DataFrame:
        rows.write.parquet(self._add_part(table, retained_parts, key, level))
        self._store.known_schemas[table] = rows.schema
        return self._store.scan(table, self.tables[table][-1:])

    def _add_part(
        self,
        table: str,
        retained_parts: list[dict],
        key: Sequence[str] = (),
        level: int = 0,
    ) -> str:
        part = {"folder": f"{self._name}.{level}", "key": list(key), "level": level}
        self.tables[table] = [*retained_parts, part]
        return self._store.path(table, part["folder"])
