"""A Parquet table store with atomic multi-table commits.

Overwriting a table in place exposes partial data to readers and loses the table if the job fails. Instead, every write
goes to a new folder under ``data``, and a release (a small, numbered manifest file) lists each table's folders.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, substring_index
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import join_on, build_key_prefilter
from tallyhouse.operators.ordering import sort_balanced
from tallyhouse.operators.sieve import BloomFilter, semi_join_keys
from tallyhouse.sources import files
from tallyhouse.sources.scratch import COMPRESSION


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: schema, sort order, partition expression, and file and folder paths relative to ``data``."""

    schema: dict
    sort_by: list[str]
    split_by: str | None
    paths: list[str]


class TableStore:
    """A snapshot of a folder's tables as of its latest release.

    Changes are visible only through this instance until ``publish`` is called, so a job that fails before then
    commits nothing and is safe to rerun. ``log`` names the release log; a job may keep a separate log to track its
    progress. Only one job at a time should publish to a log.
    """

    def __init__(self, spark: SparkSession, folder: str, log: str = "releases") -> None:
        self.spark = spark
        self.folder = folder
        self._log = files.join(folder, log)
        self._data = files.join(folder, "data")
        self.release = max(
            (
                int(name.removesuffix(".json"))
                for name in files.list_names(spark, self._log)
            ),
            default=0,
        )
        manifest = (
            json.loads(files.read_text(spark, self._release_path(self.release)))
            if self.release
            else {}
        )
        self.tables = {name: StoredTable(**entry) for name, entry in manifest.items()}
        self._published = dict(self.tables)

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a table. Later changes to the table do not affect the result."""
        if name not in self.tables:
            raise FileNotFoundError(f"no table {name} in {self.folder}")
        return self._scan(self.tables[name], self.tables[name].paths)

    def write(
        self,
        name: str,
        df: DataFrame,
        sort_by: Sequence[str] = (),
        split_by: str | None = None,
        ranged: bool = False,
    ) -> DataFrame:
        """Create or replace a table, and return it. ``split_by`` is a SQL expression to partition the files by.

        Set ``ranged`` if ``df`` is already range-partitioned in ascending ``sort_by`` order to sort without a shuffle.
        """
        return self._extend(
            name,
            StoredTable(df.schema.jsonValue(), list(sort_by), split_by, paths=[]),
            df,
            ranged,
        )

    def append(self, name: str, df: DataFrame, ranged: bool = False) -> DataFrame:
        """Append rows without rewriting existing files, and return the new rows as stored; see ``write``."""
        return self._extend(name, self.tables[name], df, ranged)

    def compact(self, name: str) -> None:
        """Rewrite a table to merge the small files left by repeated appends and upserts."""
        self._extend(name, replace(self.tables[name], paths=[]), self.read(name))

    def replace_rows(self, name: str, keys: DataFrame, df: DataFrame) -> None:
        """Delete the rows that match ``keys`` on all of its columns, and insert ``df``.

        A scan of the key columns finds the parts containing matches, and only those are rewritten. A part is one
        ``split_by`` partition folder, or a single file if the table is unpartitioned. ``keys`` and ``df`` are
        evaluated more than once, so they should be cheap to compute.

        In a partitioned table, retained rows are copied without a shuffle. Each file stays sorted, but the key ranges
        of files within a partition may overlap until the table is compacted.
        """
        table, target = self.tables[name], self.read(name)
        # File paths relative to ``data`` start with ``<write folder>/<part>``.
        part_path = substring_index(
            substring_index("_metadata.file_path", "/data/", -1), "/", 2
        ).alias("_part")
        candidates = build_key_prefilter(keys)(target.select(*keys.columns, part_path))
        matched_parts = semi_join_keys(candidates, keys).select("_part").distinct()
        affected_paths = {unquote(path) for (path,) in matched_parts.collect()}
        bloom = BloomFilter(keys)
        affected_rows = self._scan(table, affected_paths)
        merged = join_on(
            bloom.caught(affected_rows), keys, keys.columns, "left_anti"
        ).union(df.select(*target.columns))
        if table.split_by:
            merged = sort_balanced(
                merged.withColumn("part", expr(table.split_by)),
                ["part", *table.sort_by],
            ).drop("part")
        parent_folders = {path.split("/")[0] for path in affected_paths}.intersection(
            table.paths
        )
        unaffected_paths = (
            set(table.paths).union(*map(self._parts, parent_folders))
            - parent_folders
            - affected_paths
        )
        rewritten = bloom.passed(affected_rows).union(merged)
        self._extend(
            name,
            replace(table, paths=sorted(unaffected_paths)),
            rewritten,
            in_place=bool(table.split_by),
        )

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert or replace rows by key. A new table is sorted by the key so that later upserts touch fewer files."""
        if name in self.tables:
            self.replace_rows(name, df.select(*key), df)
        else:
            self.write(name, df, sort_by=key)

    def publish(self) -> None:
        """Atomically commit all pending changes. Fails if another job has published since this instance was created."""
        if self.tables != self._published:
            manifest = {name: asdict(table) for name, table in self.tables.items()}
            files.create_text(
                self.spark, self._release_path(self.release + 1), json.dumps(manifest)
            )
            self.release, self._published = self.release + 1, dict(self.tables)

    def unused_folders(self) -> list[str]:
        """List data folders no current table references. They can be expired once no reader or stopped job needs them."""
        used = {
            path.split("/")[0] for table in self.tables.values() for path in table.paths
        }
        return [
            files.join(self._data, name)
            for name in files.list_names(self.spark, self._data)
            if name not in used
        ]

    def _release_path(self, release: int) -> str:
        return files.join(self._log, f"{release:08d}.json")

    def _parts(self, path: str) -> list[str]:
        return [
            files.join(path, part)
            for part in files.list_names(self.spark, files.join(self._data, path))
        ]

    def _scan(self, table: StoredTable, paths: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(table.schema)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(files.join(self._data, path) for path in paths))

    def _extend(
        self, name: str, table: StoredTable, df: DataFrame, in_place: bool = False
    ) -> DataFrame:
        """Write ``df`` to a new folder in the table's layout, add it to the table's paths, and return the written rows.

        If ``in_place`` is set, rows are sorted only within their partitions.
        """
        path = f"{name}-{uuid4().hex}"
        df = df.select(*StructType.fromJson(table.schema).names)
        partition_columns = {"part": expr(table.split_by)} if table.split_by else {}
        if sort_columns := [*partition_columns, *table.sort_by]:
            df = df.withColumns(partition_columns)
            df = (
                df.sortWithinPartitions(*sort_columns)
                if in_place
                else sort_balanced(df, sort_columns)
            )
        df.write.parquet(
            files.join(self._data, path),
            partitionBy=list(partition_columns),
            compression=COMPRESSION,
        )
        self.tables[name] = replace(table, paths=[*table.paths, path])
        return self._scan(table, [path])


def publish_table(
    df: DataFrame,
    folder: str,
    name: str,
    sort_by: Sequence[str] = (),
    ranged: bool = False,
) -> DataFrame:
    """Create or replace a single table, publish it, and return it as stored; see ``TableStore.write``."""
    store = TableStore(df.sparkSession, folder)
    stored = store.write(name, df, sort_by, ranged=ranged)
    store.publish()
    return stored
