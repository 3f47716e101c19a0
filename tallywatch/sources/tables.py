"""Versioned, copy-on-write Parquet tables with atomic commits.

Plain Parquet has no update or delete, and overwriting a directory that the same plan reads destroys
the data. Each write therefore goes to a new directory, called a *part*, and is committed by writing
a manifest of the table's current parts. When only some files in a directory are rewritten, the rest
are tracked as individual parts. An interrupted run leaves either the old version or the new one.
Files are never deleted; ``superseded_parts`` lists those that can be cleaned up.

A commit can include *commit markers* (``marks``), key-value pairs stored in the manifest. A write
is skipped if all its markers are already recorded, which makes job reruns and replayed
micro-batches idempotent.

A handle reads the snapshot it was opened at, plus its own commits, and fails to write if another
writer has committed since. A ``shared`` handle fails only if both rewrote the same files.
"""

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from copy import copy
from posixpath import dirname
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from tallywatch.operators.joins import filter_by_keys
from tallywatch.sources.locations import Location
from tallywatch.sources.records import VersionedRecord

CommitMarkers = Mapping[str, str | int]
Transform = Callable[[DataFrame], DataFrame]
# Partition predicate. Receives the day as yyyy-MM-dd, or None for the null partition.
DayFilter = Callable[[str | None], bool]

MAX_APPENDS = 32

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema, filling missing columns with null."""
    input_columns = {name.lower() for name in df.columns}
    source_exprs = (
        f"`{name}`" if name.lower() in input_columns else "NULL"
        for name in schema.names
    )
    return df.selectExpr(
        *(
            f"CAST({source_expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for source_expr, field in zip(source_exprs, schema)
        )
    )


class Table:
    """Open the table at ``path``, creating it if it does not exist.

    The arguments below apply only to a new table and are ignored for an existing one.

    Args:
        schema: DDL schema. If omitted, the table must already exist.
        initial: a Parquet file or directory with the initial data. It is not copied or modified.
        day_column: a timestamp column used to partition the table by day, so that updates and
            purges read only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        *,
        initial: str | None = None,
        day_column: str | None = None,
    ) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self._record = VersionedRecord(self.location / "versions")
        if self._record.value is None and schema is not None:
            if initial is not None and not Location(spark, initial).exists():
                raise FileNotFoundError(
                    f"cannot start {path} from {initial}: it does not exist"
                )
            self._record.update(
                {
                    "schema": schema,
                    "day_column": day_column,
                    "parts": (
                        []
                        if initial is None
                        else [Location(spark, initial).qualified()]
                    ),
                    "marks": {},
                    "marked_in": {},
                }
            )
        manifest = self._record.required()
        self.schema = StructType.fromDDL(manifest["schema"])
        self._day_column = manifest["day_column"]
        self._is_shared = False

    @property
    def version(self) -> int:
        """The table version, incremented by one on each commit."""
        return self._record.version

    @property
    def parts(self) -> list[str]:
        """The directories and individual files in the current snapshot."""
        return self._record.value["parts"]

    @property
    def marks(self) -> CommitMarkers:
        """The latest value of each commit marker."""
        return self._record.value["marks"]

    def has(self, marks: CommitMarkers | None) -> bool:
        """Return whether a write with these markers has been committed."""
        return bool(marks) and marks.items() <= self.marks.items()

    def marked_in(self, marker_name: str) -> int:
        """Return the version that last set the commit marker, or 0 if it was never set."""
        return self._record.value["marked_in"].get(marker_name, 0)

    def set_marks(self, marks: CommitMarkers) -> None:
        """Record markers in a metadata-only commit."""
        self._publish([], [], marks)

    def reopened(self) -> "Table":
        """Return a new handle at the latest version, including other writers' commits."""
        return self._viewing(self._record.reread())

    def refresh(self) -> None:
        """Update this handle in place to the latest version."""
        vars(self).update(vars(self.reopened()))

    def shared(self, version: int | None = None) -> "Table":
        """Return a handle at the latest or given version that allows concurrent writers."""
        handle = (
            self._viewing(self._record.rewound(version)) if version else self.reopened()
        )
        handle._is_shared = True
        return handle

    def read(
        self, matching: DataFrame | None = None, days: DayFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot.

        Args:
            matching: keep only rows that match a row of this DataFrame on all its columns.
            days: a predicate for pruning day partitions. Unpartitioned parts are read in full.
        """
        df = self._scan(self._parts_of(days))
        return (
            df if matching is None or not self.parts else filter_by_keys(df, matching)
        )

    def added_since(self, version: int) -> DataFrame:
        """Return the current rows that were written or rewritten after ``version``."""
        return self._scan(self._parts_between(version, self.version))

    def removed_since(self, version: int) -> DataFrame | None:
        """Return rows rewritten or purged after ``version``, or None if their files are missing."""
        parts = self._parts_between(self.version, version)
        return (
            self._scan(parts)
            if all(self._locate(part).exists() for part in parts)
            else None
        )

    def written_with(self, marks: CommitMarkers) -> DataFrame:
        """Return the rows written by the commit with these markers, regardless of later commits."""
        if not self.has(marks):
            raise ValueError(f"{self.location.path} has no change marked {marks}")
        version = max(map(self.marked_in, marks))
        return self._scan(self._parts_between(version - 1, version))

    def append(self, df: DataFrame, marks: CommitMarkers | None = None) -> None:
        """Append ``df`` to the table."""
        if not self.has(marks):
            self._publish([], self._write(self._by_day(df), "appended"), marks)

    def replace(self, df: DataFrame, marks: CommitMarkers | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        if not self.has(marks):
            self._publish(self.parts, self._write(self._by_day(df)), marks)

    def recreate(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema with those of ``df`` in a single commit."""
        handle = copy(self)
        handle.schema = StructType(
            [StructField(field.name, field.dataType) for field in df.schema]
        )
        handle.replace(df)
        self.refresh()

    def rewrite(
        self,
        affected: Transform,
        change: Transform,
        marks: CommitMarkers | None = None,
        days: DayFilter | None = None,
    ) -> None:
        """Apply ``change`` only to files with rows selected by ``affected``, without a shuffle."""
        if not self.has(marks):
            parts, affected_files, unaffected_files = self._files_holding(
                affected, self._parts_of(days)
            )
            self._publish(
                parts,
                unaffected_files + self._write(change(self._scan(affected_files))),
                marks,
            )

    def merge_appends(self, max_parts: int = MAX_APPENDS) -> None:
        """Compact the appended parts of each day that has more than ``max_parts`` of them.

        Previously compacted parts are skipped, so each row is compacted at most once.
        """
        appended_parts = [
            part for part in self.parts if part.startswith("data/appended")
        ]
        parts_per_day = Counter(map(_parse_partition_day, appended_parts))
        if to_compact := [
            part
            for part in appended_parts
            if parts_per_day[_parse_partition_day(part)] > max_parts
        ]:
            self._merge(to_compact)

    def compact(self) -> None:
        """Rewrite the table into fewer, larger files."""
        self._merge(self.parts)

    def superseded_parts(self) -> list[str]:
        """Return unreferenced data paths. Delete them only when no job is using the table."""
        referenced, parent_dirs, unreferenced = set(self.parts), set(), []
        for part in filter(_is_managed_part, referenced):
            while part := dirname(part):
                parent_dirs.add(part)
        for directory in sorted(parent_dirs | {"data"}):
            unreferenced += [
                part
                for part in self._entries(directory)
                if part not in referenced | parent_dirs
            ]
        return [self._locate(part).path for part in unreferenced]

    def _viewing(self, record: VersionedRecord) -> "Table":
        handle = copy(self)
        handle._record, handle.schema = record, StructType.fromDDL(
            record.value["schema"]
        )
        return handle

    def _locate(self, part: str) -> Location:
        return (
            self.location / part
            if _is_managed_part(part)
            else Location(self.spark, part)
        )

    def _entries(self, part: str) -> list[str]:
        """List a directory's non-hidden entries, or return ``[part]`` if it is a file."""
        location = self._locate(part)
        if location.is_file():
            return [part]
        return [f"{part}/{name}" for name in location.names() if name[0] not in "._"]

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return conform_to_schema(self.spark.range(0).select(), self.schema).limit(0)
        paths = [self._locate(part).path for part in parts]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _parts_between(self, base: int, target: int) -> list[str]:
        """Return the parts in version ``target`` that are not in version ``base``."""
        base_parts, target_parts = (
            self._record.at(version)["parts"] if version else []
            for version in (base, target)
        )
        base_parts, split_dirs = set(base_parts), set(map(dirname, base_parts))
        candidates = [
            part
            for part in target_parts
            if part not in base_parts and dirname(part) not in base_parts
        ]
        expanded = (
            self._entries(part) if part in split_dirs else [part] for part in candidates
        )
        return [
            part for entries in expanded for part in entries if part not in base_parts
        ]

    def _parts_of(self, days: DayFilter | None) -> list[str]:
        def matches_filter(day: str) -> bool:
            return not days or not day or days(None if day == _NULL_PARTITION else day)

        return [
            part for part in self.parts if matches_filter(_parse_partition_day(part))
        ]

    def _files_holding(
        self, affected: Transform, parts: Sequence[str]
    ) -> tuple[list, list, list]:
        """Return the affected parts, their affected files and their unaffected files."""
        if not parts:
            return [], [], []
        affected_df = affected(
            self._scan(parts).withColumn("_file", col("_metadata.file_path"))
        )
        root = _uri_to_path(self.location.uri())
        part_by_path = {
            _uri_to_path(self._locate(part).uri()): part
            for part in parts
            if not _is_managed_part(part)
        }
        part_by_path |= {
            f"{root}/{part}": part for part in parts if _is_managed_part(part)
        }
        affected_parts, affected_files = set(), set()
        # Collects one path per affected file, which is no more than a listing of the table returns.
        for (uri,) in affected_df.select("_file").distinct().collect():
            file = part_path = _uri_to_path(uri)
            while part_path not in part_by_path and part_path != dirname(part_path):
                part_path = dirname(part_path)
            affected_parts.add(part := part_by_path[part_path])
            # An ``initial`` directory with its own partition subdirectories must be read in full.
            affected_files.add(
                part + file.removeprefix(part_path)
                if part_path == dirname(file)
                else part
            )
        part_files = (
            file
            for part in sorted(affected_parts - affected_files)
            for file in self._entries(part)
        )
        return (
            sorted(affected_parts),
            sorted(affected_files),
            [file for file in part_files if file not in affected_files],
        )

    def _by_day(self, df: DataFrame) -> DataFrame:
        return (
            df if self._day_column is None else repartition_by_day(df, self._day_column)
        )

    def _merge(self, parts: Sequence[str]) -> None:
        """Compact parts, range-partitioning on the day column, if any, so purges touch few files."""
        df = self._scan(parts)
        day_column = self._day_column
        compacted_df = (
            df.repartitionByRange(day_column, df.columns[0])
            if day_column
            else df.hint("rebalance")
        )
        self._publish(parts, self._write(compacted_df), None)

    def _write(self, df: DataFrame, prefix: str = "rewritten") -> list[str]:
        part = f"data/{prefix}-{uuid4().hex}"
        output_dir = self.location / part
        df = conform_to_schema(df, self.schema)
        if self._day_column is None:
            df.write.parquet(output_dir.path)
            return [part]
        with_day_df = df.withColumn("day", col(self._day_column).cast("date"))
        with_day_df.write.partitionBy("day").parquet(output_dir.path)
        return self._entries(part)

    def _publish(
        self,
        removed_parts: Collection[str],
        added_parts: list[str],
        marks: CommitMarkers | None,
    ) -> None:
        removed_parts, marks = set(removed_parts), dict(marks or {})
        while True:
            manifest = self._record.value
            updates = {
                "schema": self.schema.toDDL(),
                "parts": [
                    part for part in manifest["parts"] if part not in removed_parts
                ]
                + added_parts,
                "marks": manifest["marks"] | marks,
                "marked_in": manifest["marked_in"]
                | dict.fromkeys(marks, self.version + 1),
            }
            try:
                return self._record.update(manifest | updates)
            except FileExistsError:
                latest = self.reopened()
                is_conflict_free = removed_parts <= set(
                    latest.parts
                ) and not latest.has(marks)
                if not (
                    self._is_shared
                    and is_conflict_free
                    and latest.version > self.version
                ):
                    raise
                self._record = latest._record


def repartition_by_day(df: DataFrame, timestamp_column: str) -> DataFrame:
    """Rebalance rows by day to avoid small files. Large days are split across several files."""
    timestamp = (
        col(timestamp_column).cast("timestamp_ntz")
        if timestamp_column in df.columns
        else lit(None)
    )
    return (
        df.withColumn("_day", timestamp.cast("date"))
        .hint("rebalance", "_day")
        .drop("_day")
    )


def retry_on_conflict(
    table: Table, change: Callable[[Table], None], max_attempts: int = 10
) -> None:
    """Apply ``change`` to a shared handle, retrying from the latest version on a write conflict."""
    for retries_left in reversed(range(max_attempts)):
        try:
            change(table.shared())
            return table.refresh()
        except FileExistsError:
            if not retries_left:
                raise


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)


def _is_managed_part(part: str) -> bool:
    return part.partition("/")[0] == "data"


def _parse_partition_day(part: str) -> str:
    """Return the day partition value in a part's path, or an empty string if unpartitioned."""
    return (
        part.partition("/day=")[2].partition("/")[0] if _is_managed_part(part) else ""
    )
