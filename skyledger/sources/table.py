"""Parquet tables with atomic commits.

Overwriting or appending to a plain Parquet directory leaves partial output if a job is interrupted.
Spark therefore writes each change to a new directory, and a small versioned commit file then lists
the directories that make up the table::

    <path>/data/write_id=<id>/...parquet
    <path>/commits/0000000001.json

A commit also records the consumed offset of each of the table's sources. Rows and progress are
committed together, so a restarted job neither loses nor repeats work. A table supports one writer
at a time. Nothing is deleted; ``unused_folders`` lists what a retention job can remove.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.session import configure
from skyledger.sources.filesystem import Location
from skyledger.sources.layout import Layout

# Maps each source to its consumed offset, which increases monotonically.
Progress = Mapping[str, int]

STORED_FILE = "stored_file"
_WRITE_ID = "write_id"

# A stream's offset is its batch ID, keyed by this prefix plus its checkpoint ID.
STREAM_PREFIX = "stream "


@dataclasses.dataclass(frozen=True)
class _Commit:
    version: int
    schema: StructType
    layout: Layout
    paths: list[str]
    appended: list[str]
    progress: dict[str, int]

    def to_json(self) -> str:
        fields = {"schema": self.schema.jsonValue(), "layout": vars(self.layout)}
        return json.dumps(vars(self) | fields)

    @classmethod
    def from_json(cls, text: str) -> _Commit:
        fields = json.loads(text)
        schema = StructType.fromJson(fields.pop("schema"))
        layout = Layout(**fields.pop("layout"))
        return cls(schema=schema, layout=layout, **fields)

    def followed_by(
        self, paths: list[str], progress: Progress | None, appended: Sequence[str] = ()
    ) -> _Commit:
        offsets = {**self.progress, **(progress or {})}
        return _Commit(
            self.version + 1, self.schema, self.layout, paths, list(appended), offsets
        )


class Table:
    """A versioned Parquet table stored at ``path``.

    The keyword arguments define the ``Layout`` used to create, replace or recluster the table. All
    other operations use the stored layout, so a reader needs only the path.
    """

    def __init__(self, spark: SparkSession, path: str, **layout: str) -> None:
        self.spark = configure(spark)
        self.path = path.rstrip("/")
        self._wanted = Layout(**layout) if layout else None
        self._data = Location(spark, f"{self.path}/data")
        self._commits = Location(spark, f"{self.path}/commits")
        self._known: _Commit | None = None

    @property
    def version(self) -> int:
        """The number of commits so far; 0 before the table exists."""
        return head.version if (head := self._latest()) else 0

    def has_data(self) -> bool:
        return bool((head := self._latest()) and head.paths)

    def position(self, source: str) -> int | None:
        """Return the committed offset of a source, or None if it has never been consumed."""
        return head.progress.get(source) if (head := self._latest()) else None

    def has_applied(self, progress: Progress | None) -> bool:
        """Return whether the offsets in ``progress`` have already been committed.

        Batch IDs are not comparable across checkpoints, so a second stream is rejected.
        """
        offsets = head.progress if (head := self._latest()) else {}
        if (
            len(
                {
                    source
                    for source in (*offsets, *(progress or ()))
                    if source.startswith(STREAM_PREFIX)
                }
            )
            > 1
        ):
            raise RuntimeError(
                f"{self.path} was filled under another checkpoint; restore it or use a new path"
            )
        return bool(progress) and all(
            offsets.get(source, -1) >= offset for source, offset in progress.items()
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self.read_files(self._head().paths)

    def read_between(self, lower: Column, upper: Column) -> DataFrame:
        """Read rows whose clustering column is in an inclusive range, with file pruning."""
        head = self._head()
        df = self._scan(head, head.paths).filter(
            head.layout.in_range(head.schema, lower, upper)
        )
        return df.select(*head.schema.names)

    def locate(self, near: DataFrame | None = None) -> DataFrame:
        """Read all rows, or candidate matches for the keys in ``near``, with their ``stored_file``."""
        head = self._head()
        df = self._scan(head, head.paths)
        if near is not None:
            df = df.filter(head.layout.near(head.schema, near))
        return df.select(*head.schema.names, _stored_file_path())

    def read_files(self, files: Sequence[str]) -> DataFrame:
        head = self._head()
        return head.layout.shown(self._scan(head, files), head.schema)

    def appended_files(self, after_version: int, end_version: int) -> list[str]:
        """Return the paths appended in versions ``(after_version, end_version]``, for ``read_files``."""
        commits = (
            self._read_commit(version)
            for version in range(after_version + 1, end_version + 1)
        )
        return [path for commit in commits for path in commit.appended]

    def commit_stream(self) -> DataFrame:
        """Return a stream with one row per commit, to trigger a job when the table changes."""
        # Use a glob, since a streaming source rejects a literal path that does not exist yet.
        return self.spark.readStream.text(f"{self.path}/{{commits}}").select()

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if self.version == 0:
            self._publish(self._fresh(schema))

    def replace(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Create the table from ``df``, or overwrite its schema, rows and progress."""
        commit = dataclasses.replace(
            self._fresh(df.schema), progress=dict(progress or {})
        )
        self._publish(dataclasses.replace(commit, paths=self._write(commit, df)))

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append rows, matching columns by position. Existing files are not modified."""
        head = self._latest() or dataclasses.replace(self._fresh(df.schema), version=0)
        if len(df.columns) != len(head.schema):
            raise ValueError(
                f"cannot put the columns {df.columns} into {head.schema.names}"
            )
        if not self.has_applied(progress):
            new_paths = self._write(head, df.toDF(*head.schema.names))
            self._publish(head.followed_by(head.paths + new_paths, progress, new_paths))

    def insert_values(
        self, rows: Sequence[tuple], columns: Sequence[str] | None = None
    ) -> None:
        """Append literal rows. To supply only some columns, pass ``columns``; the rest are null."""
        schema = self._head().schema
        input_schema = StructType([schema[name] for name in columns or schema.names])
        for row in rows:
            if len(row) != len(input_schema):
                raise ValueError(
                    f"{row!r} has {len(row)} values for the columns {input_schema.names}"
                )
        column_values = {
            name: [row[i] for row in rows] for i, name in enumerate(input_schema.names)
        }
        self.append(
            self.spark.createDataFrame(pa.table(column_values), input_schema)
            .coalesce(1)
            .to(schema)
        )

    def swap_files(
        self, files: Iterable[str], df: DataFrame, progress: Progress | None = None
    ) -> None:
        """Replace the given data files with the rows of ``df`` in a single commit."""
        head, removed_files = self._head(), set(files)
        affected_dirs = {file.partition("/")[0] for file in removed_files}.intersection(
            head.paths
        )
        paths = [path for path in head.paths if path not in affected_dirs]
        file_uris = (
            self._scan(head, affected_dirs).inputFiles() if affected_dirs else []
        )
        paths += (uri[uri.rindex(f"{_WRITE_ID}=") :] for uri in file_uris)
        if not removed_files.issubset(paths):
            raise RuntimeError(f"{self.path} was rewritten by someone else")
        retained_paths = [path for path in paths if path not in removed_files]
        self._publish(
            head.followed_by(retained_paths + self._write(head, df), progress)
        )

    def recluster(self) -> None:
        """Rewrite all rows in a single write. Readers see the old files until it commits."""
        head = self._head()
        head = dataclasses.replace(head, layout=self._wanted or head.layout)
        paths = self._save(head.layout.writer(self.locate(), head.schema))
        self._publish(head.followed_by(paths, None))

    def mark(self, progress: Progress) -> None:
        """Commit progress without changing any rows."""
        head = self._head()
        self._publish(head.followed_by(head.paths, progress))

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted write directories, unreferenced by the current version."""
        referenced_dirs = {path.partition("/")[0] for path in self._head().paths}
        return [
            self._data.child(name).uri
            for name in self._data.names()
            if name not in referenced_dirs
        ]

    def _scan(self, commit: _Commit, paths: Iterable[str]) -> DataFrame:
        stored_schema = commit.layout.stored_schema(commit.schema).add(
            _WRITE_ID, "string"
        )
        uris = self._uris(paths)
        options = {"basePath": self._data.uri} if uris else {}
        return self.spark.read.schema(stored_schema).options(**options).parquet(*uris)

    def _uris(self, paths: Iterable[str]) -> list[str]:
        return [f"{self._data.uri}/{path}" for path in paths]

    def _write(self, commit: _Commit, df: DataFrame) -> list[str]:
        df = df.to(commit.schema)
        if commit.layout.cluster_by is None:
            return self._save(commit.layout.writer(df, commit.schema))
        try:
            return self._save(commit.layout.writer(df.persist(), commit.schema))
        finally:
            df.unpersist()

    def _save(self, writer: DataFrameWriter) -> list[str]:
        """Write to a new directory and return it, unless it contains no data."""
        write_dir = f"{_WRITE_ID}={uuid.uuid4().hex}"
        writer.parquet(self._data.child(write_dir).uri)
        return [write_dir] if self._data.child(write_dir).last_name("[!_.]*") else []

    def _fresh(self, schema: StructType) -> _Commit:
        return _Commit(
            self.version + 1, schema.toNullable(), self._wanted or Layout(), [], [], {}
        )

    def _head(self) -> _Commit:
        head = self._latest()
        if head is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return head

    def _latest(self) -> _Commit | None:
        """Return the latest commit, listing the directory only if the cache is empty or stale."""
        if (
            not self._known
            or self._commits.child(_commit_file_name(self._known.version + 1)).exists()
        ):
            if name := self._commits.last_name("[0-9]*.json"):
                self._known = self._read_commit(int(name.removesuffix(".json")))
        return self._known

    def _read_commit(self, version: int) -> _Commit:
        return _Commit.from_json(
            self._commits.child(_commit_file_name(version)).read_text()
        )

    def _publish(self, commit: _Commit) -> None:
        self._commits.publish(_commit_file_name(commit.version), commit.to_json())
        self._known = commit


def _stored_file_path() -> Column:
    """Return the file path starting at its write directory. A regex would cost more than the scan."""
    suffix = F.substring_index("_metadata.file_path", f"/{_WRITE_ID}=", -1)
    return F.concat(F.lit(f"{_WRITE_ID}="), suffix).alias(STORED_FILE)


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
