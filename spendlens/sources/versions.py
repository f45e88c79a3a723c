"""Versioned Parquet tables with atomic commits, so that an interrupted overwrite leaves the table intact.

Spark cannot overwrite a Parquet table with a query that reads from it, and an in-place overwrite that
fails partway loses the data. Each version is therefore written to a new directory, such as
``<table>/v000002``, and is committed by renaming a metadata file that contains its schema.

This module never deletes old versions; they remain readable until a retention policy removes them.
"""

import json
import re
from dataclasses import dataclass
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from spendlens.sources.folders import Folder

# A version's schema file is created under the staged name after its data is written, then renamed on commit.
_STAGED_METADATA_FILE = "_staged.json"
_COMMITTED_METADATA_FILE = "_schema.json"
_VERSION_PATTERN = re.compile(r"v\d+")


@dataclass(frozen=True)
class TableVersion:
    """A single version of a table."""

    folder: Folder
    schema: StructType

    @property
    def number(self) -> int:
        return int(self.folder.uri.rpartition("/v")[2])

    @property
    def rows(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.uri)

    def commit(self) -> None:
        """Commit this staged version by renaming its metadata file."""
        (self.folder / _STAGED_METADATA_FILE).move_to(
            self.folder / _COMMITTED_METADATA_FILE
        )


class TableFolder:
    """A table's root directory, with one numbered subdirectory per version."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def current(self) -> TableVersion | None:
        """Return the latest committed version, if any."""
        for folder in self._newest_first():
            if folder.has(_COMMITTED_METADATA_FILE):
                return _read_version(folder, _COMMITTED_METADATA_FILE)
        return None

    def left_staged(self) -> TableVersion | None:
        """Return the fully staged version left uncommitted by an interrupted run, unless a commit has superseded it."""
        for folder in self._newest_first():
            if folder.has(_COMMITTED_METADATA_FILE):
                break
            if folder.has(_STAGED_METADATA_FILE):
                return _read_version(folder, _STAGED_METADATA_FILE)
        return None

    def superseded(self) -> list[Folder]:
        """Return the directories of all versions older than the current one."""
        return list(
            dropwhile(
                lambda folder: not folder.has(_COMMITTED_METADATA_FILE),
                self._newest_first(),
            )
        )[1:]

    def stage(self, schema: StructType, df: DataFrame | None = None) -> TableVersion:
        """Write the next version without committing it. The version is empty if ``df`` is omitted."""
        folder = self._numbered(max(self._numbers(), default=0) + 1)
        if df is not None:
            df.write.parquet(folder.uri, compression="zstd")
        version = TableVersion(folder, schema.toNullable())
        folder.write_note(_STAGED_METADATA_FILE, version.schema.json())
        return version

    def _numbers(self) -> list[int]:
        return [
            int(entry[1:])
            for entry in self._folder.names()
            if _VERSION_PATTERN.fullmatch(entry)
        ]

    def _numbered(self, version_number: int) -> Folder:
        return self._folder / f"v{version_number:06d}"

    def _newest_first(self) -> list[Folder]:
        return [
            self._numbered(version_number)
            for version_number in sorted(self._numbers(), reverse=True)
        ]


def _read_version(folder: Folder, metadata_file: str) -> TableVersion:
    return TableVersion(
        folder, StructType.fromJson(json.loads(folder.read_note(metadata_file)))
    )
