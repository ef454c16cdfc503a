"""Versioned result storage with atomic commits.

Each write goes to a new subfolder of the output folder and is committed by writing a manifest last::

    <folder>/v0000000002-5f1c09ab/_manifest.json
    <folder>/v0000000002-5f1c09ab/result.parquet/part-...

Readers use the latest committed version. A rerun therefore replaces the result, an interrupted write leaves the
previous version readable, and a job can read the table it replaces. Data from earlier runs is never deleted.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwise.sources import files
from reelwise.threads import run_concurrently

log = logging.getLogger(__name__)

RESULT = "result"

# Reader and writer options per file format, chosen so that all values round-trip unchanged.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "nullValue": r"\N",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

_MANIFEST = "_manifest.json"
_VERSION_NAME = re.compile(r"v(\d{10})-[0-9a-f]{8}")


@dataclass
class Version:
    """A set of tables committed atomically, with metadata about the run that wrote them."""

    spark: SparkSession
    path: str
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The name of the version's subfolder."""
        return self.path.rpartition("/")[2]

    def write(
        self,
        name: str,
        table: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Write a table to this version and read it back."""
        self.tables[name] = {"format": file_format, "schema": table.schema.jsonValue()}
        writer = table.write.format(file_format).options(**FORMAT_OPTIONS[file_format])
        writer.partitionBy(*partition_by).save(self.location(name))
        return self.read(name)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write multiple Parquet tables concurrently."""
        return run_concurrently(
            self.spark,
            (partial(self.write, name, table) for name, table in tables.items()),
        )

    def read(self, name: str = RESULT) -> DataFrame:
        """Read a table from this version."""
        file_format = self.tables[name]["format"]
        reader = self.spark.read.format(file_format).options(
            **FORMAT_OPTIONS[file_format]
        )
        return reader.schema(self.schema(name)).load(self.location(name))

    def schema(self, name: str = RESULT) -> StructType:
        """Return the schema that a table was written with."""
        return StructType.fromJson(self.tables[name]["schema"])

    def location(self, name: str = RESULT) -> str:
        """Return the folder containing a table's data files."""
        return f"{self.path}/{name}.{self.tables[name]['format']}"


def _list_version_names(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, folder)
        if _VERSION_NAME.fullmatch(name)
    ]


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield the folder's next version and commit it on exit, unless the block raises."""
    names = _list_version_names(spark, folder)
    version_number = int(_VERSION_NAME.fullmatch(names[-1])[1]) + 1 if names else 1
    version = Version(spark, f"{folder}/v{version_number:010d}-{uuid.uuid4().hex[:8]}")
    yield version
    manifest = json.dumps({"notes": version.notes, "tables": version.tables}, indent=1)
    files.create_text(spark, f"{version.path}/{_MANIFEST}", manifest)
    log.info("Stored %s %s", version.path, version.notes)


def open_version(spark: SparkSession, path: str) -> Version:
    """Load the committed version at a path from its manifest."""
    return Version(
        spark, path, **json.loads(files.read_text(spark, f"{path}/{_MANIFEST}"))
    )


def iter_committed_versions(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield the committed versions, newest first."""
    for name in reversed(_list_version_names(spark, folder)):
        if files.exists(spark, f"{folder}/{name}/{_MANIFEST}"):
            yield open_version(spark, f"{folder}/{name}")


def find_latest_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest committed version, or None if there is none."""
    return next(iter_committed_versions(spark, folder), None)


def require_latest_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest committed version, or raise FileNotFoundError if there is none."""
    version = find_latest_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"Nothing has been stored in {folder}")
    return version


def read(spark: SparkSession, folder: str, name: str = RESULT) -> DataFrame:
    """Read a table from the folder's latest committed version."""
    return require_latest_version(spark, folder).read(name)


def publish(
    table: DataFrame, folder: str, file_format: str = "parquet", **notes
) -> Version:
    """Write and commit a table as a new version of the folder's result."""
    with new_version(table.sparkSession, folder) as version:
        version.write(RESULT, table, file_format=file_format)
        version.notes.update(notes)
    return version


def list_superseded_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of versions older than the latest committed one, for a retention policy to expire."""
    paths = [f"{folder}/{name}" for name in _list_version_names(spark, folder)]
    version = find_latest_version(spark, folder)
    return [path for path in paths if version and path < version.path]
