"""A set of Parquet tables that are committed atomically in a versioned output folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.errors import MissingInputError
from tillbook.toolkit.folders import Folder, get_current_version

MANIFEST_PATH = "tables/manifest.json"
BUCKET_COLUMN = "shelf"


class TableSet:
    """The tables of one version, with a manifest listing each table's folders (parts).

    Parts are immutable, and a version may reference parts from earlier versions. An append
    therefore writes only the new rows, and all tables update atomically when the version commits.
    """

    def __init__(self, version: Folder, parts: dict[str, list[str]] | None = None):
        self.version = version
        self.parts = parts or {}

    @classmethod
    def committed_in(cls, version: Folder) -> TableSet:
        manifest = version.read_json(MANIFEST_PATH)
        if manifest is None:
            raise MissingInputError(f"{version.path} holds no tables")
        return cls(version, manifest["parts"])

    @classmethod
    def continued_in(
        cls, new_version: Folder, current_version: Folder | None
    ) -> TableSet:
        """Initialize an uncommitted version from the tables of ``current_version``, if any."""
        return cls(
            new_version,
            cls.committed_in(current_version).parts if current_version else None,
        )

    def __contains__(self, name: str) -> bool:
        return name in self.parts

    def paths(self, name: str) -> list[str]:
        root = self.version.parent
        return [(root / part).path for part in self.parts[name]]

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        return self._read(self.paths(name), schema)

    def read_shelves(self, name: str, buckets: Iterable[int]) -> DataFrame:
        """Read the given buckets of a table, plus any rows that were appended without a bucket."""
        bucket_glob = f"{BUCKET_COLUMN}={{{','.join(map(str, buckets))}}}"
        parts = [Folder(self.version.spark, path) for path in self.paths(name)]
        matching_paths = [
            (part / bucket_glob).path for part in parts if part.has_match(bucket_glob)
        ]
        matching_paths += [part.path for part in parts if part.has_match("part-*")]
        return self._read(matching_paths, self._read([parts[-1].path]).schema)

    def _read(
        self, paths: list[str], schema: StructType | str | None = None
    ) -> DataFrame:
        reader = self.version.spark.read.option("recursiveFileLookup", True)
        return (reader if schema is None else reader.schema(schema)).parquet(*paths)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return the new rows read back from storage.

        If present, ``BUCKET_COLUMN`` partitions the output and is not stored in the data files.
        """
        parts = self.parts.get(name, [])
        part = f"tables/{name}/load-{len(parts)}"
        folder = self.version / part
        data_df = df.drop(BUCKET_COLUMN)
        if BUCKET_COLUMN in df.columns:
            df.write.partitionBy(BUCKET_COLUMN).parquet(folder.path)
            if not folder.has_match(f"{BUCKET_COLUMN}=*"):
                # Write an empty file so that the schema can be inferred even with no rows.
                data_df.limit(0).write.mode("append").parquet(folder.path)
        else:
            df.write.parquet(folder.path)
        self.parts[name] = [*parts, f"{self.version.name}/{part}"]
        return self._read([folder.path], data_df.schema)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the contents of a table with ``df``."""
        self.parts.pop(name, None)
        return self.append(name, df)

    def merge_newest(
        self, name: str, num_parts: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact a table's last ``num_parts`` parts into one, applying ``transform`` to them."""
        df = self._read(self.paths(name)[-num_parts:])
        self.parts[name] = self.parts[name][:-num_parts]
        self.append(name, transform(df))

    def write_manifest(self, **metadata: Any) -> None:
        self.version.write_json(
            MANIFEST_PATH, {**metadata, "parts": dict(sorted(self.parts.items()))}
        )


def list_obsolete_versions(spark: SparkSession, output: str) -> list[str]:
    """List version folders the current version does not reference, for a retention job to expire.

    They are never deleted automatically, since a reader that started earlier may still use them.
    """
    current_version = get_current_version(spark, output)
    parts_by_table = (
        TableSet.committed_in(current_version).parts
        if (current_version / MANIFEST_PATH).exists()
        else {}
    )
    referenced_versions = {current_version.name} | {
        part.split("/")[0] for parts in parts_by_table.values() for part in parts
    }
    return [
        version.path
        for version in current_version.parent.versions()
        if version.number <= current_version.number
        and version.name not in referenced_versions
    ]
