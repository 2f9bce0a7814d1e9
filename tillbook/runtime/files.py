"""Parquet reads from literal paths, and basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from typing import Any
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Location:
    """A file or folder path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def qualified(self) -> str:
        """Return the fully qualified path, comparable with the output of `normalize_path`."""
        fs, path = self.resolve()
        return normalize_path(fs.makeQualified(path).toUri().toString())

    def make_folder(self) -> None:
        fs, path = self.resolve()
        fs.mkdirs(path)

    def subfolders(self, prefix: str) -> list[str]:
        """List the sorted names of entries that start with `prefix`, such as a table's partition folders."""
        fs, path = self.resolve()
        names = (entry.getPath().getName() for entry in fs.listStatus(path))
        return sorted(name for name in names if name.startswith(prefix))

    def read_text(self) -> str:
        fs, path = self.resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically so readers never see a partial write. The file must not already exist."""
        temp_file = Location(self._spark, f"{self._text}.{uuid4().hex}.draft")
        fs, path = temp_file.resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder. Raises `FileExistsError` rather than overwriting an existing target."""
        fs, path = self.resolve()
        if target.exists():
            raise FileExistsError(str(target))
        if not fs.rename(path, target.resolve()[1]):
            raise (
                FileExistsError(str(target))
                if target.exists()
                else OSError(f"cannot move {self} to {target}")
            )

    def resolve(self) -> tuple[Any, Any]:
        """Return the Hadoop `FileSystem` and `Path` for this location."""
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet from `paths`, or return an empty DataFrame if none are given. Missing columns are read as null."""
    if not paths:
        row_type = f"struct<{schema}>" if isinstance(schema, str) else schema
        return (
            spark.range(0)
            .select(F.lit(None).cast(row_type).alias("row"))
            .select("row.*")
            .limit(0)
        )
    return spark.read.schema(schema).parquet(*map(literal_pattern, paths))


def get_root_paths(df: DataFrame) -> list[str]:
    """Return the root paths of the file sources that `df` reads, without listing their files."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    paths = []
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            roots = leaf.relation().location().rootPaths()
            paths += [
                normalize_path(roots.apply(index).toUri().toString())
                for index in range(roots.size())
            ]
    return paths


def normalize_path(uri: str) -> str:
    """Convert a file URI to a canonical, percent-decoded form, since Spark reports URIs in several formats."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


def literal_pattern(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
