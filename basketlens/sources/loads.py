"""Append-only tables: every write is a new load, and newer loads supersede older ones.

Layout under the table folder::

    volume=0/load=0000000001/<column>=<value>/part-*.parquet
    volume=0/load=0000000002/<column>=<value>/...      _COMMITTED, and _RESET for a reset load

A load is visible once its ``_COMMITTED`` marker exists. For each value of the
partition column, the newest committed load that holds it wins; a reset load
hides every load before it. A load may be one part of its values (``_PART-<name>``):
parts add up, a newer load of the same part replaces it, and a load without a part
replaces them all. Tables derived from a load lie in it, ``load=<n>/table=<name>/``, and
become visible with it. Nothing is ever deleted or rewritten, so a failed or
repeated write leaves earlier data intact, a reload of the same value simply
supersedes it, and readers always see whole loads.

After ``merge_after`` loads the table goes on in a new volume, ``volume=<n>``. Values
in several parts are written there as one, and a small list names the folders of all others. So a
reader lists one volume, and reads one folder per value besides the parts since. A merge that is
stopped leaves no committed volume and changes nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITTED = "_COMMITTED"
RESET = "_RESET"
PART = "_PART-"
VOLUME = "volume="
MERGE_AFTER = 64
#: A value with more than this share of all rows fills files in every task that reads it.
LARGE_SHARE = 0.1
#: What a new volume takes over: the folder of a value, or with ``step`` the last merged part of a writer.
CARRIED = "value string, part string, path string, step bigint"


class FileSystem:
    """Listing and marker files through Hadoop's FileSystem, so any shared store works."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def children(self, path: str) -> list[str]:
        """Names of the sub-folders of ``path``, sorted; none when it does not exist."""
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def glob(self, pattern: str) -> list[str]:
        """Full paths matching a glob pattern (one listing call), sorted."""
        p, fs = self._path(pattern)
        found = fs.globStatus(p)
        return sorted(str(s.getPath().toString()) for s in found) if found is not None else []

    def touch(self, path: str) -> None:
        p, fs = self._path(path)
        fs.create(p, False).close()

    def mkdirs(self, path: str) -> None:
        p, fs = self._path(path)
        fs.mkdirs(p)


class MergedMeanwhileError(RuntimeError):
    """The table went on in a new volume while a load was written; the load has to be written again."""


def large_values(sizes: dict[str | None, int]) -> list[str]:
    """The values to write as ``large`` in a load of so many rows each."""
    return [value for value, size in sizes.items() if value is not None and size > LARGE_SHARE * sum(sizes.values())]


def _writer_and_step(part: str) -> tuple[str, int]:
    """A part named 'x-7' is step 7 of writer 'x'."""
    writer, step = re.fullmatch(r"(.*?)(?:-(\d+))?", part).groups()
    return writer, int(step or 0)


class LoadLog:
    """An append-only table partitioned by one string column."""

    def __init__(self, spark: SparkSession, path: str, column: str, schema: T.StructType,
                 merge_after: int = MERGE_AFTER):
        self.spark = spark
        self.path = path.rstrip("/")
        self.column = column
        self.schema = schema
        self.merge_after = merge_after
        self.fs = FileSystem(spark)

    def _volume(self) -> str:
        """The folder that holds the newest loads."""
        volumes = [int(p.split("/")[-2][len(VOLUME):]) for p in self.fs.glob(f"{self.path}/{VOLUME}*/{COMMITTED}")]
        return f"{self.path}/{VOLUME}{max(volumes, default=0)}"

    def _last_volume(self) -> int:
        """The number of the newest volume, whether or not its merge was finished."""
        return max((int(name[len(VOLUME):]) for name in self.fs.children(self.path) if name.startswith(VOLUME)), default=0)

    def _carried(self, volume: str) -> list:
        return [] if volume.endswith(f"/{VOLUME}0") else self.spark.read.schema(CARRIED).parquet(f"{volume}/carried").collect()

    def _last_load(self, volume: str) -> int:
        return max((int(name[5:]) for name in self.fs.children(volume) if re.fullmatch(r"load=\d+", name)), default=0)

    def position(self) -> str:
        """Changes with every load."""
        volume = self._volume()
        return f"{volume.split('=')[-1]}.{self._last_load(volume)}"

    def append(self, df: DataFrame, values: list[str] | None = None, reset: bool = False,
               part: str | None = None,
               derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
               large: list[str] | None = None) -> str:
        """Write ``df`` as a new load; returns its folder.

        ``values`` lists the partition values this load stands for, so that a
        value whose rows are all gone still supersedes its earlier loads.
        ``derived`` names tables to compute from the rows as stored. A part that has
        been merged already is a repeat and is left out. Rows of the ``large`` values are
        written by the tasks that read them, without a shuffle or a sort; ``df`` is read once
        for each of these and, unless all ``values`` are large, once for the others.
        """
        newest, volume = self._last_volume(), self._volume()
        if part is not None:
            writer, step = _writer_and_step(part)
            if any(c.part == writer and c.step is not None and c.step >= step for c in self._carried(volume)):
                return volume
        number = self._last_load(volume) + 1
        folder = f"{volume}/load={number:010d}"
        self._write(folder, df, values, derived, large)
        if part is not None:
            self.fs.touch(f"{folder}/{PART}{part}")
        if reset:
            self.fs.touch(f"{folder}/{RESET}")
        self.fs.touch(f"{folder}/{COMMITTED}")
        if self._last_volume() != newest:
            raise MergedMeanwhileError(f"{self.path} was merged while {folder} was written; write it again")
        if number >= self.merge_after:
            self.merge(derived)
        return folder

    def merge(self, derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
        """Go on in a new volume in which every value lies in one folder."""
        old, volume = self._volume(), f"{self.path}/{VOLUME}{self._last_volume() + 1}"
        # From here on, a load that is being written to the old volume fails rather than get lost.
        self.fs.mkdirs(volume)
        current, steps = self._current(old)
        several = {value: list(parts.values()) for value, parts in current.items() if len(parts) > 1}
        if several:
            rows = self._read([p for paths in several.values() for p in paths], self.schema)
            self._write(f"{volume}/load=0000000001", rows, [v.split("=", 1)[1] for v in several], derived)
            self.fs.touch(f"{volume}/load=0000000001/{COMMITTED}")
        carried = [(value, part, path, None) for value, parts in current.items() if value not in several
                   for part, path in parts.items()] + [(None, writer, None, step) for writer, step in steps.items()]
        self.spark.createDataFrame(carried, CARRIED).coalesce(1).write.parquet(f"{volume}/carried")
        self.fs.touch(f"{volume}/{COMMITTED}")

    def _shares(self, rows: DataFrame, values: list[str] | None,
                large: list[str] | None) -> tuple[list[DataFrame], list[DataFrame]]:
        """The rows of each large value, and all others where there can be any.

        Spark sorts the rows of a task by the partition column before it writes them, and so holds them
        all, unless the column is a constant. That is what a large value becomes here.
        """
        column = F.col(self.column)
        large = [value for value in dict.fromkeys(large or []) if value]  # empty text is stored as null
        alone = [rows.where(column == value).withColumn(self.column, F.lit(value)) for value in large]
        if not large:
            return [], [rows]
        others = rows.where(~F.coalesce(column.isin(large), F.lit(False)))
        return alone, [] if set(values or [None]) <= set(large) else [others]

    def _write_shares(self, folder: str, shares: list[DataFrame]) -> None:
        for k, share in enumerate(shares):
            share.write.mode("append" if k else "errorifexists").partitionBy(self.column).parquet(folder)

    def _write(self, folder: str, df: DataFrame, values: list[str] | None,
               derived: dict[str, Callable[[DataFrame], DataFrame]] | None, large: list[str] | None = None) -> None:
        alone, others = self._shares(df.select(*self.schema.fieldNames()), values, large)
        # Rebalanced by value: one file for a small one, several tasks for a large one.
        self._write_shares(folder, [*alone, *(rows.hint("rebalance", self.column) for rows in others)])
        for value in values or []:
            self.fs.mkdirs(f"{folder}/{self.column}={value}")
        stored = self.spark.read.schema(self.schema).option("basePath", folder).parquet(folder) if derived else None
        for table, derive in (derived or {}).items():
            alone, others = self._shares(stored, values, large)
            self._write_shares(f"{folder}/table={table}", [derive(rows) for rows in [*alone, *others]])
            for value in self.fs.children(folder):
                if value.startswith(f"{self.column}="):
                    self.fs.mkdirs(f"{folder}/table={table}/{value}")

    @staticmethod
    def _load_number(path: str) -> int | None:
        """The number of the load that a path one level below its folder belongs to."""
        name = path.rstrip("/").split("/")[-2]
        return int(name[5:]) if name.startswith("load=") and name[5:].isdigit() else None

    def _current(self, volume: str) -> tuple[dict[str, dict[str | None, str]], dict[str, int]]:
        """The folders that make up each value now, by part, and the last step of every writer of parts."""
        current: dict[str, dict[str | None, str]] = {}
        steps: dict[str, int] = {}
        for c in self._carried(volume):
            if c.step is None:
                current.setdefault(c.value, {})[c.part] = c.path
            else:
                steps[c.part] = c.step
        committed = {self._load_number(p) for p in self.fs.glob(f"{volume}/load=*/{COMMITTED}")} - {None}
        start = max((n for n in map(self._load_number, self.fs.glob(f"{volume}/load=*/{RESET}")) if n in committed),
                    default=0)
        if start:
            current = {}
        parts = {self._load_number(p): p.rstrip("/").split("/")[-1][len(PART):]
                 for p in self.fs.glob(f"{volume}/load=*/{PART}*")}
        for n in committed & parts.keys():
            writer, step = _writer_and_step(parts[n])
            steps[writer] = max(step, steps.get(writer, 0))
        found = sorted((self._load_number(p) or 0, p) for p in self.fs.glob(f"{volume}/load=*/{self.column}=*"))
        for n, p in found:
            if n in committed and n >= start:
                value = p.rstrip("/").split("/")[-1]
                if n in parts:
                    current.setdefault(value, {})[parts[n]] = p
                else:
                    current[value] = {None: p}
        return current, steps

    def current_paths(self, table: str = "") -> list[str]:
        """The partition folders that make up the table (or a derived one) now.

        A handful of listings in all, each of one volume at most.
        """
        current, _ = self._current(self._volume())
        paths = [p for value in sorted(current) for p in current[value].values()]
        return [re.sub(r"/(?=[^/]*$)", f"/table={table}/", p.rstrip("/")) for p in paths] if table else paths

    def _read(self, paths: list[str], schema: T.StructType) -> DataFrame:
        return (self.spark.read.schema(schema).option("basePath", self.path)
                .parquet(*paths).select(*schema.fieldNames()))

    def read(self, table: str = "", schema: T.StructType | None = None) -> DataFrame:
        """The table as it stands, or one derived from it, whose ``schema`` is then given."""
        schema, paths = schema or self.schema, self.current_paths(table)
        return self._read(paths, schema) if paths else self.spark.createDataFrame([], schema)
