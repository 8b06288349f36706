"""Questions to the file system that holds a path, and tables that are replaced by new versions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

#: Write options for many small files.  In a local or mounted folder Hadoop otherwise adds a checksum file to
#: every file, and starts a process to set its mode.  Other stores are not affected.
MANY_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
#: Moves that wait for the file system at the same time.
MOVES = 16


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    place, system = _file_system(spark, path)
    return system.exists(place) and system.getFileStatus(place).isDirectory()


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match the glob ``pattern``."""
    place, system = _file_system(spark, pattern)
    return [found.getPath().toString() for found in system.globStatus(place) or []]


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches the glob ``pattern``."""
    place, system = _file_system(spark, pattern)
    return bool(system.globStatus(place))


def qualified(spark: SparkSession, path: str) -> str:
    """The full form of ``path``, as it begins the paths of the files below it."""
    place, system = _file_system(spark, path)
    return system.makeQualified(place).toString().rstrip("/")


def for_each(found: Iterable, move: Callable) -> None:
    """Call ``move`` for every one of ``found``, several at a time; the first error is raised."""
    with ThreadPoolExecutor(MOVES) as pool:
        for _ in pool.map(move, found):
            pass


def place_folders(spark: SparkSession, staged: str, root: str, names: list[str | None], resume: bool = False) -> None:
    """Move the partition folders of a finished write from ``staged`` to ``root``.

    ``names`` gives the new name of each partition column, or None where the folder shall be
    called by its value only.  Each folder arrives whole or not at all.  One that is there already
    is an error, or stays as it is with ``resume``, for runs that repeat an interrupted one.
    """
    pattern, system = _file_system(spark, "/".join([staged, *["*=*"] * len(names)]))

    def place(found) -> None:
        source = found.getPath()
        values = [folder.split("=", 1)[1] for folder in source.toString().split("/")[-len(names):]]
        folders = [unquote(value) if name is None else f"{name}={value}" for name, value in zip(names, values)]
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([root, *folders]))
        if system.exists(target):
            if not resume:
                raise FileExistsError(f"{target} holds earlier rows")
            return
        system.mkdirs(target.getParent())
        if not system.rename(source, target):
            raise OSError(f"could not move {source} to {target}")

    for_each(system.globStatus(pattern) or [], place)


def discard(spark: SparkSession, made: str) -> None:
    """Remove a folder that the calling job made for its own use."""
    place, system = _file_system(spark, made)
    system.delete(place, True)


def _latest_version(spark: SparkSession, table: str) -> int:
    place, system = _file_system(spark, f"{table.rstrip('/')}/version=*/_SUCCESS")
    return max((int(found.getPath().getParent().getName().split("=")[1]) for found in system.globStatus(place) or []), default=0)


def read_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of ``table``; None before the first."""
    latest = _latest_version(spark, table)
    return spark.read.parquet(f"{table.rstrip('/')}/version={latest}") if latest else None


def write_version(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the next version of ``table``; readers see it once it is complete."""
    path = f"{table.rstrip('/')}/version={_latest_version(df.sparkSession, table) + 1}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
