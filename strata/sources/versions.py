"""Tables replaced as a whole, in versions.

Each write goes to a folder of its own, which counts once Spark has marked it
complete.  Readers take the newest complete version, so they never see a table
half written, and a writer that dies leaves the last good version in place.
Versions are written by one job at a time.  Older ones stay, since readers may
still be at them; a :class:`VersionWriter`, which writes many, removes its own.

A table can also be stored in parts.  An update then holds only the parts that
changed, and readers take the newest complete one of each part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _folder(spark: SparkSession, path: str) -> tuple:
    """Hadoop's path class, the path, and the file system it lies in."""
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    folder = new_path(path)
    return new_path, folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def _written(spark: SparkSession, store: str) -> list[tuple[int, str, bool]]:
    """Number, folder name and completeness of each version and update in the store, in order."""
    new_path, folder, files = _folder(spark, store)
    if not files.exists(folder):
        return []
    paths = [status.getPath() for status in files.listStatus(folder)]
    return sorted(
        (int(path.getName().partition("=")[2]), path.getName(), files.exists(new_path(path, "_SUCCESS")))
        for path in paths
        if path.getName().startswith(("version=", "update="))
    )


def _next(spark: SparkSession, store: str) -> int:
    return max((number for number, _, _ in _written(spark, store)), default=0) + 1


def _write(df: DataFrame, path: str, by: str | None) -> str:
    # A part with many rows is written by several tasks.
    writer = df.hint("rebalance", by).write.partitionBy(by) if by else df.write
    writer.mode("errorifexists").parquet(path)
    return path


def write_version(df: DataFrame, store: str, by: str | None = None) -> str:
    """Write ``df`` as the next version of the whole table in ``store`` and return its path.

    With ``by``, the table is stored in parts, one for each value of that column.
    """
    return _write(df, f"{store}/version={_next(df.sparkSession, store)}", by)


def write_update(df: DataFrame, store: str, by: str, value: str | None = None) -> str:
    """Write new versions of some parts of a table: of those that ``df`` has rows for.

    With ``value``, ``df`` is that one part, without the column ``by``, and may be empty.
    """
    path = f"{store}/update={_next(df.sparkSession, store)}"
    return _write(df, path, by) if value is None else _write(df, f"{path}/{by}={value}", None)


class VersionWriter:
    """Writes one version after another and removes those of its own that are ``keep`` or more versions old."""

    def __init__(self, store: str, keep: int = 5) -> None:
        self.store, self.keep, self.written = store, keep, []

    def write(self, df: DataFrame) -> None:
        self.written.append(write_version(df, self.store))
        while len(self.written) > self.keep:
            _, folder, files = _folder(df.sparkSession, self.written.pop(0))
            files.delete(folder, True)


def newest_version(spark: SparkSession, store: str) -> str | None:
    """Path of the newest complete version, or None if there is none yet."""
    complete = [name for _, name, done in _written(spark, store) if done and name.startswith("version=")]
    return f"{store}/{complete[-1]}" if complete else None


def newest_parts(spark: SparkSession, store: str, by: str) -> dict[str, str]:
    """For each value of ``by``, the path of the newest complete version of its part."""
    newest = {}
    for _, name, done in _written(spark, store):
        if done and name.startswith("version="):
            newest = {}
        new_path, folder, files = _folder(spark, f"{store}/{name}")
        for path in (status.getPath() for status in files.listStatus(folder)):
            if path.getName().startswith(f"{by}=") and (done or files.exists(new_path(path, "_SUCCESS"))):
                newest[path.getName().removeprefix(f"{by}=")] = f"{store}/{name}/{path.getName()}"
    return newest
