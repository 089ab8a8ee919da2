"""Tables kept as numbered versions whose parts change together.

Every write goes to a folder of its own, and its parts count only once the
folder holds a ``_SUCCESS`` marker, which is created last. So readers see all
parts of a version or none, and a write that stopped halfway leaves the table as
it was. A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """(number, folder) of every committed version, oldest first."""
    jvm, path, fs = _fs(spark, folder)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version-") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append((int(name.split("-")[1]), f"{folder}/{name}"))
    return sorted(out)


def _holding(spark: SparkSession, folder: str, part: str) -> list[str]:
    """The part's folder in every committed version that has it, oldest first."""
    jvm, _, fs = _fs(spark, folder)
    paths = [f"{version}/{part}" for _, version in versions(spark, folder)]
    return [path for path in paths if fs.exists(jvm.org.apache.hadoop.fs.Path(path))]


def read_latest(spark: SparkSession, folder: str, part: str) -> DataFrame | None:
    """A part as the newest version that has it holds it, or None."""
    found = _holding(spark, folder, part)
    return spark.read.parquet(found[-1]) if found else None


def read_all(spark: SparkSession, folder: str, part: str) -> DataFrame | None:
    """The rows that all versions together have in a part, or None."""
    found = _holding(spark, folder, part)
    return spark.read.parquet(*found) if found else None


Part = DataFrame | Callable[[str], DataFrame]
COMPRESSION = "zstd"  # takes less disk than Spark's default


def _write_next(spark: SparkSession, folder: str, parts: dict[str, Part]) -> tuple[int, str]:
    found = versions(spark, folder)
    number = found[-1][0] + 1 if found else 1
    target = f"{folder}/version-{number}-{uuid.uuid4().hex[:12]}"
    jvm, path, fs = _fs(spark, target)
    try:
        for name, rows in parts.items():
            (rows(target) if callable(rows) else rows).write.parquet(f"{target}/{name}", compression=COMPRESSION)
        fs.create(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"), False).close()
    except BaseException:
        fs.delete(path, True)
        raise
    return number, target


def write_next(spark: SparkSession, folder: str, parts: dict[str, Part]) -> int:
    """Write all parts of the next version, commit them at once and return its number.

    A part may be a function of the version's folder, to derive it from the parts
    written before it. If a part fails, what was written of the version is removed.
    """
    return _write_next(spark, folder, parts)[0]


class Retention:
    """Keeps a part of only the newest versions that one run of a job writes.

    Other parts of the older versions stay, such as the ids of applied records.
    Versions that the run did not write itself are never touched.
    """

    def __init__(self, spark: SparkSession, part: str, keep: int):
        if keep < 1:
            raise ValueError("at least the newest version must stay readable")
        self.spark, self.part, self.keep, self.written = spark, part, keep, []

    def write_next(self, folder: str, parts: dict[str, Part]) -> int:
        """Write the next version, then drop the part of the oldest one beyond ``keep``."""
        number, target = _write_next(self.spark, folder, parts)
        self.written.append(target)
        while len(self.written) > self.keep:
            _, path, fs = _fs(self.spark, f"{self.written.pop(0)}/{self.part}")
            fs.delete(path, True)
        return number
