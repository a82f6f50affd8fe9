"""Stored tables of which single parts are replaced.

Rows lie in parts by a hash of their key.  An update writes the parts it changes
and then publishes a list of the folders that now make up the table, in one
step, so readers see all of an update or nothing, and untouched parts are not
written again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.files import _fs, numbered_folders, write_snapshot

PARTS = 64
# Versions for which replaced folders stay readable.
KEPT_VERSIONS = 2


class PartedTable:
    """A table under ``root`` with the columns of ``schema``, cut by ``key``.

    ``parts`` must stay the same for as long as the table exists.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: Sequence[str], parts: int = PARTS) -> None:
        self._spark, self._root, self._schema, self._key, self._parts = spark, root.rstrip("/"), schema, list(key), parts
        # Folders of parts that this object wrote, and those replaced since, by version.
        self._written: set[str] = set()
        self._replaced: list[tuple[int, str]] = []

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self._key), F.lit(self._parts)).cast("int")

    def _versions(self) -> list[int]:
        return numbered_folders(self._spark, self._root, "snapshot")

    def _folders(self, before: int | None = None) -> dict[int, str]:
        """Folder of each part, at most one per part, in the newest version (below ``before``)."""
        versions = [v for v in self._versions() if before is None or v < before]
        if not versions:
            return {}
        listed = self._spark.read.schema("part int, folder string").parquet(f"{self._root}/snapshot={versions[-1]}")
        return {r["part"]: r["folder"] for r in listed.collect()}

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts in which the keys of ``rows`` lie."""
        return sorted(r[0] for r in rows.select(self._part().alias("part")).distinct().collect())

    def read(self, parts: Sequence[int] | None = None, before: int | None = None) -> DataFrame:
        """The current rows, or those of some parts, or as of an earlier version."""
        folders = self._folders(before)
        wanted = [folder for part, folder in sorted(folders.items()) if parts is None or part in parts]
        if not wanted:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*wanted)

    def replace(self, rows: DataFrame, parts: Sequence[int] | None, version: int) -> bool:
        """Publishes ``version``, in which ``rows`` make up the given parts (by
        default all); False if it exists, so a repeated update changes nothing."""
        if version in self._versions():
            return False
        folder = f"{self._root}/data/{version}-{uuid.uuid4().hex}"
        (rows.select(*self._columns()).withColumn("_part", self._part()).repartition("_part")
         .write.partitionBy("_part").parquet(folder))
        fs, path = _fs(self._spark, folder)
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        new = {int(n.split("=")[1]): f"{folder}/{n}" for n in names if n.startswith("_part=")}
        old = self._folders(version)
        kept = {} if parts is None else {p: f for p, f in old.items() if p not in parts}
        listed = self._spark.createDataFrame(sorted((kept | new).items()), "part int, folder string").coalesce(1)
        published = write_snapshot(listed, self._root, version)
        self._written.update(new.values())
        self._replaced += [(version, f) for p, f in old.items() if p not in kept]
        self._drop_old(version)
        return published

    def _columns(self) -> list[str]:
        return self._spark.createDataFrame([], self._schema).columns

    def _drop_old(self, version: int) -> None:
        """Deletes folders that this object wrote and replaced some versions ago."""
        for at, folder in list(self._replaced):
            if at <= version - KEPT_VERSIONS:
                self._replaced.remove((at, folder))
                if folder in self._written:
                    self._written.remove(folder)
                    fs, path = _fs(self._spark, folder)
                    fs.delete(path, True)
