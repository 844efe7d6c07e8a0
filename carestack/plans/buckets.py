"""Tables in hash buckets, so that an upsert rewrites only what it changes.

Layout of a table's folder::

    data/<write>/bucket=<k>/   rows whose key hashes to bucket k
    versions/v<n>.json         which write holds the current files of each bucket

A merge reads the buckets that its keys fall into, writes them anew under a
name of its own and adds a version that points there and, for all other buckets,
to the files that were current before. Files are never changed, so a reader that
opened a version keeps it whole. A merge that breaks off leaves files that no
version names; rerunning it is safe.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "bucket"


class BucketedTable:
    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int):
        self.spark, self.root, self.key = spark, root, key
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.buckets = (self.version() or {}).get("buckets", buckets)

    def _names(self, folder: str) -> list[str]:
        path = self._path(f"{self.root}/{folder}")
        return sorted(s.getPath().getName() for s in self._fs.listStatus(path)) if self._fs.exists(path) else []

    def versions(self) -> list[str]:
        return [n for n in self._names("versions") if n.endswith(".json")]

    def version(self) -> dict | None:
        """The newest version: its schema, number of buckets and their files."""
        names = self.versions()
        if not names:
            return None
        stream = self._fs.open(self._path(f"{self.root}/versions/{names[-1]}"))
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def bucket_of(self, key: str | Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, keys: DataFrame) -> list[int]:
        """The buckets that a column of keys falls into; at most all of them."""
        return sorted(r[0] for r in keys.select(self.bucket_of(keys.columns[0])).distinct().collect())

    def read(self, only: Iterable[int] | None = None) -> DataFrame | None:
        """The current rows, of all buckets or of some. None before the first write."""
        version = self.version()
        if version is None:
            return None
        schema = T.StructType.fromJson(version["schema"])
        wanted = version["files"] if only is None else {k: v for k in map(str, only) if (v := version["files"].get(k))}
        paths = [f"{self.root}/data/{write}/{BUCKET}={k}" for k, write in wanted.items()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, rows: DataFrame, only: Iterable[int] | None = None) -> None:
        """Makes ``rows`` the content of the table, or of the buckets ``only``."""
        before, write = self.version(), uuid.uuid4().hex
        target = f"{self.root}/data/{write}"
        rows.withColumn(BUCKET, self.bucket_of(self.key)).repartition(BUCKET).write.partitionBy(BUCKET).parquet(target)
        files = {} if only is None else {k: v for k, v in before["files"].items() if int(k) not in set(only)}
        files |= {n.split("=")[1]: write for n in self._names(f"data/{write}") if n.startswith(f"{BUCKET}=")}
        self._publish({"schema": rows.schema.jsonValue(), "buckets": self.buckets, "files": files})

    def _publish(self, version: dict) -> None:
        """Adds a version. The rename makes it visible at once, and fails if
        another writer was faster."""
        names = self.versions()
        number = int(names[-1][1:-5]) + 1 if names else 1
        draft = self._path(f"{self.root}/drafts/{uuid.uuid4().hex}.json")
        stream = self._fs.create(draft)
        stream.write(bytearray(json.dumps(version).encode()))
        stream.close()
        self._fs.mkdirs(self._path(f"{self.root}/versions"))
        target = self._path(f"{self.root}/versions/v{number:09d}.json")
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            raise RuntimeError(f"another job has written {self.root}; run the merge again")
