"""The job store: Parquet segments listed by versioned manifests.

Parquet alone cannot append or rewrite a table atomically, so a store is a
folder whose ``_manifest/`` holds one small JSON file per version naming the
Parquet segments that make up the table (and the runs already merged).  A
writer first writes its new segment, then publishes the next manifest with
an exclusive create-and-rename on the Hadoop FileSystem; readers always read
the newest manifest, so they see the store either before or after a commit,
never half of one.  A run is merged at most once: its id is in the manifest.

The first manifest may point at an existing, read-only table (a seed), so a
store can start from a table it does not own without copying it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORE_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("hash", T.StringType()),
    T.StructField("published", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]


class CommitConflict(RuntimeError):
    """Another writer published the same store version first."""


class JobStore:
    """A job store rooted at ``root`` (any Hadoop FileSystem path)."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._jvm = jvm
        if self.version() is None:
            segments = [seed] if seed else []
            self._publish(0, {"segments": segments, "runs": []})

    # manifest handling -------------------------------------------------
    def _manifest_dir(self):
        return self._Path(self.root + "/_manifest")

    def version(self) -> int | None:
        d = self._manifest_dir()
        if not self._fs.exists(d):
            return None
        versions = [
            int(st.getPath().getName()[:-5])
            for st in self._fs.listStatus(d)
            if st.getPath().getName().endswith(".json")
        ]
        return max(versions) if versions else None

    def manifest(self, version: int | None = None) -> dict:
        v = self.version() if version is None else version
        stream = self._fs.open(self._Path(f"{self.root}/_manifest/{v:012d}.json"))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def _publish(self, version: int, manifest: dict) -> None:
        self._fs.mkdirs(self._manifest_dir())
        tmp = self._Path(f"{self.root}/_manifest/.tmp-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(manifest, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        final = self._Path(f"{self.root}/_manifest/{version:012d}.json")
        if not self._fs.rename(tmp, final):
            self._fs.delete(tmp, False)
            raise CommitConflict(f"store version {version} already exists")

    # reading and writing ---------------------------------------------
    def read(self) -> DataFrame:
        segments = self.manifest()["segments"]
        if not segments:
            return self.spark.createDataFrame([], STORE_SCHEMA)
        df = self.spark.read.parquet(*segments)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in STORE_SCHEMA.fields])

    def merged_runs(self) -> set:
        return set(self.manifest()["runs"])

    def _write_segment(self, rows: DataFrame) -> str:
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        rows.select(*STORE_COLUMNS).write.parquet(path)
        return path

    def append(self, rows: DataFrame, run_id=None, run_ids=None) -> bool:
        """Add ``rows`` as one new segment; False if the run(s) were already merged."""
        version = self.version()
        current = self.manifest(version)
        new_runs = list(run_ids or []) + ([run_id] if run_id is not None else [])
        if not set(new_runs).isdisjoint(current["runs"]):
            return False
        segment = self._write_segment(rows)
        runs = current["runs"] + new_runs
        self._publish(version + 1, {"segments": current["segments"] + [segment], "runs": runs})
        return True

    def rewrite(self, rows: DataFrame) -> None:
        """Replace the whole store by ``rows`` in one commit."""
        version = self.version()
        current = self.manifest(version)
        segment = self._write_segment(rows)
        self._publish(version + 1, {"segments": [segment], "runs": current["runs"]})
