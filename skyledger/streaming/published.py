"""A published table that is replaced as a whole.

Every version is a folder of its own, and the file ``CURRENT`` names the one that counts.  It is replaced in a single step
after a version is complete, so a reader sees either the old version or the new one.  Notes that belong to a version (such as
how far its input goes) stand in the same file.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "CURRENT"


class Published:
    """The table published in ``folder``.

    One writer may publish at a time.  Of the versions that this object has written, it keeps the current one and
    ``spare`` older ones for readers that still use them, and removes the rest; folders of other writers are left alone.
    """

    def __init__(self, spark: SparkSession, folder: str, spare: int = 1):
        self.spark, self.folder, self.spare = spark, folder.rstrip("/"), spare
        self._made: list[str] = []
        self._hadoop = spark._jvm.org.apache.hadoop
        self._files = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._hadoop.fs.Path(name)

    def _pointer(self) -> dict | None:
        path = self._path(f"{self.folder}/{POINTER}")
        if not self._files.exists(path):
            return None
        with_text = self._files.open(path)
        try:
            return json.loads(bytes(with_text.readAllBytes()).decode())
        finally:
            with_text.close()

    def note(self, name: str, default=None):
        """A note of the current version."""
        return (self._pointer() or {}).get("notes", {}).get(name, default)

    def read(self) -> DataFrame | None:
        """The current version; None before the first."""
        pointer = self._pointer()
        if pointer is None:
            return None
        return self.spark.read.schema(pointer["schema"]).parquet(f"{self.folder}/{pointer['version']}")

    def publish(self, table: DataFrame, **notes) -> None:
        """Write ``table`` as a new version and make it the current one.  It may be built from the version before."""
        version = f"version-{uuid.uuid4().hex}"
        table.write.parquet(f"{self.folder}/{version}")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
        waiting = self._path(f"{self.folder}/.{POINTER}-{version}")
        out = self._files.create(waiting, True)
        out.write(bytearray(json.dumps({"version": version, "schema": schema, "notes": notes}).encode()))
        out.close()
        overwrite = self.spark.sparkContext._gateway.new_array(self._hadoop.fs.Options.Rename, 1)
        overwrite[0] = self._hadoop.fs.Options.Rename.OVERWRITE
        context = self._hadoop.fs.FileContext.getFileContext(self._files.getUri(), self.spark._jsc.hadoopConfiguration())
        context.rename(waiting, self._path(f"{self.folder}/{POINTER}"), overwrite)
        self._made.append(version)
        while len(self._made) > 1 + self.spare:
            self._files.delete(self._path(f"{self.folder}/{self._made.pop(0)}"), True)
