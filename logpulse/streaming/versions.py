"""Tables that can be replaced, extended and cleaned while others read them.

Every write goes to a new folder. A small manifest names the folders that make up
the table, and a new manifest takes effect in one rename, so readers see a version whole
or not at all. Notes kept in the manifest (up to where a job has got) change together with the data.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from logpulse.session import delete_dir, ensure_dir, list_dir, read_text, write_text


class VersionedTable:
    """One writer and any number of readers of the table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.replaced: list[str] = []
        self.made: set[str] = set()
        ensure_dir(spark, f"{self.root}/manifests")

    def manifest(self) -> dict:
        """The newest manifest: version, folders and notes."""
        names = [n for n in list_dir(self.spark, f"{self.root}/manifests") if n.endswith(".json")]
        return json.loads(read_text(self.spark, f"{self.root}/manifests/{max(names)}")) if names else {"version": 0, "folders": [], "notes": {}}

    def read(self) -> DataFrame:
        """The table as of now. The folders read stay in place until two more versions have replaced them."""
        folders = [f"{self.root}/{name}" for name in self.manifest()["folders"]]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def append(self, rows: DataFrame, **notes) -> None:
        """Add rows, and set notes."""
        self._publish(rows, self.manifest()["folders"], notes)

    def replace(self, rows: DataFrame, **notes) -> None:
        """Put rows in place of all others, and set notes. Folders that this object wrote are deleted once unused."""
        before = self.manifest()["folders"]
        self._publish(rows, [], notes)
        for name in self.replaced:
            delete_dir(self.spark, f"{self.root}/{name}")
        self.replaced = [name for name in before if name in self.made]

    def _publish(self, rows: DataFrame, folders: list[str], notes: dict) -> None:
        last = self.manifest()
        name = f"data-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.root}/{name}")
        self.made.add(name)
        new = {"version": last["version"] + 1, "folders": [*folders, name], "notes": last["notes"] | notes}
        write_text(self.spark, f"{self.root}/manifests/{new['version']:012d}.json", json.dumps(new))
