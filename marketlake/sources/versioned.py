"""Versioned tables with atomic commits that rewrite only the changed partitions.

Each partition (`part`) has a fixed set of slots, which are Parquet directories, and a manifest
points to its active slot. A writer writes to inactive slots and then commits the next manifest, so
an interrupted write leaves the table unchanged. Slots and manifests are reused round-robin: storage
does not grow with the number of versions, and a reader's snapshot stays valid for two further
commits. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.sources import files
from marketlake.sources.table import empty_dataframe

PART = "part"
_PARTITION_COLUMNS = (PART, "slot")
_NUM_SLOTS = 3


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version: active slots, rewritten partitions and source micro-batch ID."""

    version: int = 0
    slots: dict[str, int] = field(default_factory=dict)
    changed: list[str] = field(default_factory=list)
    batch_id: int | None = None


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table partitioned by a string key."""

    path: str
    schema: StructType

    def manifest(self, spark: SparkSession) -> Manifest:
        """Return the latest complete manifest, or an empty one at version 0 if there is none."""
        manifests = [Manifest()]
        for name in files.list_paths(spark, self.path, "_manifests/*.json"):
            content = files.read_bytes(spark, files.join_path(self.path, name))
            if content.endswith(b"\n"):
                manifests.append(Manifest(**json.loads(content)))
        return max(manifests, key=lambda manifest: manifest.version)

    def folders(
        self, spark: SparkSession, parts: Collection[str] | None = None
    ) -> list[str]:
        """Return the active slot paths of all partitions, or of those in `parts` that exist."""
        slots = self.manifest(spark).slots
        selected_parts = sorted(slots if parts is None else slots.keys() & set(parts))
        return [
            files.partition_path(self.path, _PARTITION_COLUMNS, (part, slots[part]))
            for part in selected_parts
        ]

    def read(
        self, spark: SparkSession, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current version, optionally restricted to `parts`."""
        paths = self.folders(spark, parts)
        if not paths:
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def publish(
        self,
        df: DataFrame,
        parts: Collection[str],
        dropped_parts: Collection[str] = (),
        batch_id: int | None = None,
        order: Collection[str] = (),
    ) -> Manifest:
        """Atomically overwrite `parts` with `df`; they must match the values of its `part` column.

        `dropped_parts` are removed unless they receive new rows. Each file is sorted by `order`.
        """
        spark = df.sparkSession
        old_manifest = self.manifest(spark)
        new_slots = {
            part: (old_manifest.slots.get(part, old_manifest.version) + 1) % _NUM_SLOTS
            for part in parts
        }
        if new_slots:
            slot = F.from_json(F.lit(json.dumps(new_slots)), "map<string,int>")[
                F.col(PART)
            ]
            sorted_df = df.withColumn("slot", slot).sortWithinPartitions(
                *_PARTITION_COLUMNS, *order
            )
            writer = sorted_df.write.partitionBy(*_PARTITION_COLUMNS).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self.path, mode="overwrite")
        retained_slots = {
            part: slot
            for part, slot in old_manifest.slots.items()
            if part not in dropped_parts
        }
        new_manifest = Manifest(
            old_manifest.version + 1,
            retained_slots | new_slots,
            sorted(parts),
            batch_id,
        )
        path = files.join_path(
            self.path, "_manifests", f"{new_manifest.version % _NUM_SLOTS}.json"
        )
        files.write_bytes(
            spark, path, json.dumps(asdict(new_manifest)).encode() + b"\n"
        )
        return new_manifest
