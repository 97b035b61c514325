"""A Parquet table that supports upserts and deletes by key."""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import count
from statistics import median_low

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from audiencemill.operators.filters import is_in_with_pushdown
from audiencemill.operators.skew import lookup_join
from audiencemill.sources.files import ProgressCheckpoint, get_fs_and_path, glob_paths
from audiencemill.sources.outputs import claim_output, clear_with_spark

TOMBSTONE_COLUMN = "_removed"
PARTITION_BYTES = 128 << 20
# Maximum number of keys pushed down into a scan. Larger batches read their partitions in full.
MOST_PUSHED_KEYS = 10_000

_VERSION_COLUMN = "_version"
_LATEST_VERSION_COLUMN = "_newest_version"
_PARTITION_COLUMNS = ("key_hash", "slot")
# Sort key within files: the key's partition number, followed by this many bits of its hash.
_POSITION, _HASH_BITS = "_position", 40
_PAGE_ROWS = 2000
_PLACEHOLDERS_PER_TASK = 100
_MAX_INITIAL_PARTITIONS = 1024
# Deltas are compacted into their base once they reach this fraction of its size.
_COMPACTION_THRESHOLD = 0.25

# A (partition number, slot) pair, where a slot is one of the partition's folders.
PartitionKey = tuple[int, int]


@dataclass
class _Manifest:
    """Each partition's active slots, base first, and the last committed version and batch."""

    schema: dict
    slots: list[list[int]]
    version: int = 0
    batch: int | None = None
    like_shuffle: bool = False


class KeyedTable:
    """A merge-on-read table, hash-partitioned by key, with a base and a few deltas per partition.

    Reads, merges and compactions only touch the partitions of the affected keys. A new table starts
    with the shuffle partition count, and partitions are split whenever they reach twice
    ``partition_bytes``. The cost of a batch therefore scales with its keys, not the table size.
    Files are sorted so that Parquet statistics can skip the pages of other keys.

    Every write goes to unused folders (slots) and is committed by saving the manifest, so an
    interrupted write leaves the table unchanged. Slots are reused, which bounds storage. Only one
    writer at a time is supported, and a DataFrame from ``read`` is only valid until the next
    write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_deltas: int = 8,
        partition_bytes: int = PARTITION_BYTES,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_deltas = max_deltas
        self.partition_bytes = partition_bytes
        self._rows = f"{path}/rows"
        self._bookmark = ProgressCheckpoint(spark, path)

    def exists(self) -> bool:
        return self._bookmark.load() is not None

    def has_batch(self, batch: int) -> bool:
        """Return whether the given batch, or a later one, has been merged."""
        last_batch = self._contents().batch if self.exists() else None
        return last_batch is not None and batch <= last_batch

    def create_if_absent(
        self, schema: StructType, like_shuffle: bool = False
    ) -> KeyedTable:
        """Create an empty table unless one already exists.

        With ``like_shuffle``, a new table uses the same hash partitioning as a shuffle on its keys.
        Rows from such a shuffle are then written as one file per partition without another shuffle.
        This only affects the number of files written, never the table's contents.
        """
        if not self.exists():
            self._bookmark.save(asdict(self._contents(schema, like_shuffle)))
        return self

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the partitions that the keys in ``rows`` hash to."""
        partitions_df = rows.select(self._partition(self._contents())).distinct()
        return {partition for (partition,) in partitions_df.collect()}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to the given partitions."""
        manifest = self._contents()
        selected = range(len(manifest.slots)) if partitions is None else partitions
        rows = self._newest(
            manifest, {partition: manifest.slots[partition] for partition in selected}
        )
        return self._live(manifest, rows)

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the current rows for ``keys``, to be filtered by a join."""
        manifest = self._contents()
        positions_df = (
            keys.select(self._position(manifest)).distinct().limit(MOST_PUSHED_KEYS + 1)
        )
        positions = [position for (position,) in positions_df.collect()]
        if len(positions) > MOST_PUSHED_KEYS:
            return self.read(self.partitions_of(keys))
        partitions = {position >> _HASH_BITS for position in positions}
        # Files written before sorting was introduced have null positions.
        predicate = (
            is_in_with_pushdown(_POSITION, positions) | F.col(_POSITION).isNull()
        )
        rows = self._newest(
            manifest, {p: manifest.slots[p] for p in partitions}, predicate
        )
        return self._live(manifest, rows)

    def replace(
        self, rows: DataFrame, partitions: Collection[int] | None = None
    ) -> None:
        """Overwrite the table or the given partitions. ``rows`` may be derived from the table."""
        manifest = self._contents(rows.schema)
        self._replace(manifest, rows, partitions)
        self._split_if_large(manifest)

    def merge(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Upsert ``rows``, replacing all stored rows with the same keys, and return them as stored.

        A row with ``_removed`` set to true is a tombstone that deletes its key. Keys must not be
        null. ``batch`` is recorded for ``has_batch``.
        """
        manifest = self._contents(rows.drop(TOMBSTONE_COLUMN).schema)
        new_slots = self._write(manifest, self._versioned(manifest, rows))
        for partition, slot in new_slots.items():
            manifest.slots[partition].append(slot)
        manifest.batch = manifest.batch if batch is None else batch
        self._bookmark.save(asdict(manifest))
        if not self._split_if_large(manifest):
            self._compact(manifest)
        return self._live(manifest, self._scan(manifest, new_slots.items()))

    def blank_old_copies(self) -> None:
        """Purge stale data by overwriting every unused folder that still contains rows."""
        manifest = self._contents()
        for staging_folder in glob_paths(self.spark, f"{self._rows}/.spark-staging-*"):
            clear_with_spark(self.spark, staging_folder)
        folders = glob_paths(self.spark, self._folder("*", "*"))
        locations = [
            tuple(map(_parse_partition_value, folder.split("/")[-2:]))
            for folder in folders
        ]
        unused = [
            (p, slot)
            for p, slot in locations
            if slot not in _filter_valid_partitions(manifest, p)
        ]
        if not unused:
            return
        stale_df = self._scan(manifest, unused).filter(
            F.col(_VERSION_COLUMN).isNotNull()
        )
        if non_empty := stale_df.select(*_PARTITION_COLUMNS).distinct().collect():
            locations = self.spark.range(1).select(
                F.explode(_array_literal(non_empty, "array<array<int>>"))
            )
            placeholders = locations.select(
                *[F.col("col")[i].alias(_PARTITION_COLUMNS[i]) for i in (0, 1)]
            )
            placeholders = placeholders.repartition(
                math.ceil(len(non_empty) / _PLACEHOLDERS_PER_TASK), *_PARTITION_COLUMNS
            )
            self._overwrite(
                stale_df.limit(0).unionByName(placeholders, allowMissingColumns=True)
            )

    def _replace(
        self,
        manifest: _Manifest,
        rows: DataFrame,
        partitions: Collection[int] | None = None,
    ) -> None:
        new_slots = self._write(manifest, self._versioned(manifest, rows))
        for partition in (
            range(len(manifest.slots)) if partitions is None else partitions
        ):
            manifest.slots[partition] = (
                [new_slots[partition]] if partition in new_slots else []
            )
        self._bookmark.save(asdict(manifest))

    def _split_if_large(self, manifest: _Manifest) -> bool:
        """Split the partitions if they are oversized, and return whether they were split.

        Hash partitions are similar in size, so the median of five gives the typical size without
        being skewed by hot keys.
        """
        sample = enumerate(manifest.slots[:5])
        median_bytes = median_low(
            sum(self._bytes_in(p, slot) for slot in slots) for p, slots in sample
        )
        if (split_factor := median_bytes // self.partition_bytes) < 2:
            return False
        rows = self.read()
        manifest.slots += [[] for _ in range(len(manifest.slots) * (split_factor - 1))]
        self._replace(manifest, rows)
        return True

    def _compact(self, manifest: _Manifest) -> None:
        """Compact partitions with too many deltas, including the base if the deltas are large."""
        to_compact = {}
        for partition, slots in enumerate(manifest.slots):
            if len(slots) > self.max_deltas:
                base_size, *delta_sizes = (
                    self._bytes_in(partition, slot) for slot in slots
                )
                to_compact[partition] = (
                    slots
                    if sum(delta_sizes) >= _COMPACTION_THRESHOLD * base_size
                    else slots[1:]
                )
        if not to_compact:
            return
        fully_compacted = [p for p in to_compact if to_compact[p] == manifest.slots[p]]
        rows = self._newest(manifest, to_compact)
        # A tombstone is only needed while an older slot may still contain its key.
        is_obsolete_tombstone = F.col(TOMBSTONE_COLUMN) & F.col(
            _PARTITION_COLUMNS[0]
        ).isin(fully_compacted)
        new_slots = self._write(manifest, rows.filter(~is_obsolete_tombstone))
        for partition, compacted_slots in to_compact.items():
            retained_slots = manifest.slots[partition][: -len(compacted_slots)]
            manifest.slots[partition] = retained_slots + (
                [new_slots[partition]] if partition in new_slots else []
            )
        self._bookmark.save(asdict(manifest))

    def _newest(
        self,
        manifest: _Manifest,
        slots: Mapping[int, list[int]],
        predicate: Column | str = "true",
    ) -> DataFrame:
        """Return each key's latest version among the rows in ``slots`` that match ``predicate``."""
        rows = self._scan(
            manifest, [(p, slot) for p in slots for slot in slots[p]]
        ).filter(predicate)
        deltas = [(p, slot) for p in slots for slot in slots[p][1:]]
        if not deltas:
            return rows
        latest_versions = (
            self._scan(manifest, deltas).filter(predicate).groupBy(*self.keys)
        )
        latest_versions = latest_versions.agg(
            F.max(_VERSION_COLUMN).alias(_LATEST_VERSION_COLUMN)
        )
        is_latest = F.col(_LATEST_VERSION_COLUMN).isNull() | (
            F.col(_VERSION_COLUMN) == F.col(_LATEST_VERSION_COLUMN)
        )
        return (
            lookup_join(rows, latest_versions, self.keys, "left")
            .filter(is_latest)
            .select(*rows.columns)
        )

    def _live(self, manifest: _Manifest, rows: DataFrame) -> DataFrame:
        return rows.filter(~F.col(TOMBSTONE_COLUMN)).select(
            *StructType.fromJson(manifest.schema).names
        )

    def _versioned(self, manifest: _Manifest, rows: DataFrame) -> DataFrame:
        manifest.version += 1
        return rows.select(
            *[
                F.col(field.name).cast(field.dataType)
                for field in StructType.fromJson(manifest.schema)
            ],
            (
                F.col(TOMBSTONE_COLUMN)
                if TOMBSTONE_COLUMN in rows.columns
                else F.lit(False)
            ).alias(TOMBSTONE_COLUMN),
            F.lit(manifest.version).cast("bigint").alias(_VERSION_COLUMN),
        )

    def _write(self, manifest: _Manifest, rows: DataFrame) -> dict[int, int]:
        """Write each partition's rows to its first free slot and return the slot per partition."""
        free_slots = [
            next(slot for slot in count() if slot not in used)
            for used in manifest.slots
        ]
        partition_col, slot_col = _PARTITION_COLUMNS
        df = rows.withColumn(_POSITION, self._position(manifest))
        df = df.withColumn(partition_col, self._partition(manifest)).hint(
            "rebalance", partition_col
        )
        df = df.withColumn(
            slot_col, _array_literal(free_slots, "array<int>")[F.col(partition_col)]
        )
        observation = Observation()
        if not self.exists():
            claim_output(self.spark, self._rows)
        df = df.observe(observation, F.collect_set(partition_col).alias("numbers"))
        self._overwrite(df.sortWithinPartitions(*_PARTITION_COLUMNS, _POSITION))
        return {
            partition: free_slots[partition] for partition in observation.get["numbers"]
        }

    def _overwrite(self, df: DataFrame) -> None:
        writer = df.write.partitionBy(*_PARTITION_COLUMNS).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer = writer.option("parquet.page.row.count.limit", _PAGE_ROWS)
        writer.parquet(self._rows, mode="overwrite")

    def _scan(
        self, manifest: _Manifest, locations: Iterable[PartitionKey]
    ) -> DataFrame:
        schema = (
            StructType.fromJson(manifest.schema)
            .add(TOMBSTONE_COLUMN, "boolean")
            .add(_VERSION_COLUMN, "long")
        )
        schema.add(_POSITION, "long")
        for name in _PARTITION_COLUMNS:
            schema.add(name, "integer")
        if folders := [self._folder(*location) for location in locations]:
            return (
                self.spark.read.schema(schema)
                .option("basePath", self._rows)
                .parquet(*folders)
            )
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(0).select(*columns).limit(0)

    def _partition(self, manifest: _Manifest) -> Column:
        return F.shiftright(self._position(manifest), _HASH_BITS).cast("int")

    def _position(self, manifest: _Manifest) -> Column:
        schema = StructType.fromJson(manifest.schema)
        keys = [F.col(key).cast(schema[key].dataType) for key in self.keys]
        key_hash = F.xxhash64(*keys)
        partition_hash = (
            F.hash(*keys).cast("bigint") if manifest.like_shuffle else key_hash
        )
        partition = F.pmod(partition_hash, F.lit(len(manifest.slots)))
        return F.shiftleft(partition, _HASH_BITS) + F.shiftrightunsigned(
            key_hash, 64 - _HASH_BITS
        )

    def _folder(self, *place: int | str) -> str:
        return "/".join(
            [
                self._rows,
                *(f"{name}={value}" for name, value in zip(_PARTITION_COLUMNS, place)),
            ]
        )

    def _bytes_in(self, *place: int) -> int:
        fs, hadoop_path = get_fs_and_path(self.spark, self._folder(*place))
        return fs.getContentSummary(hadoop_path).getLength()

    def _contents(
        self, schema_if_new: StructType | None = None, like_shuffle: bool = False
    ) -> _Manifest:
        if (state := self._bookmark.load()) is not None:
            return _Manifest(**state)
        if schema_if_new is None:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if not like_shuffle:
            num_partitions = min(num_partitions, _MAX_INITIAL_PARTITIONS)
        slots = [[] for _ in range(num_partitions)]
        return _Manifest(schema_if_new.jsonValue(), slots, like_shuffle=like_shuffle)


def _parse_partition_value(folder_name: str) -> int:
    return int(folder_name.partition("=")[2])


def _filter_valid_partitions(manifest: _Manifest, number: int) -> list[int]:
    """Return the active slots of a partition, or an empty list if it is not in the manifest.

    An interrupted split can leave folders for partitions that the table does not have.
    """
    return manifest.slots[number] if number < len(manifest.slots) else []


def _array_literal(values: list, data_type: str) -> Column:
    """Build a single literal from a long list; ``lit`` would make a Py4J call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
