"""Merge-on-read upserts on plain Parquet, with cost proportional to batch size rather than table size.

Rows are hashed by key into partitions (`parts`) of about a million rows. Each write adds a layer: a partitioned
folder of only the changed rows. Readers resolve each key from the latest layer containing it, and a batch scans
only the partitions of its keys. When a partition has too many layers, the most recent are compacted; a large old
layer is included only once the later changes are comparable in size.

A write is committed by atomically renaming a small manifest into `commits/`. The manifest lists the layers of every
partition. Only one writer may run at a time. Folders not listed in the latest commit are not part of the current table.

Tables that receive large batches can use Spark buckets as partitions, so joins shuffle only the batch and not the
stored rows. Spark gets bucketing metadata from its catalog, so reading registers an external table there.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, pmod, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from feedmill.operators.dedup import keep_last
from feedmill.operators.merge import UpsertCounts, compute_upsert_changes
from feedmill.operators.reshape import conform_to_schema
from feedmill.session import run_in_parallel
from feedmill.storage import HIGH_COMPRESSION_CODEC, Folder

_MIN_PARTS = 4
# A table up to this multiple of the batch size is joined in full, since the cost is still proportional to the batch.
_LOOKUP_RATIO = 5
_MANAGED_FOLDER_PATTERN = re.compile("commits|labels|version=[0-9]{12}-[0-9a-f]{32}")

# (folder name, row count) for one layer of a partition.
_Layer = tuple[str, int]


@dataclass(frozen=True)
class _Commit:
    """A table snapshot: each partition's layers (oldest first), the row count (`size`) if known, and write metadata."""

    number: int
    parts: list[list[_Layer]]
    size: int | None
    label: str = ""
    folder: str = ""
    inserted: int = 0
    changed: int = 0
    bucketed: bool = False

    @property
    def stored(self) -> int:
        """The total row count across all layers, including superseded rows."""
        return sum(size for layers in self.parts for _, size in layers)


class KeyedTable:
    """A table with one row per value of `key`.

    A write may carry a `label`, an idempotency key for its batch that must be unique across jobs. A batch whose
    label is already committed is skipped, so job restarts and micro-batch replays are safe.
    Rows are looked up by `key`, or by the `found_by` column, whose value must never change for a given key.
    `buckets` sets the initial bucket count of a new table, in which case `found_by` should not be heavily skewed.
    With `write_once`, the caller guarantees that no key is written twice, so reads can skip deduplication.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        key: str,
        found_by: str | None = None,
        compact_after: int = 8,
        part_rows: int = 1_000_000,
        buckets: int | None = None,
        write_once: bool = False,
    ) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = key
        self.found_by = found_by or key
        self.compact_after = compact_after
        self.part_rows = part_rows
        self.buckets = buckets
        self.write_once = write_once
        self._known = _Commit(0, self._empty_parts(0), 0, bucketed=bool(buckets))

    def reachable(self) -> bool:
        """Return whether the table's folder exists or can be created."""
        return self.folder.reachable(create=True)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._head().number > 0

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table with its schema, empty or from `df`, unless it exists. Its folder must hold nothing else."""
        if self.exists():
            return
        if not all(map(_MANAGED_FOLDER_PATTERN.fullmatch, self.folder.names())):
            raise ValueError(
                f"{self.folder.path} holds other data; pass its rows to create() on a new folder"
            )
        commit = self._known
        if df is not None:
            commit = self._write(
                conform_to_schema(df, self.schema),
                replace(commit, parts=self._empty_parts(df.count())),
            )
        self._commit(replace(commit, size=commit.stored))

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, or only those whose `found_by` value is in `keys`, which is evaluated twice.

        A partition's oldest layer is not shuffled as long as later changes and `keys` are small enough to broadcast.
        """
        return self._rows(self._head(), keys).drop("version")

    def dwarfs(self, batch_size: int) -> bool:
        """Return whether the table is large enough relative to a batch that a key lookup beats a full scan."""
        return self._head().stored > _LOOKUP_RATIO * batch_size

    def read_for(self, batch: DataFrame, batch_size: int) -> DataFrame:
        """Read rows to join to a batch of about `batch_size` rows: matches if the table is much larger, else all."""
        if self.dwarfs(batch_size):
            return self.read(keys=batch)
        # Sorted keys compress so well that Spark may underestimate a large table and try to broadcast it.
        head = self._head()
        return (
            self.read().hint("merge") if head.bucketed and head.stored else self.read()
        )

    def read_after(
        self, label: str, batch: DataFrame, batch_size: int, flag_column: str
    ) -> DataFrame:
        """Like `read_for`, but as of the commit with this label. `flag_column` flags the rows that commit wrote."""
        commit = self._required(label)
        df = self._rows(commit, batch if self.dwarfs(batch_size) else None)
        return df.withColumn(
            flag_column, col("version") == commit.folder.removeprefix("version=")
        ).drop("version")

    def aligned(self, df: DataFrame) -> DataFrame:
        """Co-partition `df` with the table's buckets, if any. Spark skips the shuffle if it is already aligned."""
        head = self._head()
        return df.repartition(len(head.parts), self.found_by) if head.bucketed else df

    def count(self) -> int:
        """Return the current row count. Upserts track it in commit metadata; a scan is needed only after a `put`."""
        size = self._head().size
        return self.read().count() if size is None else size

    def put(self, df: DataFrame, label: str = "") -> None:
        """Insert or overwrite rows by key without reading existing rows. Null is a valid key."""
        if not self._labelled(label):
            commit = self._write(conform_to_schema(df, self.schema), self._head())
            self._tidy(self._commit(replace(commit, label=label, size=None)))

    def upsert(
        self,
        batch: DataFrame,
        update_columns: Sequence[str],
        label: str = "",
        batch_size: int = 0,
    ) -> UpsertCounts:
        """Insert new keys and update `update_columns` for existing keys. Only changes are written.

        The batch's key must be unique and non-null. The batch is evaluated repeatedly, so materialize or cache it,
        unless `batch_size` gives its approximate row count and the table is not much larger (see `dwarfs`).
        """
        if not (commit := self._labelled(label)):
            head = self._head()
            batch = conform_to_schema(batch, self.schema)
            existing = self.read_for(batch, batch_size)
            commit = self._write(
                compute_upsert_changes(existing, batch, self.key, update_columns), head
            )
            num_updated = self._count_updates(commit) if update_columns else 0
            commit = replace(
                commit,
                inserted=commit.stored - head.stored - num_updated,
                changed=num_updated,
            )
            size = None if head.size is None else head.size + commit.inserted
            self._tidy(self._commit(replace(commit, label=label, size=size)))
        return UpsertCounts(commit.inserted, commit.changed)

    def changes(self, label: str) -> DataFrame:
        """Return the rows written by the batch with this label. Upserts populate `change` and `old_<column>`."""
        commit = self._required(label)
        if commit.bucketed:
            batch_layers = [
                [layer for layer in layers if layer[0] == commit.folder]
                for layers in commit.parts
            ]
            return self._scan_buckets(commit, dict(enumerate(batch_layers))).drop(
                "version", "part"
            )
        return (
            (self.folder / commit.folder).read_table(self._change_schema()).drop("part")
        )

    def count_changes(self, label: str) -> int:
        """Count the rows written by the batch with this label from metadata alone; 0 if there is no such batch."""
        if not (commit := self._labelled(label)):
            return 0
        return sum(
            size
            for layers in commit.parts
            for name, size in layers
            if name == commit.folder
        )

    def _rows(self, commit: _Commit, keys: DataFrame | None) -> DataFrame:
        """Return the rows as of `commit`, each with the `version` of its layer."""
        parts = dict(enumerate(commit.parts))
        if keys is not None and any(parts.values()):
            key_parts = (
                keys.select(self._part(commit), isnull(self.found_by))
                .distinct()
                .collect()
            )
            parts_to_scan = {part: parts[part] for part, _ in key_parts}
            has_null_keys = any(is_null for _, is_null in key_parts)
            keys = self.aligned(keys.select(self.found_by))
            matched = self._match(
                self._scan(commit, parts_to_scan),
                keys,
                self.found_by,
                "left_semi",
                has_null_keys,
            )
            return self._newest(matched, commit, parts_to_scan)
        if commit.bucketed or self.write_once:
            return self._newest(self._scan(commit, parts), commit, parts)
        base_df = self._scan(
            commit, {part: layers[:1] for part, layers in parts.items()}
        )
        delta_layers = {part: layers[1:] for part, layers in parts.items()}
        if not any(delta_layers.values()):
            return base_df
        delta_df = self._scan(commit, delta_layers)
        return self._match(base_df, delta_df, self.key, "left_anti").union(
            self._newest(delta_df, commit, delta_layers)
        )

    def _change_schema(self) -> StructType:
        old_fields = [
            StructField(f"old_{field.name}", field.dataType) for field in self.schema
        ]
        return StructType(
            [*self.schema, StructField("change", StringType()), *old_fields]
        )

    def _empty_parts(self, num_rows: int) -> list[list[_Layer]]:
        return [
            []
            for _ in range(max(self.buckets or _MIN_PARTS, num_rows // self.part_rows))
        ]

    def _part(self, commit: _Commit) -> Column:
        partition_key = col(self.found_by).cast(self.schema[self.found_by].dataType)
        return pmod(
            F.hash(partition_key) if commit.bucketed else xxhash64(partition_key),
            len(commit.parts),
        )

    def _scan(self, commit: _Commit, parts: dict[int, list[_Layer]]) -> DataFrame:
        if commit.bucketed and any(parts.values()):
            return self._scan_buckets(commit, parts).select(
                *self.schema.names, "version"
            )
        paths = [
            f"{self.folder.path}/{name}/part={part}"
            for part, layers in parts.items()
            for name, _ in layers
        ]
        reader = self.folder.spark.read.schema(
            StructType([*self.schema, StructField("version", StringType())])
        )
        return (
            (reader.option("basePath", self.folder.path) if paths else reader)
            .parquet(*paths)
            .drop("part")
        )

    def _scan_buckets(
        self, commit: _Commit, parts: dict[int, list[_Layer]]
    ) -> DataFrame:
        spark = self.folder.spark
        table = f"feedmill_{self.folder.tag}_{len(commit.parts)}"
        location = self.folder.uri.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} ({self._change_schema().toNullable().toDDL()}) USING parquet
                PARTITIONED BY (version string, part int)
                CLUSTERED BY (`{self.found_by}`) INTO {len(commit.parts)} BUCKETS LOCATION '{location}'"""
        )
        versions = defaultdict(list)
        for part, layers in parts.items():
            for name, _ in layers:
                versions[name.removeprefix("version=")].append(str(part))
        if not versions:
            return spark.table(table).limit(0)
        part_specs = (
            f"PARTITION (version = '{name}', part = {part})"
            for name in versions
            for part in versions[name]
        )
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(part_specs)}")
        predicates = (
            f"version = '{name}' AND part IN ({', '.join(versions[name])})"
            for name in versions
        )
        return spark.table(table).filter(" OR ".join(predicates))

    def _newest(
        self, df: DataFrame, commit: _Commit, parts: dict[int, list[_Layer]]
    ) -> DataFrame:
        needs_dedup = not self.write_once and any(
            len(layers) > 1 for layers in parts.values()
        )
        # Put `found_by` first so that a downstream join on that column avoids another sort.
        keys = (
            list(dict.fromkeys([self.found_by, self.key]))
            if commit.bucketed
            else [self.key]
        )
        return keep_last(df, keys, ["version"]) if needs_dedup else df

    @staticmethod
    def _match(
        df: DataFrame, keys: DataFrame, join_key: str, how: str, null_safe: bool = True
    ) -> DataFrame:
        """Join `df` to `keys`. Only plain equality preserves partitioning by `join_key`, avoiding later shuffles."""
        operator = "<=>" if null_safe else "="
        return df.join(
            keys.selectExpr(f"`{join_key}` AS _key"),
            expr(f"`{join_key}` {operator} _key"),
            how,
        )

    def _write(self, df: DataFrame, base: _Commit) -> _Commit:
        """Write `df` as a new layer on top of `base`. It is invisible to readers until the result is committed."""
        name = f"version={base.number + 1:012d}-{uuid4().hex}"
        layer = self.folder / name
        self._save(df.withColumn("part", self._part(base)), base, layer)
        subdirs = layer.names("part=")
        parts = [list(layers) for layers in base.parts]
        for part, size in zip(
            subdirs,
            run_in_parallel(
                layer.spark, *((layer / part).count_rows for part in subdirs)
            ),
        ):
            parts[int(part.removeprefix("part="))].append((name, size))
        return _Commit(
            base.number, parts, base.size, folder=name, bucketed=base.bucketed
        )

    def _count_updates(self, commit: _Commit) -> int:
        return (
            (self.folder / commit.folder)
            .read_table("change string")
            .filter("change = 'update'")
            .count()
        )

    def _save(self, df: DataFrame, base: _Commit, layer: Folder) -> None:
        if not base.bucketed:
            writer = (
                df.hint("rebalance", "part")
                .sortWithinPartitions("part", self.found_by)
                .write
            )
            writer.partitionBy("part").parquet(
                layer.path, compression=HIGH_COMPRESSION_CODEC
            )
            return
        # Bucketed writes require `saveAsTable`. The table is external, so dropping it keeps the files.
        table = f"feedmill_layer_{uuid4().hex}"
        buckets = len(base.parts)
        writer = (
            df.repartition(buckets, self.found_by)
            .write.bucketBy(buckets, self.found_by)
            .sortBy(self.found_by)
        )
        writer.partitionBy("part").saveAsTable(
            table, "parquet", path=layer.uri, compression=HIGH_COMPRESSION_CODEC
        )
        df.sparkSession.sql(f"DROP TABLE {table}")

    def _tidy(self, head: _Commit) -> None:
        """Repartition the table each time it doubles in size. Otherwise compact partitions with too many layers."""
        min_row_count = sum(
            max((size for _, size in layers), default=0) for layers in head.parts
        )
        if min_row_count > 2 * self.part_rows * len(head.parts):
            self._commit(
                self._write(
                    self.read(), replace(head, parts=self._empty_parts(min_row_count))
                )
            )
            return
        retained = [
            (
                layers
                if len(layers) <= self.compact_after
                else _get_retained_layers(layers)
            )
            for layers in head.parts
        ]
        to_compact = {
            part: layers[len(retained[part]) :]
            for part, layers in enumerate(head.parts)
        }
        if any(to_compact.values()):
            self._commit(
                self._write(
                    self._newest(self._scan(head, to_compact), head, to_compact),
                    replace(head, parts=retained),
                )
            )

    def _commit(self, pending: _Commit) -> _Commit:
        commit = replace(pending, number=pending.number + 1)
        if self._is_committed(commit.number):
            raise RuntimeError(
                f"Another job wrote to {self.folder.path} meanwhile; nothing was changed"
            )
        if commit.label:
            (self.folder / "labels").publish_text(
                quote(commit.label, safe=""), str(commit.number)
            )
        (self.folder / "commits").publish_text(
            f"{commit.number}.json", json.dumps(asdict(commit))
        )
        self._known = commit
        return commit

    def _is_committed(self, number: int) -> bool:
        return (self.folder / "commits" / f"{number}.json").exists()

    def _load(self, number: int) -> _Commit:
        return _Commit(
            **json.loads((self.folder / "commits").read_text(f"{number}.json"))
        )

    def _head(self) -> _Commit:
        """Return the latest commit. Commit numbers are contiguous, so an exponential search avoids listing them."""
        number, step = self._known.number, 1
        while step:
            number, step = (
                (number + step, 2 * step)
                if self._is_committed(number + step)
                else (number, step // 2)
            )
        if number != self._known.number:
            self._known = self._load(number)
        if self.buckets and not self._known.bucketed:
            raise ValueError(
                f"{self.folder.path} was created without buckets; start again in a new folder"
            )
        return self._known

    def _labelled(self, label: str) -> _Commit | None:
        """Return the commit for `label`, if any. The label file is written first, so verify it against the commit."""
        labels = self.folder / "labels"
        name = quote(label, safe="")
        if (
            label
            and labels.has_text(name)
            and self._is_committed(number := int(labels.read_text(name)))
        ):
            commit = self._load(number)
            return commit if commit.label == label else None
        return None

    def _required(self, label: str) -> _Commit:
        if not (commit := self._labelled(label)):
            raise LookupError(f"{self.folder.path} has no batch {label}")
        return commit


def _get_retained_layers(layers: list[_Layer]) -> list[_Layer]:
    """Return the old layers to exclude from compaction.

    They end with the last layer that has at least two later layers and is more than twice their combined size.
    """
    num_retained = len(layers) - 2
    while num_retained and layers[num_retained - 1][1] <= 2 * sum(
        size for _, size in layers[num_retained:]
    ):
        num_retained -= 1
    return layers[:num_retained]
