"""A Parquet table written in named batches, each committed atomically and at most once.

Each write attempt uses its own directory, ``<number>-<kind>-<attempt>-<name>``, and is committed only
once Spark writes the ``_SUCCESS`` marker. Nothing is renamed, overwritten or deleted, so this is safe on
object stores and tolerates job failure at any point. A table supports only one writer at a time.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, when
from pyspark.sql.types import StructType

from bindery.sources.filesystem import find_paths, literal_path
from bindery.sources.workspace import checkpoint

NUM_BUCKETS = 16

_NAME = r"[A-Za-z0-9_.-]+"
_FOLDER = re.compile(rf".*/(\d+)-(rows|snapshot)-[0-9a-f]+-({_NAME})")
_BUCKET = re.compile(r"bucket=(\d+)-of-(\d+)-(rows|snapshot)")


class Batch(NamedTuple):
    """A committed batch. A snapshot contains the full table rather than a delta."""

    number: int
    name: str
    is_snapshot: bool
    folder: str
    subfolders: list[str]


class BatchTable:
    """An append-only table written in batches."""

    _listed_entries = "_SUCCESS"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._known_batches: list[Batch] | None = None

    def batches(self) -> list[Batch]:
        """Return the committed batches, oldest first."""
        cached = self._known_batches
        return self._list("*") if cached is None else list(cached)

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the directory listing within the context. Intended for the table's single writer."""
        self._known_batches = self._list("*")
        try:
            yield
        finally:
            self._known_batches = None

    def has_batch(self, name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return any(batch.name == name for batch in self.batches())

    def write(self, name: str, df: DataFrame) -> bool:
        """Write ``df`` as the named batch. Return False without writing if it is already committed."""
        if not re.fullmatch(_NAME, name):
            raise ValueError(f"A batch name must match {_NAME}, but got {name!r}")
        batches = self.batches()
        if any(batch.name == name for batch in batches):
            return False
        batch_number = batches[-1].number + 1 if batches else 0
        df, kind = self._contents(df.select(self.columns), batches)
        attempt_dir = f"{batch_number:08d}-{kind}-{uuid.uuid4().hex[:12]}-{name}"
        writer = self._writer(df.withColumn("_batch", lit(batch_number)))
        writer.parquet(f"{self.path}/{attempt_dir}")
        if self._known_batches is not None:
            self._known_batches = batches + self._list(attempt_dir)
        return True

    def read(self) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the result."""
        return self._combine(self.batches())

    def read_batches(self, names: Collection[str]) -> DataFrame:
        """Read the table using only the named batches."""
        return self._combine([batch for batch in self.batches() if batch.name in names])

    def _list(self, attempt_glob: str) -> list[Batch]:
        entries_by_folder = defaultdict(set)
        for path in find_paths(
            self.spark, self.path, f"{attempt_glob}/{self._listed_entries}"
        ):
            folder, _, entry = path.rpartition("/")
            entries_by_folder[folder].add(entry)
        return sorted(
            Batch(
                int(match[1]),
                match[3],
                match[2] == "snapshot",
                folder,
                sorted(entries - {"_SUCCESS"}),
            )
            for folder, entries in entries_by_folder.items()
            if "_SUCCESS" in entries and (match := _FOLDER.fullmatch(folder))
        )

    def _contents(
        self, df: DataFrame, prior_batches: Sequence[Batch]
    ) -> tuple[DataFrame, str]:
        return df, "rows"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )

    def _combine(self, batches: Sequence[Batch]) -> DataFrame:
        return self._scan([batch.folder for batch in batches]).drop("_batch")

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromDDL(f"{self.schema}, _batch int")
        if not folders:
            return self.spark.range(0).select().to(schema)
        return self.spark.read.schema(schema).parquet(*map(literal_path, folders))


class UpsertTable(BatchTable):
    """A table in which each batch is an upsert, replacing all existing rows with a matching key.

    Batches are merged on read. A full snapshot is written after ``snapshot_every`` batches to bound
    the merge cost; older directories are then no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 32,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def _contents(
        self, df: DataFrame, prior_batches: Sequence[Batch]
    ) -> tuple[DataFrame, str]:
        if len(_folders_since_snapshot(prior_batches)) < self.snapshot_every:
            return df, "rows"
        return self._on_top_of(self._combine(prior_batches), df), "snapshot"

    def _on_top_of(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return updates_df.unionByName(
            existing_df.join(updates_df, self.key, "left_anti")
        )

    def _combine(self, batches: Sequence[Batch]) -> DataFrame:
        return self._merge([_folders_since_snapshot(batches)])

    def _merge(self, histories: Collection[Sequence[str]]) -> DataFrame:
        """Return the latest rows per key. Histories list directories oldest first and have disjoint keys."""
        df = self._scan([folder for history in histories for folder in history])
        delta_dirs = [folder for history in histories for folder in history[1:]]
        if delta_dirs:
            # Only keys written after the base directory can have stale rows, and there are usually few.
            latest_df = (
                self._scan(delta_dirs)
                .groupBy(self.key)
                .agg(F.max("_batch").alias("_newest"))
            )
            df = df.join(latest_df, self.key, "left").filter(
                "_newest IS NULL OR _batch = _newest"
            )
        return df.select(self.columns)


class BucketedTable(UpsertTable):
    """An ``UpsertTable`` hash-partitioned into buckets, each with its own subdirectories and snapshots.

    A small update reads and rewrites only the affected buckets. ``bucket_by`` holds SQL expressions over
    the key columns. Neither ``bucket_by`` nor ``num_buckets`` may change once the table has rows.
    """

    _listed_entries = "{_SUCCESS,bucket=*}"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        bucket_by: Sequence[str],
        num_buckets: int = NUM_BUCKETS,
        snapshot_every: int = 32,
    ):
        super().__init__(spark, path, schema, key, snapshot_every)
        self.bucket_by = bucket_by
        self.num_buckets = num_buckets

    def read_buckets_of(self, df: DataFrame) -> DataFrame:
        """Read only the buckets that the rows of ``df`` hash to."""
        histories = self._histories(self.batches())
        return self._merge(
            [histories[bucket] for bucket in self._touched(df, among=histories)]
        )

    def _bucket(self) -> Column:
        return expr(f"pmod(xxhash64({', '.join(self.bucket_by)}), {self.num_buckets})")

    def _touched(self, df: DataFrame, among: Collection[int]) -> list[int]:
        bucket_rows = df.select(self._bucket()).distinct().collect() if among else []
        return [bucket for (bucket,) in bucket_rows if bucket in among]

    def _histories(self, batches: Sequence[Batch]) -> dict[int, list[str]]:
        """Map each bucket to its directories, starting from its latest snapshot."""
        histories: dict[int, list[str]] = {}
        for batch in batches:
            for subfolder in batch.subfolders:
                bucket, num_buckets, kind = _BUCKET.fullmatch(subfolder).groups()
                if int(num_buckets) != self.num_buckets:
                    raise ValueError(
                        f"{self.path} has {num_buckets} buckets, not {self.num_buckets}"
                    )
                prior_dirs = histories.get(int(bucket), []) if kind == "rows" else []
                histories[int(bucket)] = [*prior_dirs, f"{batch.folder}/{subfolder}"]
        return histories

    def _contents(
        self, df: DataFrame, prior_batches: Sequence[Batch]
    ) -> tuple[DataFrame, str]:
        histories = self._histories(prior_batches)
        to_compact = {
            bucket
            for bucket, history in histories.items()
            if len(history) >= self.snapshot_every
        }
        if to_compact:
            df = checkpoint(df)
            to_compact = set(self._touched(df, among=to_compact))
            df = self._on_top_of(
                self._merge([histories[bucket] for bucket in to_compact]), df
            )
        kind = when(self._bucket().isin(to_compact), "snapshot").otherwise("rows")
        partition_value = concat_ws(
            "-", self._bucket(), lit(f"of-{self.num_buckets}"), kind
        )
        return df.withColumn("bucket", partition_value), "rows"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sorted_df = df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.key
        )
        return super()._writer(sorted_df).partitionBy("bucket")

    def _combine(self, batches: Sequence[Batch]) -> DataFrame:
        return self._merge(self._histories(batches).values())


def _folders_since_snapshot(batches: Sequence[Batch]) -> list[str]:
    start = max(
        (index for index, batch in enumerate(batches) if batch.is_snapshot), default=0
    )
    return [batch.folder for batch in batches[start:]]
