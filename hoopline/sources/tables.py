"""Plain Parquet tables with a declared schema and writes that are safe to interrupt and retry.

Parquet has no MERGE, so rows are replaced by swapping the partitions that contain them. New
partitions are written once to a staging folder, which gets a commit marker when complete, and are
then renamed into place. The old partitions are kept in ``_superseded``. If a swap is interrupted,
readers get the remaining data from staging, and the next write completes the swap. Each table
supports only one writer process at a time.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopline.files import Location, ScratchFolder
from hoopline.functions.dates import utc_date
from hoopline.operators.joins import semi_join, not_matching
from hoopline.scratch import spilled
from hoopline.session import collect_at_most, create_small_dataframe

MAX_PARTITIONS = 100_000
BUCKETS = 8

_BUCKET_COLUMN_PREFIX = "bucket_of_"
_CATALOG_UTILS_CLASS = "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
# A staging folder holds the new rows and, once complete, a commit marker for the overwrite scope.
_ROWS = "rows"
_REPLACE_TABLE_MARKER = "_REPLACES_TABLE"
_REPLACE_PARTITIONS_MARKER = "_REPLACES_PARTITIONS"


class DuplicateKeyError(ValueError):
    """Raised when the rows to be written to a table contain duplicate keys."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns and key.

    Partitioning is optional and takes one of three forms: by the column ``partition_by``; by the
    ``period`` (week or month) of the first non-null date or timestamp in ``dated_by``; or by a
    hash of the column ``bucket_by``. Partition values are never null.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    partition_by: str | None = None
    dated_by: tuple[str, ...] = ()
    period: str = "week"
    bucket_by: str | None = None

    @property
    def placed_by(self) -> set[str]:
        """The source columns that determine a row's partition."""
        return {self.partition_by, self.bucket_by, *self.dated_by} - {None}


class Table:
    """A Parquet table defined by ``spec`` and stored at ``<base_path>/<spec.name>``.

    ``buckets`` only applies if the table has no partitions yet. Otherwise its bucket count is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        spec: TableSpec,
        buckets: int = BUCKETS,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.location = Location(spark, f"{base_path}/{spec.name}")
        self._staging = Location(spark, f"{base_path}/_staging/{spec.name}")
        self._superseded = Location(spark, f"{base_path}/_superseded/{spec.name}")
        self._buckets = buckets

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.spec.columns)

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self.location.exists() or self._unpublished() is not None

    def read(self) -> DataFrame:
        """Read the current rows. A missing table reads as empty; other read errors propagate."""
        if not self.exists():
            return create_small_dataframe(self.spark, [], self.spec.columns)
        return self._stored().select(*self.schema.names)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that ``df`` would be written to."""
        if not self._partition or not self.exists():
            return self.read()
        return self._stored().filter(self._around(df)).select(*self.schema.names)

    def read_matching(self, keys: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Read rows that match ``keys`` on ``key_columns``, scanning only the keys' partitions."""
        return semi_join(self.read_around(keys), keys, key_columns)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.overwrite(self.read())

    def check_key(self, df: DataFrame) -> None:
        """Raise ``DuplicateKeyError`` if ``df`` is not unique on the table's key."""
        duplicate = df.groupBy(*self.spec.key).count().filter("count > 1").first()
        if duplicate:
            raise DuplicateKeyError(
                f"{self.spec.name} would repeat a key: {duplicate.asDict()}"
            )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from this table."""
        self._write_whole(self._clustered(df))

    def append(self, df: DataFrame, clustered: bool = True) -> None:
        """Append rows, creating the table if needed. Shuffles only when ``clustered`` is true."""
        output = self._clustered(df) if clustered else self._conform(df)
        if self.exists():
            self._publish()
            self._add_files(output, self.location)
        else:
            self._write_whole(output)

    def append_new(self, df: DataFrame) -> None:
        """Deduplicate ``df`` by key and insert only new keys. Existing rows are never updated."""
        deduplicated = df.dropDuplicates(list(self.spec.key))
        if not self.exists():
            self.overwrite(deduplicated)
            return
        with spilled(self.spark, deduplicated) as incoming:
            self._publish()
            self.append(
                incoming.join(
                    self.read_around(incoming), list(self.spec.key), "left_anti"
                )
            )

    def replace(
        self, df: DataFrame, key_columns: Sequence[str], keys: DataFrame | None = None
    ) -> None:
        """Upsert by deleting the rows that match ``keys`` on ``key_columns`` and inserting ``df``.

        ``keys`` defaults to the keys in ``df``; pass it when a key may have no replacement rows.
        Partitions with no deletes or inserts are not rewritten. If ``key_columns`` determines the
        partition, they are also pruned from the scan.
        """
        if not self.exists():
            self.overwrite(df)
            return
        with self._staged(self._clustered(df)) as staging_dir:
            incoming = self._scan(staging_dir / _ROWS)
            existing = self._scan(self.location)
            delete_keys = incoming if keys is None else keys
            deleted = semi_join(
                existing.filter(self._may_hold(delete_keys, key_columns)),
                delete_keys,
                key_columns,
            )
            changed = incoming.unionByName(deleted)
            retained = not_matching(existing, delete_keys, key_columns)
            if not self._partition:
                if not changed.isEmpty():
                    self._add_files(retained, staging_dir / _ROWS)
                    (staging_dir / _REPLACE_TABLE_MARKER).touch()
            elif affected_partitions := self._distinct(changed, F.col(self._partition)):
                self._add_files(
                    retained.filter(F.col(self._partition).isin(affected_partitions)),
                    staging_dir / _ROWS,
                )
                # A partition with no remaining rows must still be replaced, by an empty folder.
                for value in affected_partitions:
                    (staging_dir / _ROWS / self._folder_name(value)).make_folder()
                (staging_dir / _REPLACE_PARTITIONS_MARKER).touch()

    @property
    def _partition(self) -> str | None:
        """The partition column name. For bucketed tables, it includes the bucket count."""
        if self.spec.dated_by:
            return self.spec.period
        return self._bucket_column if self.spec.bucket_by else self.spec.partition_by

    @cached_property
    def _bucket_column(self) -> str:
        staging_dir = self._unpublished()
        names = [
            *self.location.names(),
            *((staging_dir / _ROWS).names() if staging_dir else []),
        ]
        bucket_columns = (
            name.partition("=")[0]
            for name in names
            if name.startswith(_BUCKET_COLUMN_PREFIX)
        )
        return next(bucket_columns, f"{_BUCKET_COLUMN_PREFIX}{self._buckets}")

    def _partition_of(self, df: DataFrame) -> Column:
        if self.spec.bucket_by:
            bucket_key = F.col(self.spec.bucket_by).cast("string")
            return F.pmod(
                F.hash(bucket_key),
                F.lit(int(self._partition.removeprefix(_BUCKET_COLUMN_PREFIX))),
            )
        if not self.spec.dated_by:
            return F.col(self._partition)
        dtypes = dict(df.dtypes)
        date_columns = [
            utc_date(F.col(name)) if dtypes[name] == "timestamp" else F.col(name)
            for name in self.spec.dated_by
        ]
        return F.trunc(F.coalesce(*date_columns), self.spec.period)

    def _folder_name(self, value: object) -> str:
        catalog_utils = getattr(self.spark._jvm, _CATALOG_UTILS_CLASS)
        return catalog_utils.getPartitionPathString(self._partition, str(value))

    def _distinct(self, df: DataFrame, partition_expr: Column) -> list:
        values = df.select(partition_expr).distinct()
        return [row[0] for row in collect_at_most(values, MAX_PARTITIONS, "partitions")]

    def _around(self, df: DataFrame) -> Column:
        return F.col(self._partition).isin(self._distinct(df, self._partition_of(df)))

    def _may_hold(self, keys: DataFrame, key_columns: Sequence[str]) -> Column:
        """Build a filter that prunes partitions if possible, otherwise row groups by key range."""
        if not self._partition:
            return F.lit(True)
        if self.spec.placed_by <= set(key_columns):
            return self._around(keys)
        return F.col(key_columns[0]).between(
            *keys.agg(F.min(key_columns[0]), F.max(key_columns[0])).first()
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns (all required) and derive the partition column."""
        conformed = df.selectExpr(
            *[
                f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
                for c in self.schema
            ]
        )
        if not self._partition:
            return conformed
        return conformed.withColumn(self._partition, self._partition_of(conformed))

    def _clustered(self, df: DataFrame) -> DataFrame:
        conformed = self._conform(df)
        return (
            repartition_for_write(conformed, self._partition)
            if self._partition
            else conformed
        )

    def _scan(self, location: Location) -> DataFrame:
        schema_ddl = self.spec.columns
        if self._partition and not self.spec.partition_by:
            schema_ddl += (
                f", {self._partition} {'date' if self.spec.dated_by else 'int'}"
            )
        return self.spark.read.schema(schema_ddl).parquet(location.path)

    def _stored(self) -> DataFrame:
        staging_dir = self._unpublished()
        if staging_dir is None:
            return self._scan(self.location)
        if (staging_dir / _REPLACE_TABLE_MARKER).exists():
            return self._scan(staging_dir / _ROWS)
        staged_partitions = [
            unquote(name.partition("=")[2])
            for name in _list_partition_folders(staging_dir / _ROWS)
        ]
        is_not_staged = ~F.col(self._partition).cast("string").isin(staged_partitions)
        return (
            self._scan(self.location)
            .filter(is_not_staged)
            .unionByName(self._scan(staging_dir / _ROWS))
        )

    def _add_files(self, df: DataFrame, location: Location) -> None:
        writer = df.write.partitionBy(self._partition) if self._partition else df.write
        isolated_append_writer(writer).parquet(location.path)

    def _write_whole(self, df: DataFrame) -> None:
        with self._staged(df) as staging_dir:
            (staging_dir / _REPLACE_TABLE_MARKER).touch()

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[Location]:
        """Stage ``df`` in a new folder, published on exit if the caller adds a commit marker."""
        staging_dir = ScratchFolder.within(self._staging)
        try:
            self._add_files(df, staging_dir / _ROWS)
            # Finish any interrupted swap only now, because ``df`` may read from its staging folder.
            self._publish()
            yield staging_dir
        except Exception:
            staging_dir.remove()
            raise
        self._publish()
        staging_dir.remove()

    def _unpublished(self) -> Location | None:
        """Find the staging folder that is committed but not fully published. At most one exists."""
        for name in self._staging.names():
            staging_dir = self._staging / name
            entries = set(staging_dir.names())
            if {_ROWS, _REPLACE_TABLE_MARKER} <= entries:
                return staging_dir
            if _REPLACE_PARTITIONS_MARKER in entries and _list_partition_folders(
                staging_dir / _ROWS
            ):
                return staging_dir
        return None

    def _publish(self) -> None:
        staging_dir = self._unpublished()
        if staging_dir is None:
            return
        locations = (
            staging_dir / _ROWS,
            self.location,
            self._superseded / staging_dir.path.rpartition("/")[2],
        )
        if (staging_dir / _REPLACE_TABLE_MARKER).exists():
            _swap_folders(*locations)
        else:
            for name in _list_partition_folders(staging_dir / _ROWS):
                _swap_folders(*(location / name for location in locations))


def _list_partition_folders(parent: Location) -> list[str]:
    return [name for name in parent.names() if "=" in name]


def _swap_folders(source: Location, target: Location, backup: Location) -> None:
    if target.exists():
        target.move_to(backup)
    source.move_to(target)


def isolated_append_writer(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure ``writer`` to append with its own job attempt ID.

    By default, all writes to a folder share an attempt ID, so the next append would also commit
    files left behind by a killed job and duplicate their rows.
    """
    attempt_id = secrets.randbelow(2**31)
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def repartition_for_write(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance rows by output partition to avoid writing many small files.

    Adaptive query execution (AQE) splits large partitions across tasks. Without it, a single task
    would write each partition, so ``df`` is returned unchanged when AQE is disabled.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", *partition_columns)
    return df
