"""Exact ordered window functions over skewed groups that are too large for one task.

``Window.partitionBy(team)`` sends all of a team's rows to one task, and the shared guest team is a
hot key because it plays in every league. A ``Timeline`` range-partitions each skewed group into
slices, evaluates the window per slice, and carries over the few rows or sums needed from earlier
slices. Slice boundaries (``cuts``) are sampled, but only affect load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopline.operators.latest import get_last_n_per_key
from hoopline.scratch import materialize
from hoopline.session import get_shuffle_partitions

# Minimum skew threshold. A group is skewed when it exceeds the average rows per shuffle partition.
MIN_SHARE_ROWS = 4096
# Limits the sample collected to the driver. Shuffle partitions beyond this give no finer slices.
MAX_QUANTILE_BUCKETS = 4096
SAMPLES_PER_BUCKET = 64
SAMPLES_PER_SLICE = 16

_SLICE_COLUMN = "_slice"


def _build_sort_key(columns: Sequence[str]) -> Column:
    return F.struct(*[F.col(name).alias(f"c{i}") for i, name in enumerate(columns)])


def _group_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


@dataclass(frozen=True)
class Timeline:
    """A skew-aware window partitioned by ``keys`` and sorted by ``order``, which must have no ties.

    Use ``Timeline.of`` to compute slice boundaries. Only construct an instance directly when the
    groups are known to be small.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cut_groups: tuple[int, ...] = ()
    cuts: tuple[str, ...] = ()
    cut_type: StructType = field(default_factory=StructType)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        min_share: int | None = None,
    ) -> Timeline:
        """Sample ``df`` to detect skewed groups and choose their slice boundaries.

        ``df`` only needs the same distribution as the data to be windowed, so pass the cheapest
        such DataFrame, ideally a plain scan. With no keys, the whole table is one group.
        """
        row_count = df.count()
        num_buckets = min(get_shuffle_partitions(df.sparkSession), MAX_QUANTILE_BUCKETS)
        skew_threshold = max(row_count / num_buckets, min_share or MIN_SHARE_ROWS)
        if row_count <= skew_threshold:
            return cls(tuple(keys), tuple(order))

        fraction = min(1.0, SAMPLES_PER_BUCKET / skew_threshold)
        sort_keys_df = df.select(
            F.expr(_group_hash_sql(keys)).alias("group"),
            _build_sort_key([*keys, *order]).alias("point"),
        )
        sample = (
            sort_keys_df.sample(fraction=fraction, seed=0)
            .repartition(1)
            .sortWithinPartitions("point")
            .select("group", F.to_json("point").alias("point"))
            .collect()
        )
        skewed_groups, boundaries = [], []
        for group_hash, group_rows in groupby(sample, key=lambda row: row.group):
            sampled_keys = [row.point for row in group_rows]
            if len(sampled_keys) > skew_threshold * fraction:
                skewed_groups.append(group_hash)
                boundaries += sampled_keys[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
        key_type = sort_keys_df.schema["point"].dataType
        return cls(
            tuple(keys), tuple(order), tuple(skewed_groups), tuple(boundaries), key_type
        )

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Timeline:
        """Reuse the boundaries for columns of the same types; ``order`` may add tie-breakers."""
        return replace(self, keys=tuple(keys), order=tuple(order))

    def sliced(self, df: DataFrame, name: str = _SLICE_COLUMN) -> DataFrame:
        """Add a slice ID that is non-decreasing within a group and 0 for non-skewed groups."""
        df = df.withColumn(name, F.lit(0))
        if not self.cuts:
            return df
        json_array = F.lit(f"[{','.join(self.cuts)}]")
        boundaries = F.sort_array(
            F.from_json(json_array, f"array<{self.cut_type.simpleString()}>")
        )
        sort_key = _build_sort_key([*self.keys, *self.order][: len(self.cut_type)])
        is_skewed = self._in_cut_group()
        slice_id = F.col(name)
        # Binary search for the number of boundaries at or before the row. One projection per step
        # keeps it in codegen; a higher-order array function would be interpreted and much slower.
        for power in reversed(range(len(self.cuts).bit_length())):
            candidate_id = slice_id + 2**power
            should_advance = is_skewed & (
                F.try_element_at(boundaries, candidate_id) <= sort_key
            )
            df = df.withColumn(
                name, F.when(should_advance, candidate_id).otherwise(slice_id)
            )
        return df

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive ``df`` if any group is sliced, as windows then read it twice."""
        return materialize(df) if self.cuts else df

    def trailing(
        self,
        df: DataFrame,
        size: int,
        aggregates: Mapping[str, tuple[str, str]],
        history: DataFrame | None = None,
    ) -> DataFrame:
        """Add rolling aggregates over up to ``size`` preceding rows, excluding the current row.

        ``aggregates`` maps each output column to a SQL aggregate function and its input column.
        ``history`` is an optional, cheaper source of the same rows, used for each slice's overlap.
        """
        if not self.cuts:
            return self._with_trailing(df, self.keys, size, aggregates)
        input_cols = dict.fromkeys(
            [*self.keys, *self.order, *(c for _, c in aggregates.values())]
        )
        overlap_df = self._lead_ins(
            (df if history is None else history).select(*input_cols), size
        )
        padded_df = self.sliced(df).unionByName(
            overlap_df.withColumn("_lead_in", F.lit(True)), allowMissingColumns=True
        )
        windowed_df = self._with_trailing(
            padded_df, (*self.keys, _SLICE_COLUMN), size, aggregates
        )
        return windowed_df.filter("_lead_in IS NULL").drop(_SLICE_COLUMN, "_lead_in")

    def running(self, df: DataFrame, sums: Mapping[str, Column]) -> DataFrame:
        """Add cumulative sums of non-null values.

        Each entry in ``sums`` adds two columns: ``<name>``, the sum up to and including the current
        row, and ``<name>_total``, the group total.
        """
        sliced_df = self.sliced(df).withColumn(
            _SLICE_COLUMN, F.struct(*self.keys, _SLICE_COLUMN)
        )
        window = Window.partitionBy(_SLICE_COLUMN).orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        total_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sum_cols = {}
        for name, value in sums.items():
            sum_cols[name] = F.sum(value).over(running_window)
            sum_cols[f"{name}_total"] = F.sum(value).over(total_window)
        if not self.cuts:
            return sliced_df.withColumns(sum_cols).drop(_SLICE_COLUMN)

        # Safe to broadcast: one row per slice, so it is no larger than the boundary sample.
        offsets_df = F.broadcast(self._carried_sums(sliced_df, sums))
        return (
            sliced_df.withColumns(sum_cols)
            .join(offsets_df, _SLICE_COLUMN, "left")
            .selectExpr(
                *df.columns,
                *[
                    f"{name} + coalesce(_carried_{name}, 0) AS {name}"
                    for name in sum_cols
                ],
            )
        )

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number per group as ``name`` and the group size as ``<name>_total``."""
        return self.running(df, {name: F.lit(1)})

    def _in_cut_group(self) -> Column:
        hashes = ", ".join(f"{group_hash}L" for group_hash in self.cut_groups)
        return F.expr(f"{_group_hash_sql(self.keys)} IN ({hashes})")

    def _with_trailing(
        self,
        df: DataFrame,
        keys: Sequence[str],
        size: int,
        aggregates: Mapping[str, tuple[str, str]],
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order).rowsBetween(-size, -1)
        return df.withColumns(
            {
                name: F.expr(f"{function}({column})").over(window)
                for name, (function, column) in aggregates.items()
            }
        )

    def _lead_ins(self, df: DataFrame, size: int) -> DataFrame:
        """Return overlap rows: the ``size`` rows preceding each slice, assigned to that slice.

        Later slices can only need a slice's last ``size`` rows. Each tail row is replicated to
        every slice starting within the next ``size`` tail rows, which also handles short slices.
        """
        sliced_df = self.sliced(df.filter(self._in_cut_group()))
        tails_df = get_last_n_per_key(
            sliced_df, [*self.keys, _SLICE_COLUMN], self.order, size, "_recency"
        )
        lookahead = (
            Window.partitionBy(*self.keys).orderBy(*self.order).rowsBetween(1, size)
        )
        target_slices = F.array_remove(
            F.collect_set(_SLICE_COLUMN).over(lookahead), F.col(_SLICE_COLUMN)
        )
        return tails_df.withColumn("_later", target_slices).select(
            *df.columns, F.explode("_later").alias(_SLICE_COLUMN)
        )

    def _carried_sums(
        self, sliced_df: DataFrame, sums: Mapping[str, Column]
    ) -> DataFrame:
        """For each slice of a skewed group, sum over preceding slices and over all other slices."""
        slice_totals_df = (
            sliced_df.filter(self._in_cut_group())
            .groupBy(_SLICE_COLUMN)
            .agg(*[F.sum(value).alias(name) for name, value in sums.items()])
        )
        total_window = Window.partitionBy(
            *[f"{_SLICE_COLUMN}.{key}" for key in self.keys]
        )
        running_window = total_window.orderBy(_SLICE_COLUMN).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        offset_cols = [
            (F.sum(name).over(window) - F.col(name)).alias(f"_carried_{name}{suffix}")
            for name in sums
            for suffix, window in (("", running_window), ("_total", total_window))
        ]
        return slice_totals_df.select(_SLICE_COLUMN, *offset_cols)
