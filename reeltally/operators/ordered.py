"""Skew-aware window functions over ordered groups that may be too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    when,
)

from reeltally.operators.ranking import SortOrder, number_rows
from reeltally.operators.skew import HeavyKeys

_WHOLE_GROUP = -1


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and ordered within each group.

    Unskewed groups use a regular window. A heavy key's group is split into consecutive, equal-sized slices
    that are processed in parallel and exchange only what the window needs: a partial aggregate or their
    boundary rows. The results match a single window over the whole group, and without heavy keys so does
    the query plan. Keys must not be null.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: SortOrder
    _slice_rows: int | None = None

    @classmethod
    def of(
        cls, df: DataFrame, heavy_keys: HeavyKeys, order: SortOrder
    ) -> "OrderedGroups":
        """Group `df` by `heavy_keys.columns` and split the groups of heavy keys into slices."""
        if not heavy_keys.hashes:
            return cls(df, heavy_keys.columns, order)
        slice_rows = max(1, heavy_keys.task_rows // 2)
        unsliced = df.filter(~heavy_keys.contains_row()).withColumn(
            "_slice", lit(_WHOLE_GROUP)
        )
        numbered = number_rows(
            df.filter(heavy_keys.contains_row()),
            [*heavy_keys.columns, *order],
            "_position",
        ).rows
        sliced = numbered.withColumn("_slice", floor(col("_position") / slice_rows))
        return cls(
            sliced.unionByName(unsliced, allowMissingColumns=True),
            heavy_keys.columns,
            order,
            slice_rows,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, with all columns added so far."""
        return self._rows.drop("_slice", "_position")

    def running_sum(self, **exprs: Column) -> "OrderedGroups":
        """Add a per-group running sum of each named expression, including the current row. Values must not be null."""
        return self._running(
            exprs,
            F.sum,
            lambda slice_sum, prefix_sum: slice_sum + coalesce(prefix_sum, lit(0)),
            0,
        )

    def earlier_max(self, **exprs: Column) -> "OrderedGroups":
        """Add the maximum of each named expression over the group's preceding rows, or null if there are none."""
        return self._running(exprs, F.max, greatest, -1)

    def nearby(
        self,
        max_offset: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> "OrderedGroups":
        """Add window columns that look at most `max_offset` rows back or ahead, such as `lag` and `lead`."""
        if self._slice_rows is None:
            return replace(
                self, _rows=self._rows.withColumns(dict(build_columns(self._window())))
            )
        first_slice, last_slice = (
            floor((col("_position") + offset) / self._slice_rows)
            for offset in (-max_offset, max_offset)
        )
        target_slices = when(
            self._is_sliced(), sequence(greatest(first_slice, lit(0)), last_slice)
        )
        replicated = self._rows.withColumnRenamed("_slice", "_home").withColumn(
            "_slice", explode(target_slices.otherwise(array("_home")))
        )
        result = replicated.withColumns(dict(build_columns(self._window()))).filter(
            col("_slice") == col("_home")
        )
        return replace(self, _rows=result.drop("_home"))

    def _running(
        self,
        exprs: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        frame_end: int,
    ) -> "OrderedGroups":
        """Compute a running aggregate within each slice and combine it with the aggregate of all preceding slices."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        slice_aggs = {
            name: aggregate(expr).over(running_window) for name, expr in exprs.items()
        }
        if self._slice_rows is None:
            return replace(self, _rows=self._rows.withColumns(slice_aggs))
        prefix_cols = {name: f"_carried_{name}" for name in exprs}
        preceding_slices = (
            Window.partitionBy(*self._keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = (
            self._rows.filter(col("_slice") != _WHOLE_GROUP)
            .groupBy(*self._keys, "_slice")
            .agg(
                *(
                    aggregate(expr).alias(prefix_cols[name])
                    for name, expr in exprs.items()
                )
            )
            .withColumns(
                {
                    column: aggregate(col(column)).over(preceding_slices)
                    for column in prefix_cols.values()
                }
            )
        )
        df = self._rows.withColumns(slice_aggs).join(
            prefix_aggs, [*self._keys, "_slice"], "left"
        )
        df = df.withColumns(
            {name: combine(col(name), col(prefix_cols[name])) for name in exprs}
        )
        return replace(self, _rows=df.drop(*prefix_cols.values()))

    def _window(self) -> WindowSpec:
        slice_cols = [] if self._slice_rows is None else ["_slice"]
        return Window.partitionBy(*self._keys, *slice_cols).orderBy(*self._order)

    @staticmethod
    def _is_sliced() -> Column:
        return col("_position").isNotNull()
