"""Running aggregates over each key's ordered rows, robust to skew in both key and time.

A window partitioned by key works for ordinary keys, but would sort a hot key in a single task. Rows
with hot keys are range-partitioned into evenly sized slices instead. Windows run within each slice,
and their results are merged with the aggregate of the key's preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    inline,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillvoice.operators.skew import HotKeys
from tillvoice.sources.workspace import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class Measure:
    """An aggregate of `value` whose partial results can be combined with `merge`."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> Measure:
    """Return a measure for the sum of `value`, which is zero for empty input."""
    return Measure(value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0)))


def max_measure(value: Column) -> Measure:
    """Return a measure for the maximum `value` (the latest, for a struct starting with a time)."""
    return Measure(value, F.max, greatest)


def min_measure(value: Column) -> Measure:
    """Return a measure for the minimum `value` (the earliest, for a struct starting with a time)."""
    return Measure(value, F.min, least)


@dataclass(frozen=True)
class Timeline:
    """Rows prepared for any number of running aggregates. Create one with `Timeline.of`."""

    key: str
    order: Sequence[str]
    ordinary: DataFrame
    # Rows with hot keys, if any, tagged with their slice id.
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        keys_like: DataFrame | None = None,
    ) -> "Timeline":
        """Build a timeline. Ties in `order` are broken arbitrarily, and null keys form one group.

        `keys_like` is a cheaper DataFrame with roughly the same key distribution as `df`.
        """
        # Slicing needs a second pass, so it is only worthwhile for keys that fill a partition.
        hot_keys = HotKeys.of(df, [key], keys_like, piece=1.0)
        if not hot_keys:
            return cls(key, order, df)
        partitioned = df.where(hot_keys.is_hot()).repartitionByRange(
            key, *order, F.hash(*df.columns)
        )
        # Spark resamples the range bounds on each action, so the slices must be materialized.
        sliced = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
        return cls(key, order, df.where(~hot_keys.is_hot()), sliced)

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE))

    def where(self, condition: Column) -> "Timeline":
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def look_back(self, **measures: Measure) -> "Timeline":
        """Add a column for each measure, aggregated over the preceding rows with the same key."""
        return self._scan(asc, measures)

    def look_ahead(self, **measures: Measure) -> "Timeline":
        """Add a column for each measure, aggregated over the following rows with the same key."""
        return self._scan(desc, measures)

    def _scan(
        self, direction: Callable[[str], Column], measures: dict[str, Measure]
    ) -> "Timeline":
        def build_running_aggs(
            keys: list[str], get_initial: Callable[[str], Column]
        ) -> dict[str, Column]:
            row_window = _preceding_rows_window(
                keys, [direction(column) for column in self.order]
            )
            return {
                name: measure.merge(
                    measure.aggregate(measure.value).over(row_window), get_initial(name)
                )
                for name, measure in measures.items()
            }

        ordinary = self.ordinary.withColumns(
            build_running_aggs([self.key], lambda _: lit(None))
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary)

        slice_window = _preceding_rows_window([self.key], [direction(_SLICE)])
        prefix_aggs = (
            m.aggregate(name).over(slice_window).alias(name)
            for name, m in measures.items()
        )
        slice_key = struct(self.key, _SLICE)
        slice_prefixes = (
            self.sliced.groupBy(self.key, _SLICE)
            .agg(*(m.aggregate(m.value).alias(name) for name, m in measures.items()))
            .select(slice_key.alias("_into"), struct(*prefix_aggs).alias("_carried"))
        )
        # Slices are ordered by key, so the broadcast has one row per hot key plus one per boundary.
        sliced = (
            self.sliced.join(broadcast(slice_prefixes), slice_key == col("_into"))
            .withColumns(
                build_running_aggs([self.key, _SLICE], col("_carried").getField)
            )
            .drop("_into", "_carried")
        )
        return replace(self, ordinary=ordinary, sliced=sliced)


def _preceding_rows_window(keys: list[str], order: list[Column]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def aggregate_events_in_range(
    probes: DataFrame,
    events: DataFrame,
    on: str,
    start: Column,
    end: Column,
    time: Column,
    latest: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the events matching each probe row's key between `start` and `end`, inclusive.

    Equivalent to a range join followed by a group by, without generating the joined pairs: the
    count is the difference between running counts at the two bounds. Null keys and times never
    match.

    Args:
        probes: distinct rows on which `start` and `end` are evaluated.
        events: rows on which `time` is evaluated. Only the join key `on` is shared with `probes`.
        latest: columns to take from the latest event. Ties go to the greatest values.
        keys_like: a cheap DataFrame with roughly the combined key distribution of both inputs.

    Returns:
        `probes` with an `events` count and the `latest` columns, which are null if nothing matches.
    """
    start_marker, event_marker, end_marker = -1, 0, 1
    marker = col("_side")
    bounds = (
        struct(when(start <= end, bound).alias("_time"), lit(sign).alias("_side"))
        for bound, sign in ((start, start_marker), (end, end_marker))
    )
    boundary_rows = probes.select("*", inline(array(*bounds)))
    event_rows = events.where(col(on).isNotNull() & time.isNotNull()).select(
        on, time.alias("_time"), lit(event_marker).alias("_side"), *latest
    )
    combined = boundary_rows.unionByName(event_rows, allowMissingColumns=True)
    timeline = Timeline.of(combined, on, ["_time", "_side"], keys_like).look_back(
        _count=total((marker == event_marker).cast("int")),
        _latest=max_measure(when(marker == event_marker, struct("_time", *latest))),
    )
    return (
        timeline.rows.where(marker != event_marker)
        .groupBy(*probes.columns)
        .agg(
            F.sum(marker * col("_count")).alias("events"),
            *(
                F.max(when(marker == end_marker, col("_latest")[name])).alias(name)
                for name in latest
            ),
        )
        .withColumns({name: when(col("events") > 0, col(name)) for name in latest})
    )
