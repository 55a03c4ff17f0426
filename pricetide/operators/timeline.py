"""Window functions over each key's ordered rows, without handing a hot key to a single task.

Ordinary keys get ordinary windows. Hot keys, found in a sample, are cut into consecutive slices
at sampled bounds. The window runs inside each slice, and one summary row per slice carries what
the other slices need to know. Every row is stored once and shuffled once. The samples only decide
how rows are spread; the result is the same as that of a plain window.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    get,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from pricetide.operators.skew import hot_keys, get_shuffle_partitions
from pricetide.sources.scratch import checkpoint_rows

_MAX_SLICE_ROWS = 5_000_000
_SAMPLED_ROWS_PER_SLICE = 100
_MAX_SAMPLED_ROWS = 1_000_000
_SLICE, _ACROSS = "_slice", "_across"


@dataclass(frozen=True)
class Timeline:
    """Rows with a key and an order that is unique within each key. Build it with ``of``."""

    key: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None
    # The number of slices, until the first window has given each of them a task of its own.
    slices_to_deal: int = 0

    @classmethod
    def of(
        cls, rows: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        rows = checkpoint_rows(rows)
        hot = hot_keys(rows, key)
        if not hot:
            return cls(key, order, rows)
        is_hot = xxhash64(*key).isin(list(hot))
        slices = max(get_shuffle_partitions(rows), sum(hot.values()) // _MAX_SLICE_ROWS)
        place = struct(*key, *order)
        bounds = _sample_range_bounds(
            rows.where(is_hot), place, sum(hot.values()), slices
        )
        sliced = rows.where(is_hot).withColumn(
            _SLICE, _bisect_bounds(place, bounds, slices)
        )
        return cls(key, order, rows.where(~is_hot), sliced, slices)

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE))

    def where(self, condition: Column) -> "Timeline":
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def with_previous(self, name: str, value: Column) -> "Timeline":
        """Add ``value`` as of the nearest earlier row where it is not null."""
        return self._with_neighbour(name, value, "lag", max_by)

    def with_next(self, name: str, value: Column) -> "Timeline":
        """Add ``value`` as of the nearest later row where it is not null."""
        return self._with_neighbour(name, value, "lead", min_by)

    def with_running(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[str], Column] = F.sum,
        combine: Callable[[Column, Column], Column] = operator.add,
    ) -> "Timeline":
        """Add the ``aggregate`` of ``value``, which must not be null, up to and including the row.

        The aggregate must accept its own results, and ``combine`` must do the same for two.
        """

        def so_far(window: WindowSpec) -> Column:
            return aggregate(name).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )

        def before(window: WindowSpec) -> Column:
            return lag(so_far(window)).over(window)

        merged = coalesce(combine(col(_ACROSS), col(name)), name)
        return self._with_window(name, value, so_far, aggregate(name), before, merged)

    def with_total(self, name: str, value: Column) -> "Timeline":
        """Add the sum of ``value`` over all rows of the key."""

        def total(window: WindowSpec) -> Column:
            whole = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return F.sum(name).over(whole)

        return self._with_window(name, value, total, F.sum(name), total, col(_ACROSS))

    def _with_neighbour(
        self, name: str, value: Column, function: str, pick_edge: Callable[..., Column]
    ) -> "Timeline":
        neighbour = expr(f"{function}(`{name}`) IGNORE NULLS").over
        edge = pick_edge(name, when(isnotnull(name), struct(*self.order)))
        return self._with_window(
            name, value, neighbour, edge, neighbour, coalesce(name, _ACROSS)
        )

    def _with_window(
        self,
        name: str,
        value: Column,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        across: Callable[[WindowSpec], Column],
        merged: Column,
    ) -> "Timeline":
        """Put ``value`` in the column ``name``, and replace it by the window function ``within``.

        For hot keys, each slice is also reduced to its ``summary``, ``across`` runs over a key's
        summaries, and ``merged`` combines the two results.
        """

        def windowed(rows: DataFrame, *partition: str) -> DataFrame:
            spec = Window.partitionBy(*partition).orderBy(*self.order)
            return rows.withColumn(name, value).withColumn(name, within(spec))

        ordinary = windowed(self.ordinary, *self.key)
        if self.sliced is None:
            return replace(self, ordinary=ordinary)

        # As a struct, a key with nulls joins like any other.
        keyed = self.sliced.withColumn("_key", struct(*self.key))
        summaries = (
            keyed.withColumn(name, value)
            .groupBy("_key", _SLICE)
            .agg(summary.alias(name))
        )
        carry = across(Window.partitionBy("_key").orderBy(_SLICE)).alias(_ACROSS)
        # Slices are ranges, so there are fewer summaries than hot keys and slices together.
        carried = broadcast(checkpoint_rows(summaries.select("_key", _SLICE, carry)))
        if self.slices_to_deal:
            keyed = keyed.repartitionById(self.slices_to_deal, _SLICE)
        sliced = windowed(keyed, *self.key, _SLICE).join(
            carried, ["_key", _SLICE], "left"
        )
        merged_in = sliced.withColumn(name, merged).drop("_key", _ACROSS)
        return replace(self, ordinary=ordinary, sliced=merged_in, slices_to_deal=0)


def _sample_range_bounds(
    rows: DataFrame, place: Column, n_rows: int, slices: int
) -> Column:
    """A constant, sorted array of the places that cut the rows into about equal slices."""
    wanted = min(_SAMPLED_ROWS_PER_SLICE * slices, _MAX_SAMPLED_ROWS)
    sample = rows.sample(min(1.0, wanted / n_rows), seed=0).agg(
        sort_array(collect_list(place)).alias("places")
    )
    every = ceil(size("places") / slices)
    bounds = F.filter("places", lambda _, number: (number > 0) & (number % every == 0))
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    (text,) = sample.select(to_json(bounds, exact)).first()
    return sort_array(from_json(lit(text), sample.schema["places"].dataType, exact))


def _bisect_bounds(place: Column, bounds: Column, slices: int) -> Column:
    """How many of the bounds are at or before a place, by binary search."""

    def advanced(count: Column, step: Column) -> Column:
        return when(get(bounds, count + step - 1) <= place, count + step).otherwise(
            count
        )

    steps = [1 << bit for bit in reversed(range(slices.bit_length()))]
    return F.aggregate(lit(steps), lit(0), advanced)
