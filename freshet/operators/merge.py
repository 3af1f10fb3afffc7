"""Delete-and-insert merge of batches into a table: each batch replaces the rows that it matches.

What a batch matches depends only on the batch, never on the current state of the table. So any
number of batches can be applied at once instead of sequentially: every rule reduces the batches to
a narrow table of delete markers, or ``claims`` ("key 7, as of 14:00", "week 2836, as of 14:15"),
and a row is retained unless a later marker covers it. This takes one anti-join per rule,
regardless of the number of batches and tenants.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from freshet.functions.text import name_sql
from freshet.operators.columns import union_all
from freshet.operators.keys import lookup_join
from freshet.operators.ranges import (
    END,
    START,
    WEEK,
    week_index_sql,
    split_ranges_by_week,
    within_segment_sql,
)
from freshet.workspace import materialize

CLAIMED_AT = "_claimed_at"


class MatchRule:
    """Base class for rules that define which rows a batch matches. Nulls never match.

    ``only`` is a SQL predicate on the columns that identify a batch. It restricts the rule to some
    batches, so that batches with different rules can be merged into one table.
    """

    def __init__(self, *columns: str, only: str = "true"):
        if not columns:
            raise ValueError("A merge rule needs at least one column.")
        self.columns = columns
        self.only = only
        self.is_complete_sql = " AND ".join(
            f"{name_sql(column)} IS NOT NULL" for column in columns
        )

    def claims(
        self, merge: "Merge", df: DataFrame, batches: DataFrame, extents: DataFrame
    ) -> DataFrame:
        """Return the distinct delete markers that ``batches`` apply to ``df``, each with its latest ``CLAIMED_AT``."""
        raise NotImplementedError

    def join(
        self, merge: "Merge", df: DataFrame, markers: DataFrame, how: str
    ) -> DataFrame:
        """Return the rows that are covered (``semi``) or not covered (``anti``) by a later delete marker."""
        condition = f"{merge.is_later_sql} AND {self.is_complete_sql}"
        return lookup_join(df, markers, merge.scoped(*self.columns), how, condition)


class KeyMatch(MatchRule):
    """Matches rows that equal a row of the batch on all key columns."""

    def claims(self, merge, df, batches, extents):
        return merge.latest_claims(self.held(batches), self.columns)

    def held(self, batches: DataFrame) -> DataFrame:
        """Return the rows of ``batches`` that this rule applies to and that have no null key column."""
        return batches.filter(self.only).filter(self.is_complete_sql)


class PerColumnMatch(MatchRule):
    """Matches rows whose value in each column occurs somewhere in that column of the batch.

    The values need not occur together: a batch of (1, 1) and (2, 2) also matches (1, 2).
    """

    def claims(self, merge, df, batches, extents):
        def get_distinct_values(column: str) -> DataFrame:
            batch_rows = KeyMatch(column, only=self.only).held(batches)
            batch_rows = batch_rows.withColumns(
                {"_batch": struct(*merge.batch_columns), CLAIMED_AT: col(merge.order)}
            )
            return (
                merge.in_scope(batch_rows)
                .select(*map(name_sql, merge.scoped(column, "_batch", CLAIMED_AT)))
                .distinct()
            )

        # Test only the combinations that occur in the table, to avoid a cross join of the batch's values.
        first_column, *other_columns = self.columns
        keys = [name_sql(column) for column in merge.scoped(*self.columns)]
        matched_df = lookup_join(
            df.select(*keys).distinct(),
            get_distinct_values(first_column),
            merge.scoped(first_column),
            "inner",
        )
        for column in other_columns:
            matched_df = lookup_join(
                matched_df,
                get_distinct_values(column),
                merge.scoped(column, "_batch", CLAIMED_AT),
                "semi",
            )
        return matched_df.groupBy(*keys).agg(F.max(CLAIMED_AT).alias(CLAIMED_AT))


class RangeMatch(MatchRule):
    """Matches rows whose value lies between the batch's minimum and maximum, inclusive."""

    def __init__(self, column: str, only: str = "true"):
        super().__init__(column, only=only)
        self.value = self.low = self.high = name_sql(column)
        self.bounds = name_sql(f"min_{column}"), name_sql(f"max_{column}")

    def claims(self, merge, df, batches, extents):
        return merge.latest_claims(self.pieces(merge, extents), [WEEK, START, END])

    def pieces(self, merge: "Merge", extents: DataFrame) -> DataFrame:
        """Split the range of every batch that this rule applies to into weekly segments."""
        return split_ranges_by_week(
            extents.filter(self.only), *self.bounds, merge.batch_columns
        )

    def join(self, merge, df, markers, how):
        with_week_df = df.selectExpr("*", f"{week_index_sql(self.value)} AS {WEEK}")
        condition = f"{merge.is_later_sql} AND {within_segment_sql(self.value)}"
        return lookup_join(
            with_week_df, markers, merge.scoped(WEEK), how, condition
        ).drop(WEEK)


class DateRangeMatch(RangeMatch):
    """A ``RangeMatch`` that compares calendar days and ignores the time of day."""

    def __init__(self, column: str, only: str = "true"):
        super().__init__(column, only)
        self.value = self.low = self.high = f"CAST({name_sql(column)} AS date)"


class RequestedDaysMatch(DateRangeMatch):
    """Matches rows in the batch's requested date range, regardless of the dates it returned.

    Unlike a plain ``RangeMatch``, this detects upstream deletes at the edges of the range.
    """

    def __init__(
        self, column: str, start_column: str, end_column: str, only: str = "true"
    ):
        super().__init__(column, only)
        self.low = name_sql(start_column)
        self.high = name_sql(end_column)


@dataclass(frozen=True)
class Merge:
    """A merge strategy in which a batch removes the older rows matched by any of the ``rules``.

    ``order`` names the column holding a batch's pull time. Batches with the same pull time never
    remove each other's rows, and rows with a null pull time are older than every batch. With a
    ``tenant`` column, a batch affects only rows of its own tenant and rows with a null tenant.
    ``request`` names additional columns that distinguish batches with the same tenant and pull time.
    If every row has a tenant, disabling ``tenantless_rows`` halves the number of delete markers.
    """

    rules: Sequence[MatchRule]
    order: str = "pulled_at"
    tenant: str | None = None
    request: Sequence[str] = ()
    tenantless_rows: bool = True

    def apply(
        self, target: DataFrame, batches: DataFrame, extents: DataFrame | None = None
    ) -> DataFrame:
        """Merge all ``batches`` into ``target``, as if they were applied sequentially by ``order``."""
        return self.survivors(union_all([target, batches]), batches, extents)

    def apply_one(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        """Merge a single batch per tenant into a table that has no ``order`` column."""
        single_batch_merge = replace(self, order="_is_new")
        return single_batch_merge.apply(
            target, batch.withColumn("_is_new", lit(1))
        ).drop("_is_new")

    def survivors(
        self, df: DataFrame, batches: DataFrame, extents: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` that no later batch removes. Pass ``extents`` if already materialized."""
        retained_df = df
        for rule, markers in self._claims(df, batches, extents):
            retained_df = rule.join(self, retained_df, markers, "anti")
        return retained_df

    def removed(
        self, df: DataFrame, batches: DataFrame, extents: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` that a later batch removes, each once."""
        retained_df, removed_dfs = df, [df.filter("false")]
        for rule, markers in self._claims(df, batches, extents):
            removed_dfs.append(rule.join(self, retained_df, markers, "semi"))
            retained_df = rule.join(self, retained_df, markers, "anti")
        return union_all(removed_dfs)

    def extents(self, batches: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row per batch, with the bounds for each range rule and any additional ``aggregates``."""
        bounds = [
            expr(f"{agg_function}({value_sql}) AS {name}")
            for rule in self.spans
            for agg_function, value_sql, name in zip(
                ("min", "max"), (rule.low, rule.high), rule.bounds
            )
        ]
        return batches.groupBy(*self.batch_columns).agg(*aggregates, *bounds)

    def stored_extents(self, batches: DataFrame) -> DataFrame | None:
        """Materialize the ``extents`` to the shared folder, or return None if no rule needs them.

        Spark then knows the size of the range delete markers at planning time, and while they are
        small it broadcasts them instead of shuffling the rows.
        """
        return materialize(self.extents(batches)) if self.spans else None

    @property
    def spans(self) -> list[RangeMatch]:
        return [rule for rule in self.rules if isinstance(rule, RangeMatch)]

    def used_by(self, extents: DataFrame) -> "Merge":
        """Return this merge without the rules that apply to no batch, since each rule costs a join."""
        if len({rule.only for rule in self.rules}) < 2:
            return self
        used_flags = extents.selectExpr(
            *[f"any({rule.only})" for rule in self.rules]
        ).first()
        return replace(self, rules=list(compress(self.rules, used_flags)))

    def sole_span(self, column: str) -> RangeMatch | None:
        """Return the range rule on ``column`` if it is the only rule; rows outside the range then can't change."""
        is_only_rule = [(type(rule), rule.columns) for rule in self.rules] in (
            [(RangeMatch, (column,))],
            [(DateRangeMatch, (column,))],
        )
        return self.spans[0] if is_only_rule else None

    @property
    def sole_key_column(self) -> str | None:
        """The first key column if ``KeyMatch`` is the only rule; rows whose value there is in no batch can't change."""
        return (
            self.rules[0].columns[0]
            if [type(rule) for rule in self.rules] == [KeyMatch]
            else None
        )

    @property
    def batch_columns(self) -> list[str]:
        """The columns that identify a batch."""
        return self.scoped(self.order, *self.request)

    @property
    def is_later_sql(self) -> str:
        """The SQL predicate that checks whether a delete marker is later than a row."""
        return f"({self.order} IS NULL OR {self.order} < {CLAIMED_AT})"

    def scoped(self, *columns: str) -> list[str]:
        """Return ``columns`` with the tenant column prepended, if there is one."""
        return list(dict.fromkeys([self.tenant, *columns] if self.tenant else columns))

    def in_scope(self, markers: DataFrame) -> DataFrame:
        """Duplicate each delete marker for the null tenant, so that one equi-join matches the same or a null tenant."""
        if not (self.tenant and self.tenantless_rows):
            return markers
        return markers.withColumn(
            self.tenant, expr(f"explode(array_distinct(array({self.tenant}, NULL)))")
        )

    def latest_claims(self, markers: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Deduplicate delete markers by tenant and ``columns``, keeping the latest."""
        grouped = self.in_scope(markers).groupBy(*map(name_sql, self.scoped(*columns)))
        return grouped.agg(expr(f"max({self.order}) AS {CLAIMED_AT}"))

    def _claims(self, df, batches, extents) -> list[tuple[MatchRule, DataFrame]]:
        extents = self.stored_extents(batches) if extents is None else extents
        # Apply range rules first: they have few markers, and the rows they remove need not be shuffled by key.
        rules = sorted(self.rules, key=lambda rule: not isinstance(rule, RangeMatch))
        return [(rule, rule.claims(self, df, batches, extents)) for rule in rules]
