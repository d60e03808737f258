"""Hard deletes under foreign-key rules.

A database follows its foreign keys when rows are deleted: some references delete the row that holds them, some are
cleared, and some forbid the delete. Here the same rules run over whole tables: rows to delete are followed from table to
table with joins on the key, and what may not go is held back first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CASCADE, CLEAR, BLOCK = "cascade", "clear", "block"


@dataclass(frozen=True)
class ForeignKey:
    """``child.column`` refers to a row of ``parent``; ``on_delete`` says what happens when that row is deleted."""

    child: str
    column: str
    parent: str
    on_delete: str


# The references between the supplier tables.
FOREIGN_KEYS = (
    ForeignKey("firm_sites", "company_id", "firms", CASCADE),
    ForeignKey("firm_caps", "company_id", "firms", CASCADE),
    ForeignKey("firm_caps", "facility_id", "firm_sites", CLEAR),
    ForeignKey("firm_caps", "capability_id", "cap_terms", BLOCK),
    ForeignKey("firm_caps", "verified_by", "users", BLOCK),
    ForeignKey("firm_certs", "company_id", "firms", CASCADE),
    ForeignKey("firm_certs", "facility_id", "firm_sites", CLEAR),
    ForeignKey("firm_certs", "verified_by", "users", BLOCK),
    ForeignKey("ownership_claims", "company_id", "firms", CASCADE),
    ForeignKey("ownership_claims", "user_id", "users", CASCADE),
    ForeignKey("ownership_claims", "reviewed_by", "users", BLOCK),
    ForeignKey("buyer_profiles", "user_id", "users", CASCADE),
    ForeignKey("leads", "company_id", "firms", CASCADE),
    ForeignKey("leads", "buyer_user_id", "users", CLEAR),
    ForeignKey("leads", "search_id", "search_log", BLOCK),
    ForeignKey("search_log", "user_id", "users", CLEAR),
)
# The key of each table that has another one than ``id``.
KEYS = {"buyer_profiles": "user_id", "cap_terms": "pos"}


@dataclass
class Deletion:
    """What a delete does: ``gone`` has the keys of deleted rows by table, ``blocked`` the keys that had to stay."""

    root: str
    gone: dict[str, DataFrame]
    blocked: DataFrame
    rules: Sequence[ForeignKey]
    keys: Mapping[str, str]

    def cleared_columns(self, table: str) -> list[ForeignKey]:
        return [r for r in self.rules if r.child == table and r.on_delete == CLEAR and r.parent in self.gone]

    def left(self, name: str, table: DataFrame) -> DataFrame:
        """The rows of a table that stay, before references are cleared."""
        if name not in self.gone:
            return table
        return table.join(self.gone[name].withColumnRenamed("key", self.keys.get(name, "id")), self.keys.get(name, "id"), "left_anti").select(*table.columns)

    def apply(self, name: str, table: DataFrame) -> DataFrame:
        """The table after the delete."""
        after = self.left(name, table)
        for rule in self.cleared_columns(name):
            held, empty = after.filter(F.col(rule.column).isNotNull()), after.filter(F.col(rule.column).isNull())
            parents = self.gone[rule.parent].select(F.col("key").alias(rule.column), F.lit(True).alias("_gone"))
            value = F.when(F.col("_gone").isNull(), F.col(rule.column)).alias(rule.column)
            after = held.join(parents, rule.column, "left").select(*[value if c == rule.column else F.col(c) for c in table.columns]).union(empty)
        return after

    def cleared(self, name: str, table: DataFrame) -> DataFrame:
        """(row_id, column) of each reference that the delete clears in a table."""
        key, after = self.keys.get(name, "id"), self.left(name, table)
        found = [
            after.join(self.gone[r.parent].withColumnRenamed("key", r.column), r.column, "left_semi").select(F.col(key).cast("long").alias("row_id"), F.lit(r.column).alias("column"))
            for r in self.cleared_columns(name)
        ]
        return reduce(DataFrame.union, found).distinct() if found else after.select(F.col(key).cast("long").alias("row_id"), F.lit("").alias("column")).limit(0)

    def report(self, tables: Mapping[str, DataFrame], cleared: str = "cleared") -> DataFrame:
        """(table_name, row_id, action) of every row that is deleted, changed or kept back."""

        def rows(name: str, found: DataFrame, column: str, action: str) -> DataFrame:
            return found.select(F.lit(name).alias("table_name"), F.col(column).cast("long").alias("row_id"), F.lit(action).alias("action"))

        parts = [rows(self.root, self.blocked, "key", "blocked")]
        parts += [rows(name, keys, "key", "deleted") for name, keys in self.gone.items()]
        parts += [rows(name, self.cleared(name, table).select("row_id").distinct(), "row_id", cleared) for name, table in tables.items() if self.cleared_columns(name)]
        return reduce(DataFrame.union, parts)


def plan_delete(
    tables: Mapping[str, DataFrame], root: str, doomed: DataFrame, rules: Sequence[ForeignKey] = FOREIGN_KEYS, keys: Mapping[str, str] = KEYS
) -> Deletion:
    """Delete the rows of ``root`` whose keys are in ``doomed`` (one column), as far as the rules allow.

    The largest set of these rows goes for which no remaining row still holds a blocking reference to anything deleted. A
    blocking row that is itself deleted blocks nothing. Only tables in ``tables`` take part. References to rows that don't
    exist are left alone. Cascades may not run in a circle.
    """
    rules = [r for r in rules if r.child in tables and (r.parent in tables)]
    wanted = doomed.toDF("key").distinct()
    # The rows that go with each row of the root table: (key, root), where root is what takes them along.
    taken = {root: wanted.select("key", F.col("key").alias("root"))}
    for name in cascade_order(root, rules):
        found = [
            tables[name].select(F.col(keys.get(name, "id")).alias("key"), F.col(r.column).alias("_parent")).join(taken[r.parent].withColumnRenamed("key", "_parent"), "_parent").select("key", "root")
            for r in rules
            if r.child == name and r.on_delete == CASCADE and r.parent in taken
        ]
        taken[name] = reduce(DataFrame.union, found).distinct()
    blocking = [r for r in rules if r.on_delete == BLOCK and r.parent in taken]
    if not blocking:
        return Deletion(root, {name: rows.select("key").distinct() for name, rows in taken.items()}, wanted.limit(0), rules, keys)
    held = held_back(tables, taken, blocking, keys)
    gone = {name: rows.join(held, "root", "left_anti").select("key").distinct() for name, rows in taken.items()}
    # A row that two roots take along goes if either does, unless a blocking reference holds it; held_back keeps both roots then.
    return Deletion(root, gone, held.withColumnRenamed("root", "key"), rules, keys)


def cascade_order(root: str, rules: Sequence[ForeignKey]) -> list[str]:
    """The tables that a delete in ``root`` can reach, each behind all those that it is reached from."""
    below = {r.child: {x.parent for x in rules if x.child == r.child and x.on_delete == CASCADE} for r in rules if r.on_delete == CASCADE}
    reached = {root}
    while more := {child for child, parents in below.items() if parents & reached} - reached:
        reached |= more
    order = [root]
    while rest := reached - set(order):
        ready = sorted(t for t in rest if not (below[t] & reached) - set(order))
        if not ready:
            raise ValueError(f"cascading deletes run in a circle through {', '.join(sorted(rest))}")
        order += ready
    return order[1:]


def held_back(tables: Mapping[str, DataFrame], taken: Mapping[str, DataFrame], blocking: Sequence[ForeignKey], keys: Mapping[str, str]) -> DataFrame:
    """The roots that have to stay, as column ``root``.

    A root stays if a blocking reference to something that it takes along is in a row that stays. Roots that stay make more
    rows stay, so this repeats until nothing changes: as often as the longest chain of such references. Only references to
    rows about to be deleted are looked at again, and they are written once.
    """
    references = []
    for r in blocking:
        key = F.col(keys.get(r.child, "id"))
        rows = tables[r.child].filter(F.col(r.column).isNotNull()).select(key.alias("key"), F.col(r.column).alias("_parent"))
        rows = rows.join(taken[r.parent].select(F.col("key").alias("_parent"), F.col("root").alias("holds")), "_parent").select("key", "holds")
        if r.child in taken:
            own = taken[r.child].groupBy("key").agg(F.collect_set("root").alias("own"))
            rows = rows.join(own, "key", "left")
        else:
            rows = rows.withColumn("own", F.lit(None).cast(rows.select(F.array("holds")).schema[0].dataType))
        references.append(rows.select("holds", F.coalesce("own", F.array().cast(rows.schema["own"].dataType)).alias("own")).distinct())
    edges = reduce(DataFrame.union, references).distinct().checkpoint(eager=True)
    held = edges.filter(F.size("own") == 0).select(F.col("holds").alias("root")).distinct().checkpoint(eager=True)
    waiting = edges.filter(F.size("own") > 0)
    while True:
        may_go = waiting.select("holds", "own", F.explode("own").alias("root")).join(held, "root", "left_anti").select("holds", "own").distinct()
        more = waiting.join(may_go, ["holds", "own"], "left_anti").select(F.col("holds").alias("root")).distinct().join(held, "root", "left_anti").checkpoint(eager=True)
        if more.isEmpty():
            return held
        held = held.union(more).checkpoint(eager=True)
