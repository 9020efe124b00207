"""Edits that replace a list stored within a row: the dishes of a set, the scopes of a promotion.

An edit without a list keeps the stored one, an empty list clears it, and any other
takes its place.  A new list that names a child twice, or one that does
not exist, is refused as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replace_lists(
    parents: DataFrame,
    edits: DataFrame,
    key: str,
    column: str,
    defaults: dict[str, int],
    identity: tuple[str, ...],
    known: DataFrame | None = None,
) -> DataFrame:
    """``parents`` with their lists in ``column`` edited, and the ``result`` of each.

    ``edits`` has at most one row per ``key``, with the new list in ``column``.
    Fields of new children that are null take their value in ``defaults``;
    ``identity`` names the fields by which a child is known.  With
    ``known``, a table of one column, that field of every new child must be in it.
    Results are ``kept``, ``cleared``, ``replaced`` and ``refused``.
    """
    fields = parents.schema[column].dataType.elementType.fields

    def completed(child: Column) -> Column:
        return F.struct(*[F.coalesce(child[f.name], F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name) for f in fields])

    new = edits.select(key, F.transform(column, completed).alias("_new"))
    named = F.transform("_new", lambda child: F.struct(*[child[name] for name in identity]))
    new = new.withColumn("_refused", F.coalesce(F.size(F.array_distinct(named)) < F.size("_new"), F.lit(False)))
    if known is not None:
        name = known.columns[0]
        children = new.select(key, F.explode("_new").alias("_child")).select(key, F.col(f"_child.{name}").alias(name))
        unknown = children.join(known, name, "left_anti").select(key).distinct().withColumn("_unknown", F.lit(True))
        new = new.join(unknown, key, "left").withColumn("_refused", F.col("_refused") | F.col("_unknown").isNotNull()).drop("_unknown")
    result = (
        F.when(F.col("_new").isNull(), F.lit("kept"))
        .when(F.size("_new") == 0, F.lit("cleared"))
        .when(F.col("_refused"), F.lit("refused"))
        .otherwise(F.lit("replaced"))
    )
    edited = parents.join(new, key, "left").withColumn("result", result)
    changed = F.when(F.col("result").isin("cleared", "replaced"), F.col("_new")).otherwise(F.col(column))
    return edited.withColumn(column, changed).select(*parents.columns, "result")


def list_report(edited: DataFrame, key: str, column: str, parent_type: str, child: Callable[[Column], Column]) -> DataFrame:
    """Edited rows as parent_type, parent_id, result and ``children``, in order; ``child`` gives the form of a list's entries."""
    return edited.select(
        F.lit(parent_type).alias("parent_type"),
        F.col(key).alias("parent_id"),
        "result",
        F.sort_array(F.transform(F.coalesce(column, F.array()), child)).alias("children"),
    )
