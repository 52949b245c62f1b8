"""Denormalize child rows into nested arrays on their parents, for document stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    sort_array,
    struct,
    when,
)

from tallyhouse.operators.slicing import Order
from tallyhouse.operators.windows import top_per_group
from tallyhouse.plans.lineage import materialize
from tallyhouse.plans.sizing import broadcast_if_small

NESTING_LIMIT = 10_000


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    on: str,
    name: str,
    element: Column,
    limit: int = NESTING_LIMIT,
) -> DataFrame:
    """Add a sorted array column ``name`` with one ``element`` per child; empty if there are none.

    A parent with more than ``limit`` children gets a null array and its child count in
    ``excess_children``. Its children are counted but never collected in a single task.
    """
    child_counts = children.groupBy(on).agg(count("*").alias("excess_children"))
    oversized_parents = materialize(child_counts.filter(col("excess_children") > limit))
    nested_df = (
        children.join(broadcast_if_small(oversized_parents), on, "left_anti")
        .groupBy(on)
        .agg(sort_array(collect_list(element)).alias(name))
        .unionByName(oversized_parents, allowMissingColumns=True)
    )
    child_array = when(col("excess_children").isNull(), coalesce(name, array()))
    return parents.join(nested_df, on, "left").withColumn(name, child_array)


def nest_top_children(
    parents: DataFrame,
    children: DataFrame,
    on: str,
    name: str,
    element: Column,
    order: Order,
    size: int,
) -> DataFrame:
    """Add an array column ``name`` with an ``element`` for each of the top ``size`` children."""
    ranked_element = struct("_place", element.alias("element"))
    nested_df = (
        top_per_group(children, [on], order, size, rank="_place")
        .groupBy(on)
        .agg(sort_array(collect_list(ranked_element))["element"].alias(name))
    )
    return parents.join(nested_df, on, "left").withColumn(name, coalesce(name, array()))
