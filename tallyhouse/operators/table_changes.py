"""Update, insert, upsert and delete, expressed as the next state of an immutable table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tallyhouse.functions.logic import is_true
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.slicing import Order, to_sort_keys
from tallyhouse.operators.windows import first_per_group, row_number, with_windows
from tallyhouse.plans.lineage import materialize


@dataclass(frozen=True)
class TableRules:
    """Rules for populating columns automatically on insert and update."""

    #: Auto-increment column; new IDs continue from the current maximum.
    id_column: str
    #: Default values for columns missing from inserted rows.
    defaults: Mapping[str, Column] = field(default_factory=dict)
    #: Values assigned to every updated row, such as a modification timestamp.
    on_update: Mapping[str, Column] = field(default_factory=dict)


@dataclass(frozen=True)
class TableChange:
    """A table's rows after a change, with its ``columns`` plus an ``action`` column.

    The action is ``kept``, ``updated`` or ``inserted``.
    """

    rows: DataFrame
    columns: list[str]

    @property
    def next_state(self) -> DataFrame:
        return self.rows.select(self.columns)

    @property
    def affected(self) -> DataFrame:
        return self.rows.filter(col("action") != "kept")

    def materialized(self) -> TableChange:
        """Return a checkpointed copy of this change, for callers that read it multiple times."""
        return TableChange(materialize(self.rows), self.columns)


@dataclass(frozen=True)
class Deletion:
    """The remaining and deleted rows. ``root_id`` identifies the row that triggered each delete."""

    remaining: DataFrame
    deleted: DataFrame

    def cascade(
        self, children_df: DataFrame, foreign_key: str, id_column: str
    ) -> Deletion:
        """Cascade the delete to child rows whose ``foreign_key`` references a deleted row."""
        deleted_parents_df = self.deleted.select(foreign_key, "root_id")
        joined_df = salted_join(
            children_df, deleted_parents_df, [foreign_key], "left", spread_by=id_column
        )
        is_deleted = col("root_id").isNotNull()
        return Deletion(
            remaining=joined_df.filter(~is_deleted).select(children_df.columns),
            deleted=joined_df.filter(is_deleted).select(
                *children_df.columns, "root_id"
            ),
        )


def delete_where(target_df: DataFrame, condition: Column, id_column: str) -> Deletion:
    """Delete rows where ``condition`` is true. Rows where it is null are retained."""
    return Deletion(
        remaining=target_df.filter(~is_true(condition)),
        deleted=target_df.filter(condition).withColumn("root_id", col(id_column)),
    )


def update_where(
    target_df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    rules: TableRules,
) -> TableChange:
    """Apply ``assignments`` to rows where ``condition`` is true.

    Assignments are evaluated against the original row, which is also returned as struct ``old``.
    """
    new_values = {
        name: when(condition, value).otherwise(col(name))
        for name, value in {**assignments, **rules.on_update}.items()
    }
    action = when(condition, "updated").otherwise("kept")
    updated_df = target_df.withColumns(
        {**new_values, "old": struct(*target_df.columns), "action": action}
    )
    return TableChange(updated_df, target_df.columns)


def insert_ignore(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    order: Order,
    rules: TableRules,
) -> TableChange:
    """Insert the first source row, by ``order``, for each key missing from ``target_df``."""
    inserted_df = _insert_new_keys(
        target_df, first_per_group(source_df, keys, order), keys, order, rules
    )
    existing_df = target_df.withColumn("action", lit("kept"))
    return TableChange(
        existing_df.unionByName(materialize(inserted_df)), target_df.columns
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    order: Order,
    rules: TableRules,
) -> TableChange:
    """Upsert the latest source row, by ``order``, for each key into ``target_df``.

    Updates overwrite every column shared by the source and target, even with nulls.
    """
    reverse_order = [key.reversed() for key in to_sort_keys(order)]
    latest_df = materialize(first_per_group(source_df, keys, reverse_order))
    update_cols = [name for name in latest_df.columns if name in target_df.columns]
    source_structs_df = latest_df.select(*keys, struct(*update_cols).alias("_proposal"))
    updated_df = update_where(
        target_df.join(source_structs_df, list(keys), "left"),
        col("_proposal").isNotNull(),
        {name: col("_proposal")[name] for name in update_cols},
        rules,
    ).rows.select(*target_df.columns, "action")
    inserted_df = _insert_new_keys(target_df, latest_df, keys, order, rules)
    return TableChange(updated_df.unionByName(inserted_df), target_df.columns)


def _insert_new_keys(
    target_df: DataFrame,
    deduplicated_df: DataFrame,
    keys: Sequence[str],
    order: Order,
    rules: TableRules,
) -> DataFrame:
    """Build the rows to insert for new keys, with defaults and consecutive IDs in ``order``."""
    new_rows_df = materialize(deduplicated_df.join(target_df, list(keys), "left_anti"))
    max_id = target_df.agg(coalesce(F.max(rules.id_column), lit(0))).scalar()
    values = {
        **rules.defaults,
        **{name: col(name) for name in new_rows_df.columns},
        rules.id_column: max_id + col("_number"),
    }
    return with_windows(new_rows_df, [], order, _number=row_number()).select(
        *(
            values.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in target_df.schema
        ),
        lit("inserted").alias("action"),
    )
