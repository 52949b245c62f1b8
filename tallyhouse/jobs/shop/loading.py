"""Load and modify the shop tables while enforcing their constraints."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, date_add, lit, md5

from tallyhouse.errors import VerificationError
from tallyhouse.jobs.common import AS_OF, job, resolve_output_dir, publish_report
from tallyhouse.operators import constraints
from tallyhouse.operators.constraints import Check, ForeignKey, in_range, one_of
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.series import pseudo_random, generate_series
from tallyhouse.operators.table_changes import TableRules, delete_where, update_where
from tallyhouse.sources.batches import BatchTable
from tallyhouse.sources.parquet import publish
from tallyhouse.sources.tables import load_table

USER_STATUSES = ("active", "inactive", "suspended")
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
MAX_AGE = 255
MAX_QUANTITY = 65_535

# Each table's primary key. Parent tables are listed before their children.
PRIMARY_KEYS = {
    "app_users": "user_id",
    "products": "product_id",
    "shop_orders": "order_id",
    "order_items": "item_id",
}
# Each child table's foreign key column and parent table.
FOREIGN_KEYS = {
    "shop_orders": ("user_id", "app_users"),
    "order_items": ("order_id", "shop_orders"),
}

SEED_USER_SCHEMA = (
    "user_id bigint, username string, email string, created_date date, age int"
)


@job
def load_shop_database(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate and load the four exported tables, and return row counts by table and outcome.

    Valid rows are written to ``<table>/outcome=loaded`` and rejected rows to one partition per
    rejection reason. A child row whose parent was rejected is treated as an orphan.
    """
    out_dir = resolve_output_dir(spark, out_dir, "shop-database")
    published: dict[str, DataFrame] = {}
    for table, primary_key in PRIMARY_KEYS.items():
        foreign_keys = []
        if table in FOREIGN_KEYS:
            column, parent = FOREIGN_KEYS[table]
            loaded_parents = published[parent].filter(
                col("outcome") == constraints.LOADED
            )
            foreign_keys.append(ForeignKey(column, loaded_parents))
        source = load_table(spark, data_dir, table)
        validated = constraints.with_outcome(
            source, _get_table_checks(table), foreign_keys, primary_key
        )
        published[table] = publish(validated, f"{out_dir}/{table}", ["outcome"])
    outcomes = union_all(
        df.select(lit(table).alias("table_name"), "outcome")
        for table, df in published.items()
    )
    return outcomes.groupBy("table_name", "outcome").agg(
        F.count("*").alias("row_count")
    )


def _get_table_checks(table: str) -> list[Check]:
    """Return a table's check constraints in evaluation order."""
    return {
        "app_users": [
            one_of("bad_status", "status", USER_STATUSES),
            in_range("out_of_range", "age", 0, MAX_AGE),
        ],
        "products": [in_range("out_of_range", "stock_quantity", 0)],
        "shop_orders": [one_of("bad_status", "status", ORDER_STATUSES)],
        "order_items": [in_range("out_of_range", "quantity", 0, MAX_QUANTITY)],
    }[table]


@job
def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported rows whose foreign key references a missing parent row."""
    orphan_dfs = []
    for table, (column, parent) in FOREIGN_KEYS.items():
        children = load_table(spark, data_dir, table)
        primary_key = PRIMARY_KEYS[table]
        foreign_key = ForeignKey(column, load_table(spark, data_dir, parent))
        orphan_dfs.append(
            constraints.find_orphans(children, foreign_key, primary_key)
            .select(lit(table), primary_key, lit(parent), column)
            .toDF("table_name", "row_id", "parent_table", "missing_id")
        )
    return union_all(orphan_dfs)


@job
def update_users_returning(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Increment every active user's age, and return the updated rows with their previous age.

    The updated row count is written to ``report``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "updated-users")
    change = update_where(
        load_table(spark, data_dir, "app_users"),
        col("status") == "active",
        {"age": col("age").cast("bigint") + 1},
        TableRules("user_id", on_update={"updated_at": lit(as_of)}),
    )
    publish(change.next_state, f"{out_dir}/app_users")
    publish_report(spark, out_dir, updated_rows=change.affected.count())
    old_age = col("old.age").cast("bigint").alias("old_age")
    return change.affected.select("user_id", "username", old_age, "age", "updated_at")


@job
def delete_users_cascade(
    spark: SparkSession,
    data_dir: str,
    *,
    status: str = "suspended",
    out_dir: str | None = None,
) -> DataFrame:
    """Delete users with ``status``, cascade to orders and items, and return the deleted row IDs."""
    out_dir = resolve_output_dir(spark, out_dir, "deleted-users")
    before = {
        table: load_table(spark, data_dir, table)
        for table in ("app_users", *FOREIGN_KEYS)
    }
    has_status = col("status") == status
    deletions = {"app_users": delete_where(before["app_users"], has_status, "user_id")}
    for table, (column, parent) in FOREIGN_KEYS.items():
        deletions[table] = deletions[parent].cascade(
            before[table], column, PRIMARY_KEYS[table]
        )
    after = {
        table: publish(d.remaining, f"{out_dir}/{table}")
        for table, d in deletions.items()
    }
    _verify_no_new_orphans(before, after)
    return union_all(
        deletion.deleted.select(
            lit(table).alias("table_name"),
            col(PRIMARY_KEYS[table]).alias("row_id"),
            col("root_id").alias("user_id"),
        )
        for table, deletion in deletions.items()
    )


def _verify_no_new_orphans(
    before: dict[str, DataFrame], after: dict[str, DataFrame]
) -> None:
    for table, (column, parent) in FOREIGN_KEYS.items():
        foreign_key = ForeignKey(column, after[parent])
        orphans = constraints.find_orphans(
            after[table], foreign_key, PRIMARY_KEYS[table]
        )
        if (
            count := orphans.select(column)
            .distinct()
            .join(before[parent], column)
            .count()
        ):
            raise VerificationError(
                f"{table} still has rows of {count} deleted parents"
            )


@job
def generate_seed_users(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: int = 10,
    seed: int = 1,
    out_dir: str | None = None,
) -> DataFrame:
    """Write ``factor`` deterministic synthetic users per existing user, for volume tests."""
    users = load_table(spark, data_dir, "app_users")
    user_count, max_user_id = users.agg(F.count("*"), F.max("user_id")).first()
    number = col("number")
    username = concat(lit("user_"), number.cast("string"))
    seed_users = generate_series(spark, "number", 1, factor * user_count).select(
        (number + (max_user_id or 0)).alias("user_id"),
        username.alias("username"),
        concat(md5(username), lit("@seed.example")).alias("email"),
        date_add(lit(date(2024, 1, 1)), ((number - 1) % 366).cast("int")).alias(
            "created_date"
        ),
        pseudo_random(number, 18, 80, seed).cast("int").alias("age"),
    )
    path = f"{resolve_output_dir(spark, out_dir, 'seed-users')}/seed_users"
    return BatchTable(spark, path, SEED_USER_SCHEMA).append(0, seed_users)
