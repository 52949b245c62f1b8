"""Validate incoming signup forms and merge them into the user table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collate, lit, lower

from tallyhouse.jobs.common import AS_OF, job, resolve_output_dir, publish_report
from tallyhouse.jobs.shop.loading import MAX_AGE, USER_STATUSES
from tallyhouse.operators import constraints
from tallyhouse.operators.joins import salted_join, tiled_join, union_all
from tallyhouse.operators.table_changes import TableRules, insert_ignore, upsert
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.parquet import publish
from tallyhouse.sources.tables import load_table

_SUBMISSION_ORDER = ["ts", "log_id"]


@job
def validate_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rule violations per signup form, including taken and duplicate usernames."""
    forms = materialize(_load_account_forms(spark, data_dir).drop("ts").distinct())
    checks = [
        constraints.not_null("username_null", "username"),
        constraints.not_null("email_null", "email"),
        constraints.max_length("username_length", "username", 50),
        constraints.max_length("email_length", "email", 100),
        constraints.max_length("country_length", "country_code", 2),
        constraints.one_of("status_enum", "status", USER_STATUSES),
        constraints.in_range("age_range", "age", 0, MAX_AGE),
    ]
    existing_usernames = load_table(spark, data_dir, "app_users").select("username")
    conflicts = salted_join(
        forms, existing_usernames, ["username"], "left_semi", spread_by="log_id"
    )
    duplicates = constraints.find_duplicate_keys(forms, ["username"], "log_id")
    violations = [
        constraints.find_violations(forms, checks).select("log_id", "rule"),
        conflicts.select("log_id", lit("username_taken").alias("rule")),
        duplicates.select("log_id", lit("username_repeated").alias("rule")),
    ]
    return union_all(violations)


@job
def upsert_users(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest complete form per username, and return all users with the action taken.

    Matched users get the form's email and age. Unmatched usernames are inserted as active users.
    """
    out_dir = resolve_output_dir(spark, out_dir, "upserted-users")
    forms = _load_account_forms(spark, data_dir)
    is_incomplete = col("username").isNull() | col("email").isNull()
    publish(forms.filter(is_incomplete).distinct(), f"{out_dir}/incomplete_forms")
    change = upsert(
        load_table(spark, data_dir, "app_users"),
        forms.filter(~is_incomplete).select(
            "username", "email", "age", *_SUBMISSION_ORDER
        ),
        ["username"],
        _SUBMISSION_ORDER,
        _build_user_rules(as_of),
    ).materialized()
    publish(change.next_state, f"{out_dir}/app_users")
    return change.rows.select(
        "user_id",
        "username",
        "email",
        "age",
        "status",
        "created_at",
        "updated_at",
        "action",
    )


@job
def insert_new_users(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Insert the earliest complete form for each new username, and return the inserted users.

    The counts of inserted users and skipped forms are written to ``report``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "inserted-users")
    complete_forms = _load_account_forms(spark, data_dir).dropna(
        subset=["username", "email"]
    )
    forms = complete_forms.fillna("active", ["status"])
    users = load_table(spark, data_dir, "app_users")
    change = insert_ignore(
        users, forms, ["username"], _SUBMISSION_ORDER, _build_user_rules(as_of)
    )
    publish(change.next_state, f"{out_dir}/app_users")
    insert_count = change.affected.count()
    form_count = forms.select("log_id").distinct().count()
    publish_report(
        spark,
        out_dir,
        inserted_rows=insert_count,
        skipped_forms=form_count - insert_count,
    )
    return change.affected.select(
        "user_id", "username", "email", "status", "age", "country_code", "created_at"
    )


@job
def caseless_email_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join signup forms to users on email, ignoring case."""
    join_key = lower("email").alias("folded")
    forms = _load_account_forms(spark, data_dir).select(
        "log_id", col("email").alias("sent"), join_key
    )
    users = load_table(spark, data_dir, "app_users").select(
        "user_id", "email", join_key
    )
    return tiled_join(forms.dropna().distinct(), users, ["folded"]).select(
        "log_id", "user_id", "email", (col("email") == col("sent")).alias("same_case")
    )


@job
def lookalike_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join signup forms to users on username, ignoring case and accents."""
    join_key = collate("username", "UNICODE_CI_AI").alias("folded")
    forms = (
        _load_account_forms(spark, data_dir)
        .select("log_id", "username")
        .dropna()
        .distinct()
    )
    requested_usernames = forms.select(
        "log_id", col("username").alias("requested"), join_key
    )
    users = load_table(spark, data_dir, "app_users").select(
        "user_id", "username", join_key
    )
    matches = tiled_join(requested_usernames, users, ["folded"])
    return matches.select("log_id", "user_id", "requested", "username")


def _load_account_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the signup forms with their ``log_id`` and ``ts``. The result may contain duplicates."""
    log = load_table(spark, data_dir, "activity_log")
    return log.filter(col("activity_type") == "signup").select(
        "log_id", "ts", "signup.*"
    )


def _build_user_rules(as_of: datetime) -> TableRules:
    now = lit(as_of)
    return TableRules(
        id_column="user_id",
        defaults={"status": lit("active"), "created_at": now, "updated_at": now},
        on_update={"updated_at": now},
    )
