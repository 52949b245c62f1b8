"""Explicit schemas and loaders for the bundled jobs' input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Folder

_POINT_TYPE = "struct<lon: double, lat: double>"
_ACCOUNT_TYPE = "struct<username: string, email: string, status: string, age: int, country_code: string>"

SCHEMAS = {
    "app_users": f"""
        user_id bigint, username string, email string, first_name string, last_name string,
        created_at timestamp, updated_at timestamp, status string, age int, country_code string,
        home {_POINT_TYPE}""",
    "shop_orders": """
        order_id bigint, user_id bigint, order_date timestamp, total_amount decimal(10,2),
        status string, shipping_country string""",
    "order_items": """
        item_id bigint, order_id bigint, product_id bigint, quantity int,
        unit_price decimal(10,2)""",
    "products": """
        product_id bigint, product_name string, category string, price decimal(10,2),
        stock_quantity bigint, description string, created_at timestamp, view_count bigint,
        tags array<string>, attributes string,
        reviews array<struct<author: string, rating: int, remark: string>>""",
    "activity_log": f"""
        log_id bigint, user_id bigint, activity_type string, activity_date date, ts timestamp,
        received_at timestamp, points int, details string, page_url string, session_id string,
        device_type string, country_code string, followed_id bigint, room_id bigint,
        during struct<lo: timestamp, hi: timestamp>, signup {_ACCOUNT_TYPE}""",
    "raw_files": """
        file_id bigint, received_at timestamp, kind string, dataset string, body string""",
    "saved_searches": f"""
        search_id bigint, kind string, query_text string, should_text string,
        must_not_text string, category string, min_views bigint, tags array<string>,
        fragment string, centre {_POINT_TYPE}, radius_km double, corners array<{_POINT_TYPE}>""",
    "change_log": f"""
        seq bigint, origin string, txn bigint, ts timestamp, table_name string, op string,
        row_id bigint, old_row {_ACCOUNT_TYPE}, new_row {_ACCOUNT_TYPE}""",
    "command_log": """
        seq bigint, ts timestamp, client_id bigint, cmd string, cache_key string,
        args array<string>""",
    "statement_log": """
        entry_id bigint, host string, ts timestamp, sql_text string, table_name string, op string,
        index_name string, elapsed_us bigint, wait_event string, wait_us bigint, log_level string,
        message string""",
    "lock_samples": """
        host string, ts timestamp, pid bigint, db_user string, sql_text string, locktype string,
        relation_id bigint, page_no int, tuple_no int, transaction_id bigint,
        is_granted boolean""",
    "server_stats": """
        host string, ts timestamp, health string, heap_pct double, disk_pct double,
        pending_tasks int, read_requests bigint, disk_reads bigint, docs_indexed bigint,
        executed_set string,
        table_stats array<struct<table_name: string, seq_scan: bigint, seq_tup_read: bigint,
                                 n_live_tup: bigint, n_dead_tup: bigint>>,
        index_stats array<struct<table_name: string, index_name: string, is_unique: boolean,
                                 idx_scan: bigint, size_bytes: bigint>>""",
    "log_positions": """
        host string, ts timestamp, source_host string, written_lsn string, flushed_lsn string,
        replayed_lsn string, checkpoint_lsn string""",
    "buffer_pages": """
        buffer_id bigint, host string, page_type string, table_name string, index_name string,
        is_dirty boolean""",
    "product_changes": """
        seq bigint, ts timestamp, op string, old_id bigint, new_id bigint,
        new_row struct<product_name: string, category: string, price: decimal(10,2),
                       stock_quantity: bigint>""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
}

_REPARTITION_THRESHOLD_BYTES_PER_CORE = 64 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions to run expensive per-row processing on every core.

    A table with a few small files would be scanned by only one or two tasks, so it is
    repartitioned by its first column (the id). Larger tables are returned without a shuffle.
    """
    df = load_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= num_cores:
        return df
    size_bytes = Folder(spark, table_path(data_dir, name)).size_in_bytes()
    if size_bytes >= num_cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE:
        return df
    return df.repartition(num_cores, df.columns[0])
