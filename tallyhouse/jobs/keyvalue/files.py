"""Read and write the append-only command files of a key-value store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.jobs.common import AS_OF, job, resolve_output_dir
from tallyhouse.keyvalue.rewrite import CHUNK_ELEMENTS, rewrite_log
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources import command_files
from tallyhouse.sources.landed_files import read_folder
from tallyhouse.sources.parquet import publish
from tallyhouse.sources.tables import load_for_parsing, load_table


@job
def ingest_command_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Parse command files into a table, up to each file's first truncated or malformed command.

    Corrupt files are recorded in the ``is_damaged=true`` partition with the offset where parsing
    stopped. If ``folder`` is set, its files are read instead of the ``raw_files`` table.
    """
    if folder:
        files = read_folder(spark, folder, dataset="commands")
    else:
        files = load_for_parsing(spark, data_dir, "raw_files").filter(
            col("kind") == "commands"
        )
    path = f"{resolve_output_dir(spark, out_dir, 'command-table')}/commands"
    published = publish(command_files.parse_command_files(files), path, ["is_damaged"])
    commands = published.filter(~col("is_damaged"))
    return commands.select("file_id", "command_no", "cmd", "cache_key", "args")


@job
def rewrite_command_log(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    chunk_elements: int = CHUNK_ELEMENTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the minimal set of commands that rebuilds the store, and return them in chunks.

    Concatenating the part files in filename order yields a single command file. Expiry times
    are absolute, so the file can be loaded at any later time.
    """
    rewritten = rewrite_log(
        load_table(spark, data_dir, "command_log"), as_of, chunk_elements
    )
    chunk_cols = map(col, ["cmd", "cache_key", "arg_count", "chunk", "args"])
    commands = materialize(rewritten).withColumn(
        "encoded", command_files.encode_chunk(*chunk_cols)
    )
    command_files.publish_command_files(
        commands.orderBy("seq", "chunk").select("encoded"),
        f"{resolve_output_dir(spark, out_dir, 'rewritten-log')}/command_files",
    )
    return commands
