"""What all jobs share: the registry, the reporting instant and output folders."""

from __future__ import annotations

import functools
import inspect
import json
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.errors import OutputConflictError
from tallyhouse.plans.lineage import fresh_folder
from tallyhouse.sources.files import Folder
from tallyhouse.sources.parquet import publish
from tallyhouse.sources.tables import SCHEMAS, table_path

#: The instant at which the input tables were exported. Jobs take it as "now" unless told otherwise.
AS_OF = datetime(2026, 2, 1, tzinfo=UTC)

Job = Callable[..., DataFrame]
_JobT = TypeVar("_JobT", bound=Job)

REGISTRY: dict[str, Job] = {}


def job(function: _JobT) -> _JobT:
    """List a function in the catalogue under its own name, and guard its output folder.

    A job keeps the finished tables that it finds in ``out_dir``, which is right only if they come
    from the same run. So the first call notes there what it was asked, and a later call with
    another job, other parameters or changed input tables raises ``OutputConflictError``.
    """
    signature = inspect.signature(function)

    @functools.wraps(function)
    def guarded(*args: Any, **kwargs: Any) -> DataFrame:
        if kwargs.get("out_dir") is not None:
            call = signature.bind(*args, **kwargs)
            call.apply_defaults()
            _claim_output(function.__name__, **call.arguments)
        return function(*args, **kwargs)

    REGISTRY[function.__name__] = (
        guarded if "out_dir" in signature.parameters else function
    )
    return REGISTRY[function.__name__]


def incremental_job(function: _JobT) -> _JobT:
    """List a job that needs no such guard, because it loads whatever input is new to its output."""
    REGISTRY[function.__name__] = function
    return function


def resolve_output_dir(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """``out_dir`` if the caller chose one, else a new folder for this run."""
    return fresh_folder(spark, label) if out_dir is None else out_dir


def publish_report(spark: SparkSession, out_dir: str, **counts: int) -> None:
    """Store a job's counts as the one-row table ``report``."""
    columns = (lit(count).cast("bigint").alias(name) for name, count in counts.items())
    publish(spark.range(1, numPartitions=1).select(*columns), f"{out_dir}/report")


def _claim_output(
    job_name: str,
    /,
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    **parameters: Any,
) -> None:
    """Each numbered load of an incremental job is a run of its own."""
    folder = parameters.get("folder")
    inputs = (
        [folder]
        if folder
        else [table_path(data_dir.rstrip("/"), name) for name in SCHEMAS]
    )
    run = {"job": job_name} | {name: str(value) for name, value in parameters.items()}
    run |= {
        path: version for path in inputs if (version := Folder(spark, path).version())
    }

    output = Folder(spark, out_dir)
    note = f"_run-{parameters.get('load_number', 0)}.json"
    if not output.holds(note):
        output.write_text(note, json.dumps(run, indent=1))
    elif (earlier := json.loads(output.read_text(note))) != run:
        changed = [name for name in earlier | run if earlier.get(name) != run.get(name)]
        raise OutputConflictError(
            f"{out_dir} holds a run that differs in {changed}; use a new one"
        )
