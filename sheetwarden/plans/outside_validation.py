"""Run a user-supplied validator over the submitted workbooks on the executors."""

from __future__ import annotations

import functools
import io
import json
import sys
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from sheetwarden.operators.datasets import DATASET_KEY
from sheetwarden.operators.findings import bucket_counts
from sheetwarden.operators.responses import has_passed, parse_runs
from sheetwarden.operators.skew import lookup_join
from sheetwarden.operators.submissions import route_deliveries
from sheetwarden.operators.triage import READY, triage_deliveries
from sheetwarden.operators.validators import Validator
from sheetwarden.options import DEFAULT_OPTIONS, Options
from sheetwarden.sources.isolation import CallResult, call_many_isolated
from sheetwarden.sources.pruning import build_id_pushdown_filter
from sheetwarden.sources.sinks import append, filter_new_rows, read_table_like
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CALL_SCHEMA = pa.struct(
    dict.fromkeys(CallResult._fields, pa.string()) | {"duration_ms": pa.int64()}
)
# Each task must wait for its last hung call to time out, so amortize that wait over many calls.
_CALLS_PER_TASK = 2_000


def run_external_validation(
    warehouse: Warehouse,
    validator: Validator,
    output: str,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Call `validator(workbook file, dataset type)` for the deliveries that have no response yet.

    Deliveries with the same file and type share a call. If it raises, hangs or kills its process,
    only those deliveries fail. Responses are appended to `responses`, which can be used as
    `validator_responses` with the delivery ID as the run ID. Errors are appended to `crashes`.
    Returns the outcome of every delivery that has a response or crashed during this job.
    """
    triaged = triage_deliveries(
        route_deliveries(warehouse["queue_deliveries"], options), warehouse, options
    )
    ready = triaged.where(F.col("status") == READY).select(
        F.col("delivery_id").alias("run_id"), "issue_key", "project_key", *DATASET_KEY
    )
    pending = materialize(filter_new_rows(ready, f"{output}/responses", ["run_id"]))
    requests = pending.select(*DATASET_KEY, F.lit(1).alias("attempt_no")).distinct()
    call_results = call_validator(warehouse, requests, [validator], options).drop(
        "attempt_no", "ending"
    )
    runs = lookup_join(pending, call_results, DATASET_KEY, "inner")
    responses = runs.where("error_type IS NULL").drop("error_type", "error_message")
    crashes = runs.dropna(subset="error_type").drop("response")
    append(crashes, f"{output}/crashes")
    append(responses, f"{output}/responses")
    return _build_outcomes(read_table_like(responses, f"{output}/responses"), crashes)


def call_validator(
    warehouse: Warehouse,
    requests: DataFrame,
    validators: Sequence[Validator],
    options: Options,
) -> DataFrame:
    """Eagerly call a validator for each row of `requests` whose `file_id` has a workbook.

    The row's `attempt_no` selects one of `validators`. Each call runs in its own process, limited
    by `options.call_seconds` and `options.call_bytes`. The `CallResult` fields and `finished_at`
    are added to each row. Up to `options.open_calls` idle, hung calls can time out concurrently.
    """
    validators, timeout, memory_limit = (
        list(validators),
        options.call_seconds,
        options.call_bytes,
    )
    schema = pa.schema([*to_arrow_schema(requests.schema), *_CALL_SCHEMA])
    max_concurrency = max(options.open_calls, 1)

    def iter_calls(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            rows = batch.drop_columns("workbook").to_pylist()
            for row, content in zip(rows, batch["workbook"], strict=True):
                attempt = row["attempt_no"]
                dataset_type = row["dataset_type"]
                get_response = functools.partial(
                    _get_response_json, validators[:attempt][-1], content, dataset_type
                )
                yield row, get_response, attempt * memory_limit

    def validate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row, result in call_many_isolated(
            iter_calls(batches), timeout, max_concurrency
        ):
            yield pa.RecordBatch.from_pylist([row | result._asdict()], schema)

    files = warehouse["dataset_files"].where(
        build_id_pushdown_filter(requests, "file_id")
    )
    workbooks = files.select("file_id", "workbook").dropna()
    num_partitions = max(
        warehouse.spark.sparkContext.defaultParallelism,
        requests.count() // _CALLS_PER_TASK,
    )
    inputs = workbooks.join(requests, "file_id").repartition(
        num_partitions, *DATASET_KEY
    )
    results = inputs.mapInArrow(validate_partition, from_arrow_schema(schema))
    return materialize(results.withColumn("finished_at", F.current_timestamp()))


def _get_response_json(
    validator: Validator, content: pa.Scalar, dataset_type: str | None
) -> str:
    response = validator(io.BytesIO(content.as_py()), dataset_type)
    return response if isinstance(response, str) else json.dumps(response)


def _build_outcomes(responses: DataFrame, crashes: DataFrame) -> DataFrame:
    verdict = F.when(has_passed(), "passed").otherwise("failed")
    completed_runs = parse_runs(responses).withColumns(
        {"outcome": verdict, **bucket_counts()}
    )
    return completed_runs.unionByName(crashes, allowMissingColumns=True).select(
        F.col("run_id").alias("delivery_id"),
        "issue_key",
        *DATASET_KEY,
        F.coalesce("outcome", F.lit("crashed")).alias("outcome"),
        F.col("errors").cast("bigint").alias("error_findings"),
        F.col("passed").cast("bigint").alias("passed_findings"),
        F.isnotnull("error_type").alias("retry"),
        "error_type",
        "duration_ms",
    )
