"""Validate submission payloads and webhook requests, and route queue deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.columns import (
    first_match,
    evaluate_once,
    map_values,
    cached_expression,
    struct_of,
)
from sheetwarden.functions.json_reading import DOCUMENT, JsonValue, with_parsed_json
from sheetwarden.options import DEFAULT_OPTIONS, Options

# Payload fields and their defaults. `issue_key` is required; its default is only a placeholder
# for messages that cannot be parsed.
PAYLOAD_DEFAULTS = {
    "issue_key": "UNKNOWN",
    "project_key": "",
    "rcid": "",
    "dataset_type": "",
    "type_of_output": "",
    "type_of_programme": "",
    "secure_link": None,
    "force_revalidation": False,
}
PAYLOAD_FIELDS = tuple(PAYLOAD_DEFAULTS)
_OPTIONAL_STRING_FIELDS = ("project_key", "rcid", "type_of_output", "type_of_programme")

# Boolean strings sent by ticket automations, matched case-insensitively.
_TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
_FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")

# HTTP status codes returned in receipts.
ACCEPTED = 202
UNAUTHORIZED = 401
UNPROCESSABLE = 422

# Error type and message recorded on a dead letter, by route.
_ERROR_TYPES = {"malformed": "ValueError", "exhausted": "RuntimeError"}
_ERROR_MESSAGES = {
    "malformed": "Malformed JSON payload",
    "exhausted": "Exceeded {retries} retries",
}


def normalize_submissions(df: DataFrame) -> DataFrame:
    """Add `valid`, `reject_reason` and the payload fields, parsed from the JSON in `body`.

    Types are strict, missing fields take their defaults and unknown fields are dropped. A
    dropdown `dataset_type` is unwrapped and lower-cased. Invalid rows have null fields.
    """
    return (
        with_parsed_json(df, "body")
        .withColumn("sent", _parse_payload_fields())
        .withColumn("reject_reason", _reject_reason())
        .withColumns(_normalized_fields())
        .drop("document", "sent")
    )


@cached_expression
def _parse_payload_fields() -> Column:
    """Parse the payload into a struct; a field is null if it is missing or of the wrong type."""
    dataset_type = DOCUMENT["dataset_type"]
    parsed_fields = {name: DOCUMENT[name].string() for name in PAYLOAD_FIELDS} | {
        "dataset_type": F.lower(
            F.coalesce(dataset_type.string(), dataset_type["value"].string())
        ),
        "force_revalidation": _parse_boolean(DOCUMENT["force_revalidation"]),
    }
    return evaluate_once(struct_of(**parsed_fields))


@cached_expression
def _normalized_fields() -> dict[str, Column]:
    is_valid = F.col("reject_reason").isNull()
    return {"valid": is_valid} | {
        name: F.when(is_valid, F.coalesce(f"sent.{name}", F.lit(default)))
        for name, default in PAYLOAD_DEFAULTS.items()
    }


def _parse_boolean(value: JsonValue) -> Column:
    text = F.lower(value.string())
    from_string = F.when(text.isin(*_TRUE_STRINGS), True).when(
        text.isin(*_FALSE_STRINGS), False
    )
    # JSON booleans cast to the numbers 1 and 0.
    from_number = map_values(value.cast("double"), {1: True, 0: False})
    return F.when(text.isNotNull(), from_string).otherwise(from_number)


@cached_expression
def _reject_reason() -> Column:
    payload = F.col("sent")
    expected_types = dict.fromkeys(_OPTIONAL_STRING_FIELDS, "a string") | {
        "dataset_type": "a string or an object with a string value",
        "force_revalidation": "a boolean",
    }
    type_errors = [
        (
            payload[name].isNull() & DOCUMENT[name].kind().isNotNull(),
            f"{name} must be {expected_type}",
        )
        for name, expected_type in expected_types.items()
    ]
    is_invalid_link = ~DOCUMENT["secure_link"].kind().isin("STRING", "VOID")
    reasons = [
        (F.col("document").isNull(), "body is not a JSON object"),
        (payload["issue_key"].isNull(), "issue_key is required and must be a string"),
        *type_errors,
        (is_invalid_link, "secure_link must be a string or null"),
    ]
    return evaluate_once(first_match(reasons))


def build_submission_body(**fields: Column) -> Column:
    """Serialize a submission as JSON, using defaults for any payload fields not provided."""
    payload = {
        name: fields.get(name, F.lit(value)) for name, value in PAYLOAD_DEFAULTS.items()
    }
    return F.to_json(struct_of(**payload), {"ignoreNullFields": "false"})


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Normalize webhook requests and add their `status_code` and rejection `reason`.

    The body is validated before the API key, so an invalid body gets a 422 regardless of the key.
    """
    auth_error = F.when(F.col("key_valid").isNull(), "no API key").when(
        ~F.col("key_valid"), "wrong API key"
    )
    status_code = (
        F.when(~F.col("valid"), UNPROCESSABLE)
        .when(F.col("key_valid"), ACCEPTED)
        .otherwise(UNAUTHORIZED)
    )
    return normalize_submissions(requests_df).withColumns(
        {"status_code": status_code, "reason": F.coalesce("reject_reason", auth_error)}
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the requests that were accepted for queueing."""
    return validated_df.where(F.col("status_code") == ACCEPTED)


def receipts(validated_df: DataFrame) -> DataFrame:
    """Return the response to each request."""
    return validated_df.select(
        "request_id", "received_at", "status_code", "issue_key", "reason"
    )


def build_queue_messages(validated_df: DataFrame) -> DataFrame:
    """Build one normalized queue message per accepted request."""
    return filter_accepted(validated_df).select(
        F.concat(F.lit("request-"), F.col("request_id").cast("string")).alias(
            "message_id"
        ),
        "request_id",
        F.col("received_at").alias("enqueued_at"),
        build_submission_body(**{name: F.col(name) for name in PAYLOAD_FIELDS}).alias(
            "body"
        ),
    )


def route_deliveries(
    deliveries_df: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Deduplicate deliveries and add their payload and `route`: malformed, exhausted or process.

    A malformed body gets the default payload. Also works on streams, where every delivery id is
    kept in state indefinitely.
    """
    route = (
        F.when(~F.col("valid"), "malformed")
        .when(F.col("dequeue_count") > options.max_retries, "exhausted")
        .otherwise("process")
    )
    payload = {
        name: F.coalesce(name, F.lit(value)) for name, value in PAYLOAD_DEFAULTS.items()
    }
    # Parse before deduplicating so that only the fields used downstream are shuffled.
    return (
        normalize_submissions(deliveries_df)
        .withColumns({**payload, "route": route})
        .drop("valid")
        .dropDuplicates(["delivery_id"])
    )


def filter_processable(routed_df: DataFrame) -> DataFrame:
    """Return the deliveries routed to the worker for processing."""
    return routed_df.where(F.col("route") == "process")


def dead_letters(routed_df: DataFrame, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Build dead letters for unprocessable deliveries, with the error, payload and raw body."""
    messages = {
        route: template.format(retries=options.max_retries)
        for route, template in _ERROR_MESSAGES.items()
    }
    return routed_df.where(F.col("route") != "process").select(
        "delivery_id",
        F.col("message_id").alias("original_message_id"),
        "dequeue_count",
        F.col("delivered_at").alias("failed_at"),
        map_values("route", _ERROR_TYPES).alias("error_type"),
        map_values("route", messages).alias("error_message"),
        F.struct(*PAYLOAD_FIELDS).alias("payload"),
        F.col("body").alias("raw_body"),
    )


def summarize_attempts(
    deliveries_df: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each message's attempt counts and its status: done, dead or retry."""
    failures = F.count_if(~F.col("attempt_ok"))
    successes = F.count_if("attempt_ok")
    status = F.when(successes > 0, "done").when(failures >= options.max_retries, "dead")
    return (
        deliveries_df.select("delivery_id", "message_id", "attempt_ok", "delivered_at")
        .dropDuplicates(["delivery_id"])
        .groupBy("message_id")
        .agg(
            F.count("*").alias("deliveries"),
            failures.alias("failures"),
            successes.alias("successes"),
            status.otherwise("retry").alias("status"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )
