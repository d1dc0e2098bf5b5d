"""Typed access to untrusted JSON.

`from_json` coerces `12` to `"12"` and cannot distinguish a missing field from a null one, so
documents whose types matter are parsed into variants instead.

Both of Spark's parsers stop after the first value and ignore trailing content. To detect it, the
text is wrapped in an envelope: a JSON array of the text followed by its checksum (`seal`). The
checksum is the second element only if the text was exactly one JSON value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.columns import let, evaluate_once, cached_expression

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class JsonValue:
    """A JSON path into the `document` column added by `with_parsed_json`. Index it by key."""

    path: str

    def __getitem__(self, key: str) -> JsonValue:
        return JsonValue(f"{self.path}.{key}")

    def cast(self, data_type: str) -> Column:
        """Cast the value to `data_type`, with null for each part that cannot be cast.

        Only JSON strings can be cast to `binary`, whereas any value can be cast to `string`.
        """
        return F.expr(self._as(data_type))

    def kind(self) -> Column:
        """Return the type name (`STRING`, `BIGINT`, `VOID` for JSON null, etc.); null if absent."""
        # Inferring the full schema of a deeply nested value would overflow the executor's stack.
        return F.expr(f"""case
                when {self._as("struct<>")} is not null then 'OBJECT'
                when {self._as("array<struct<>>")} is not null then 'ARRAY'
                else schema_of_variant({self._as("variant")})
            end""")

    def string(self) -> Column:
        """Return the value if it is a JSON string, else null."""
        return self.cast("binary").cast("string")

    def boolean(self) -> Column:
        """Return the value if it is `true` or `false`, else null."""
        return F.when(self.kind() == "BOOLEAN", self.cast("boolean"))

    def integer(self) -> Column:
        """Return the value if it is a JSON integer of at most 64 bits, else null."""
        return F.when(self.kind() == "BIGINT", self.cast("bigint"))

    def member_names(self) -> Column:
        """Return the object's keys, including those with null values."""
        return F.map_keys(self.cast("map<string,binary>"))

    def has(self, key: str) -> Column:
        """Check whether the object contains `key`, without copying a large value."""
        return F.array_contains(self.member_names(), key)

    def _as(self, data_type: str) -> str:
        return f"try_variant_get(document, '{self.path}', '{data_type}')"


DOCUMENT = JsonValue("$[0]")


def with_parsed_json(df: DataFrame, text: str) -> DataFrame:
    """Add a `document` column, accessed via `DOCUMENT`; null unless `text` is one JSON object."""
    return df.withColumn("document", _parse_document(text))


@cached_expression
def _parse_document(text: str) -> Column:
    def validate_envelope(envelope: Column) -> Column:
        checksum_matches = F.try_variant_get(
            envelope, "$[1].seal", "bigint"
        ) == F.xxhash64(text)
        is_object = F.try_variant_get(envelope, DOCUMENT.path, "struct<>").isNotNull()
        return F.when(checksum_matches & is_object, envelope)

    return evaluate_once(
        let(F.try_parse_json(_wrap_in_envelope(text)), validate_envelope)
    )


@cached_expression
def parse_in_order(text: str, members: str) -> Column:
    """Parse `text` into a struct with the DDL fields `members`; null unless it is one JSON object.

    Unlike a variant, which sorts its keys, maps in the result preserve document order.
    """

    def unwrap_envelope(envelope: Column) -> Column:
        return F.when(F.get(envelope, 1)["seal"] == F.xxhash64(text), envelope[0])

    schema = f"array<struct<{members}, seal: bigint>>"
    return let(
        F.from_json(_wrap_in_envelope(text), schema, _STRICT_JSON_OPTIONS),
        unwrap_envelope,
    )


def _wrap_in_envelope(text: str) -> Column:
    checksum = F.xxhash64(text).cast("string")
    return F.concat(F.lit("["), text, F.lit(',{"seal":'), checksum, F.lit("}]"))
