"""Generate valid, unique names for the tabs of a workbook."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetwarden.functions.cells import index_of
from sheetwarden.functions.columns import let, cached_expression, struct_of

# Restrictions that spreadsheet applications place on tab names.
_MAX_LENGTH = 31
_ILLEGAL_CHARS = "[]:*?/\\'"

_USED_NAMES_TYPE = (
    "array<struct<stem: string, number: int, name: string, lowered: string>>"
)


@cached_expression
def tab_names(titles: str, prefix: str) -> Column:
    """Generate a case-insensitively unique name for each element of the array column `titles`.

    Each title is prefixed and sanitized into a stem, then gets the first unused name among `stem`,
    `stem_1`, `stem_2` and so on. A suffixed name can collide with a later title's stem, so this
    needs a fold rather than a counter per stem.
    """

    def build_stem(title: Column) -> Column:
        sanitized = F.translate(F.concat(F.lit(prefix), title), _ILLEGAL_CHARS, "")
        return F.substring(sanitized, 1, _MAX_LENGTH)

    reversed_entries = F.aggregate(
        F.transform(titles, build_stem),
        F.array().cast(_USED_NAMES_TYPE),
        _append_unique_name,
    )
    return F.reverse(reversed_entries["name"])


def _append_unique_name(taken: Column, stem: Column) -> Column:
    def keep_first_available(acc: Column, number: Column) -> Column:
        is_available = ~F.array_contains(
            taken["lowered"], F.lower(_numbered(stem, number))
        )
        return F.coalesce(acc, F.when(is_available, number))

    def build_entry(number: Column) -> Column:
        name = _numbered(stem, number)
        return struct_of(stem=stem, number=number, name=name, lowered=F.lower(name))

    # Names are never released, so resume the search after the last suffix used for this stem.
    start = F.coalesce(
        F.get(taken, index_of(taken["stem"], stem))["number"] + 1, F.lit(0)
    )
    candidates = F.sequence(start, start + F.size(taken))
    number = F.aggregate(candidates, F.lit(None).cast("int"), keep_first_available)
    return F.concat(F.array(let(number, build_entry)), taken)


def _numbered(stem: Column, number: Column) -> Column:
    suffix = F.when(number > 0, F.concat(F.lit("_"), number.cast("string"))).otherwise(
        ""
    )
    return F.concat(F.substring(stem, 1, _MAX_LENGTH - F.length(suffix)), suffix)
