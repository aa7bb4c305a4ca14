"""Parse stored JSON responses from a reverse geocoding service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat,
    flatten,
    forall,
    from_json,
    get,
    inline,
    lit,
    schema_of_variant,
    size,
    when,
)

# Text fields are declared as variants: a string column would silently accept numbers and objects.
REPLY_SCHEMA = (
    "struct<status: string, results: array<struct<address: variant,"
    " components: array<struct<name: variant, types: array<variant>>>>>>"
)
_ENVELOPE_SCHEMA = f"replies array<{REPLY_SCHEMA}>, complete boolean, error string"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "error",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_reply_countries(replies: DataFrame) -> DataFrame:
    """Add a ``pais`` column with the first country in ``reply_json``.

    It is null unless the reply is complete JSON that matches the schema and has status ``OK``.
    """
    # The parser ignores trailing content after a value; wrapping it in an envelope makes it fail.
    wrapped_json = concat(
        lit('{"replies": ['), "reply_json", lit('], "complete": true}')
    )
    envelope = inline(
        array(from_json(wrapped_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS))
    )
    is_complete = col("error").isNull() & col("complete") & (size("replies") == 1)

    reply = get("replies", 0)
    components = flatten(array_compact(reply.results.components))
    types = flatten(array_compact(components.types))
    is_well_typed = forall(
        concat(reply.results.address, components["name"], types), _is_string_or_null
    )

    countries = F.filter(
        components, lambda c: array_contains(_to_string_array(c.types), "country")
    )
    first_country = get(array_compact(_to_string_array(countries["name"])), 0)
    country = when(is_complete & (reply.status == "OK") & is_well_typed, first_country)
    return replies.select("*", envelope).select(*replies.columns, country.alias("pais"))


def _is_string_or_null(value: Column) -> Column:
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")


def _to_string_array(values: Column) -> Column:
    return values.cast("array<string>")
