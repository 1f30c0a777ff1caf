"""Strict, typed access to schemaless JSON.

Spark's parsers are too permissive for messages from the field: they ignore trailing content after the first
value and coerce numbers and arrays to strings. These helpers require the input to be exactly one object,
and return a field's value only if it has the expected JSON type.

To detect trailing content, the input is parsed as the first element of an array, followed by a sentinel.
The sentinel is the second element only if the input is a single complete value. Using the input's own hash
as the sentinel prevents the input from spoofing it.

Functions take column names and build SQL strings, so even a wide schema needs only one JVM call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType, StructType

from sillon.functions.evaluation import with_column_evaluated_once

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flaw')"

# Types the parser would silently coerce to, mapped to the VARIANT schemas that match without coercion.
_TEXT_TYPES = {"string": "'STRING'", "array<string>": "'ARRAY<STRING>', 'ARRAY<VOID>'"}

# VARIANT schema prefixes mapped to JSON type names.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def _if_starts_with_brace(json_col: str, expr: str) -> str:
    return rf"if({json_col} RLIKE r'^\s*\{{', {expr}, NULL)"


def _parse_with_sentinel(json_col: str, fields: list[str]) -> str:
    """Build SQL to parse ``{"items":[<json>,{"_seal":"<hash>"}]}``. ``flaw`` is set on any syntax or type error."""
    wrapped_json = f"""concat('{{"items":[', {json_col}, ',{{"_seal":"', xxhash64({json_col}), '"}}]}}')"""
    schema = (
        f"items array<struct<{', '.join([*fields, '_seal: string'])}>>, flaw string"
    )
    return _if_starts_with_brace(
        json_col, f"from_json({wrapped_json}, '{schema}', {_STRICT_JSON_OPTIONS})"
    )


def _has_valid_sentinel(parsed_expr: str, json_col: str) -> str:
    return f"get({parsed_expr}.items, 1)._seal <=> string(xxhash64({json_col}))"


def _fields_to_parse(schema: StructType) -> list[str]:
    def get_parse_type(data_type: DataType) -> str:
        if isinstance(data_type, StructType):
            return f"struct<{', '.join(_fields_to_parse(data_type))}>"
        return (
            "variant"
            if data_type.simpleString() in _TEXT_TYPES
            else data_type.simpleString()
        )

    return [f"`{field.name}`: {get_parse_type(field.dataType)}" for field in schema]


def _cast_with_type_checks(expr: str, data_type: DataType) -> tuple[str, list[str]]:
    """Return SQL casting ``expr`` to ``data_type``, and predicates that detect mistyped strings or string arrays."""
    if isinstance(data_type, StructType):
        field_casts = {
            field.name: _cast_with_type_checks(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        }
        struct_fields = ", ".join(
            f"{cast_expr} AS `{name}`" for name, (cast_expr, _) in field_casts.items()
        )
        return f"if({expr} IS NULL, NULL, struct({struct_fields}))", [
            c for _, checks in field_casts.values() for c in checks
        ]
    name = data_type.simpleString()
    if name not in _TEXT_TYPES:
        return expr, []
    actual = f"schema_of_variant({expr})"
    expected = _TEXT_TYPES[name]
    return f"if({actual} IN ({expected}), CAST({expr} AS {name}), NULL)", [
        f"{actual} NOT IN ({expected}, 'VOID')"
    ]


def is_json_object(json_col: str) -> Column:
    """Check that the column holds exactly one JSON object with no trailing content. Never returns null."""
    return F.expr(_has_valid_sentinel(_parse_with_sentinel(json_col, []), json_col))


def with_parsed_message(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse ``json_col`` once, adding a ``message`` struct and a ``mistyped`` flag.

    ``message`` is null unless the input is exactly one object. A field is null if it is missing, null
    or of the wrong JSON type; only a type mismatch sets ``mistyped``. Double fields accept any number,
    while integer fields accept only integer literals. Fields not in ``schema`` are ignored.
    """
    cast_expr, mismatch_checks = _cast_with_type_checks("get(_parsed.items, 0)", schema)
    # A corrupt record has a type mismatch or a syntax error. Reparse only those records to tell the two apart.
    is_object = f"if(_parsed.flaw IS NULL, {_has_valid_sentinel('_parsed', json_col)}, {_has_valid_sentinel(_parse_with_sentinel(json_col, []), json_col)})"
    has_type_mismatch = " OR ".join(["_parsed.flaw IS NOT NULL", *mismatch_checks])
    df = with_column_evaluated_once(
        df, "_parsed", _parse_with_sentinel(json_col, _fields_to_parse(schema))
    )
    df = with_column_evaluated_once(
        df, "message", f"if({is_object}, {cast_expr}, NULL)"
    )
    return df.selectExpr(
        "* EXCEPT (_parsed)",
        f"message IS NOT NULL AND ({has_type_mismatch}) IS TRUE AS mistyped",
    )


def with_json_members(df: DataFrame, json_col: str) -> DataFrame:
    """Parse objects with unknown keys into ``members``, a map from each top-level key to a VARIANT.

    The map is null unless the input is exactly one object. For duplicate keys, the last value is kept.
    """
    parsed_expr = _if_starts_with_brace(
        json_col,
        f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))",
    )
    has_sentinel = f"try_variant_get(_parsed, '$[1]', 'bigint') = xxhash64({json_col})"
    members_expr = (
        f"if({has_sentinel}, variant_get(_parsed, '$[0]', 'map<string,variant>'), NULL)"
    )
    return with_column_evaluated_once(
        with_column_evaluated_once(df, "_parsed", parsed_expr), "members", members_expr
    ).drop("_parsed")


def json_type(variant: str) -> Column:
    """Return the type name: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``; null if missing."""
    map_entries = ", ".join(
        f"'{spark_name}', '{json_name}'"
        for spark_name, json_name in _JSON_TYPES.items()
    )
    return F.expr(
        f"map({map_entries})[regexp_substr(schema_of_variant({variant}), '[A-Z]+')]"
    )


def value_if_type(variant: str, data_type: StringType | BooleanType) -> Column:
    """Cast a VARIANT to string or boolean, returning null if its JSON type does not match."""
    type_name = data_type.simpleString()
    return F.expr(
        f"if(schema_of_variant({variant}) = '{type_name.upper()}', CAST({variant} AS {type_name}), NULL)"
    )


def number_member(variant: str, field_name: str) -> Column:
    """Extract a field of a VARIANT object as a double, returning null if it is not a JSON number."""
    # Strings keep their quotes when serialised to JSON, so they fail the cast.
    return F.expr(
        f"""try_cast(to_json(variant_get({variant}, '$["{field_name}"]')) AS double) AS `{field_name}`"""
    )
