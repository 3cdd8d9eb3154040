"""Strict, typed JSON parsing.

Spark's JSON reader coerces numbers to strings when the schema declares a string, and accepts
trailing garbage after a value. Deliveries and feeds need to detect both cases. Variants preserve
the JSON type of every value. Trailing garbage is detected by parsing the text as the first element
of an array whose second element must be a sentinel containing the text's hash.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.evaluation import evaluate_once
from footfall.functions.text import is_blank, sql_literal
from footfall.session import configure

_WHITESPACE = r"[ \t\r\n]*+"
_ZERO = r"-?0(?:\.0++)?(?:[eE][+-]?[0-9]++)?"
_EMPTY_VALUE = rf'\A{_WHITESPACE}(?:null|false|{_ZERO}|""|\[{_WHITESPACE}\]|\{{{_WHITESPACE}\}}){_WHITESPACE}\z'

# Patterns for non-string values that the JSON reader has coerced to strings.
_INTEGER_TEXT = r"-?[0-9]++\z"
_OTHER_TEXT = r'(?:-?[0-9]++[.eE][0-9eE+-]++|-0|"-?Infinity"|true|false)\z|\{|\[\s*+[-0-9tfn"{\[\]]'


@dataclass(frozen=True)
class FieldType:
    """A SQL column type and a regex matching the variant types it accepts.

    `lookalike` matches text that the permissive parser may have coerced from another JSON type.
    """

    sql: str
    variant_types: str
    lookalike: str | None = None


STRING = FieldType("string", "STRING", f"{_INTEGER_TEXT}|{_OTHER_TEXT}")
STRING_OR_INTEGER = FieldType(
    "string", r"STRING|BIGINT|DECIMAL\((19|[23][0-9]),0", _OTHER_TEXT
)
INTEGER = FieldType("bigint", "BIGINT")
NUMBER = FieldType("double", "BIGINT|DECIMAL|DOUBLE", "NaN|-?Infinity")
STRINGS = FieldType("array<string>", "ARRAY<(?:STRING|VOID)>")


def with_json_fields(
    df: DataFrame, json_col: str, fields: Mapping[str, FieldType]
) -> DataFrame:
    """Add a column per field, plus `is_object`: whether `json_col` is exactly one JSON object.

    Missing fields and fields of the wrong JSON type are null. Every row goes through the
    permissive parser, which is three times as fast. Only rows that fail to parse or may contain
    coerced values are reparsed as variants.
    """
    checks = ["_complete"] + [
        f"{_starts_with_sql(f'string(`{name}`)', field_type.lookalike)} IS NOT TRUE"
        for name, field_type in fields.items()
        if field_type.lookalike
    ]
    parsed_df = _parse_permissive(df, json_col, fields)
    parsed_df = parsed_df.withColumn(
        "_trusted", evaluate_once(F.expr(" AND ".join(checks)))
    )
    return _with_variant_object(parsed_df, json_col, ~F.col("_trusted")).selectExpr(
        *(f"`{name}`" for name in df.columns),
        "_trusted OR _object IS NOT NULL AS is_object",
        *(
            f"IF(_trusted, `{name}`, {variant_field_sql('_object', name, field_type)}) AS `{name}`"
            for name, field_type in fields.items()
        ),
    )


def explode_json_fields(df: DataFrame, json_col: str) -> DataFrame:
    """Explode each object in `json_col` into one row per top-level field, with `field` and `kind`.

    `kind` is the JSON type, with numbers split into "integer" (64-bit) and "number" (all others).
    Rows that do not hold a JSON object are dropped.
    """
    objects_df = _with_variant_object(df, json_col, F.lit(True))
    fields_df = df.sparkSession.tvf.variant_explode(F.col("_object").outer()).alias(
        "_fields"
    )
    json_type_expr = """
        CASE left(schema_of_variant(_fields.value), 4)
            WHEN 'STRI' THEN 'string' WHEN 'BIGI' THEN 'integer' WHEN 'BOOL' THEN 'boolean'
            WHEN 'VOID' THEN 'null' WHEN 'ARRA' THEN 'array' WHEN 'OBJE' THEN 'object'
            ELSE 'number'
        END
    """
    return objects_df.lateralJoin(fields_df).select(
        *(objects_df[name] for name in df.columns if name != json_col),
        F.col("_fields.key").alias("field"),
        F.expr(json_type_expr).alias("kind"),
    )


def parse_json_objects(df: DataFrame, json_col: str) -> DataFrame:
    """Return a variant column `object` for rows where `json_col` is exactly one JSON object."""
    parsed_df = _with_variant_object(df, json_col, F.lit(True))
    return parsed_df.where("_object IS NOT NULL").select(
        F.col("_object").alias("object")
    )


def with_json_items(df: DataFrame, json_col: str) -> DataFrame:
    """Add `items`, a variant array of the objects in `json_col` (a single object or an array)."""
    value = F.col("_value")
    elements = F.coalesce(value.try_cast("array<variant>"), F.array(value))
    items = F.filter(
        elements, lambda element: F.schema_of_variant(element).startswith("OBJECT")
    )
    return _with_variant_value(df, json_col, F.lit(True)).select(
        *df.columns, evaluate_once(items).alias("items")
    )


def variant_field_sql(variant_col: str, path: str, field_type: FieldType) -> str:
    """Build SQL that extracts a variant field, or null if it is missing or has the wrong type."""
    variant_type = (
        f"schema_of_variant(try_variant_get({variant_col}, '$.{path}', 'variant'))"
    )
    value = f"try_variant_get({variant_col}, '$.{path}', '{field_type.sql}')"
    type_matches = _starts_with_sql(variant_type, field_type.variant_types)
    if field_type.sql.startswith("array"):
        type_matches += f" AND forall({value}, element -> element IS NOT NULL)"
    return f"IF({type_matches}, {value}, NULL)"


def is_empty_payload(payload: Column) -> Column:
    """Check whether a payload is blank or one of the JSON values null, false, 0, "", [] or {}."""
    return is_blank(payload) | payload.rlike(_EMPTY_VALUE)


def _wrap_with_sentinel(json_col: str) -> Column:
    return F.expr(
        f"""concat('[', `{json_col}`, ',{{"_seal":', xxhash64(`{json_col}`), '}}]')"""
    )


def _parse_permissive(
    df: DataFrame, json_col: str, fields: Mapping[str, FieldType]
) -> DataFrame:
    """Add the fields, plus `_complete`: whether `json_col` parsed as one object without errors."""
    fields_ddl = ", ".join(
        f"`{name}`: {field_type.sql}" for name, field_type in fields.items()
    )
    parsed = F.from_json(
        F.concat(F.lit('{"_pair":'), _wrap_with_sentinel(json_col), F.lit("}")),
        f"_pair array<struct<{fields_ddl}, _seal: bigint>>, _failure string",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "_failure",
        },
    )
    sentinel_matches = f"get(_pair, 1)._seal <=> xxhash64(`{json_col}`)"
    return df.select("*", F.inline(F.array(parsed))).selectExpr(
        *(f"`{name}`" for name in df.columns),
        f"_failure IS NULL AND get(_pair, 0) IS NOT NULL AND {sentinel_matches} AS _complete",
        "inline(array(get(_pair, 0)))",
    )


def _with_variant_object(df: DataFrame, json_col: str, condition: Column) -> DataFrame:
    """Add variant `_object` where `condition` holds and `json_col` is exactly one JSON object."""
    starts_with_brace = F.col(json_col).rlike(rf"\A{_WHITESPACE}\{{")
    return _with_variant_value(
        df, json_col, condition & starts_with_brace
    ).withColumnRenamed("_value", "_object")


def _with_variant_value(df: DataFrame, json_col: str, condition: Column) -> DataFrame:
    """Add variant `_value` where `condition` holds and `json_col` is exactly one JSON value."""
    configure(df.sparkSession)
    sentinel_matches = F.try_variant_get("_pair", "$[1]._seal", "bigint") == F.xxhash64(
        json_col
    )
    value = F.when(sentinel_matches, F.try_variant_get("_pair", "$[0]", "variant"))
    parsed_df = df.withColumn(
        "_pair",
        evaluate_once(
            F.when(condition, F.try_parse_json(_wrap_with_sentinel(json_col)))
        ),
    )
    return parsed_df.withColumn("_value", evaluate_once(value))


def _starts_with_sql(text_expr: str, pattern: str) -> str:
    return f"regexp_like({text_expr}, {sql_literal(f'^(?:{pattern})')})"
