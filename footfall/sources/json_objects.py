"""Infer a merged schema for JSON objects with arbitrary fields."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from footfall.functions.text import quoted_name
from footfall.session import overridden

# Parquet cannot store empty structs, so they get this always-null field.
_PLACEHOLDER = StructField("_empty", StringType())


@dataclass(frozen=True)
class ObjectSchema:
    """Inferred fields, sorted by name, with JSON names (`written`) and column names (`stored`).

    64-bit integers map to bigint, or to double when mixed with other numbers. Other mixed types
    and always-null fields map to string, with non-string values kept as JSON text. JSON keys are
    case-sensitive but column names are not, so colliding names get a numeric suffix, e.g. ID_2.
    """

    written: StructType
    stored: StructType

    @classmethod
    def infer(
        cls, df: DataFrame, variant_col: str, reserved: Collection[str] = ()
    ) -> Self:
        """Infer the schema of `variant_col`, renaming fields that collide with `reserved` names."""
        with overridden(df.sparkSession, {"spark.sql.caseSensitive": True}):
            (merged,) = df.agg(F.schema_of_variant_agg(variant_col)).first()
        ddl = re.sub("(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", merged)
        inferred = StructType() if merged == "VOID" else DataType.fromDDL(ddl)
        json_schema = _widen_type(inferred)
        return cls(json_schema, _rename_fields(json_schema, reserved))

    def typed(self, variant_col: str) -> Column:
        """Cast a variant column to a struct with the `stored` schema."""
        return F.col(variant_col).cast(self.written).cast(self.stored)

    def columns(self) -> list[Column]:
        return [F.col(quoted_name(name)) for name in self.stored.names]

    def to_json(self) -> Column:
        """Serialize a stored row to JSON with its original field names, omitting null fields."""
        return F.to_json(F.struct(*self.columns()).cast(self.written))


def _widen_type(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            field_types = {
                field.name: _widen_type(field.dataType) for field in data_type
            }
            fields = [
                StructField(name, field_types[name]) for name in sorted(field_types)
            ]
            return StructType(fields or [_PLACEHOLDER])
        case ArrayType():
            return ArrayType(_widen_type(data_type.elementType))
        case LongType() | BooleanType():
            return data_type
        case NumericType():
            return DoubleType()
    return StringType()


def _rename_fields(data_type: DataType, reserved: Collection[str] = ()) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_rename_fields(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names, new_names = {"", *reserved}, {}
    # Lowercase sorts last, so iterating in reverse lets the lowercase field keep its name.
    for name in sorted(data_type.names, reverse=True):
        candidates = (
            name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
        )
        new_names[name] = next(
            alias for alias in candidates if alias.lower() not in used_names
        )
        used_names.add(new_names[name].lower())
    return StructType(
        [
            StructField(new_names[field.name], _rename_fields(field.dataType))
            for field in data_type
        ]
    )
