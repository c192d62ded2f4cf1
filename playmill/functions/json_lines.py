"""Strict parsing of JSON lines."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
}
_CHECKSUM_FIELD = "_seal"


def _line_checksum(line_col: str) -> Column:
    return F.hex(xxhash64(line_col))


def _parse_with_sentinels(line_col: str, fields: list[StructField]) -> Column:
    """Parse the line between two sentinel objects, as the middle element of the ``objects`` array.

    from_json ignores trailing content after the first value. The sentinels hold a hash of the line, which the line
    cannot spoof, so both parse in place only if it contains exactly one value and does not close the wrapper early.
    """
    sentinel = concat(
        lit(f'{{"{_CHECKSUM_FIELD}":"'), _line_checksum(line_col), lit('"}')
    )
    wrapped = concat(
        lit('{"objects":['), sentinel, lit(","), line_col, lit(","), sentinel, lit("]}")
    )
    objects_type = ArrayType(
        StructType([*fields, StructField(_CHECKSUM_FIELD, StringType())])
    )
    return from_json(
        wrapped,
        StructType().add("objects", objects_type).add("problem", StringType()),
        _STRICT_JSON_OPTIONS,
    )


def _to_variant_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_variant_schema(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_variant_schema(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type


def _is_ambiguous_string(value: Column, data_type: DataType) -> Column:
    """Check whether any string could be a JSON object, array or boolean that Spark coerced to text."""
    if isinstance(data_type, StructType):
        return reduce(
            operator.or_,
            (
                _is_ambiguous_string(value[field.name], field.dataType)
                for field in data_type
            ),
        )
    if isinstance(data_type, ArrayType):
        return exists(
            value, lambda element: _is_ambiguous_string(element, data_type.elementType)
        )
    if isinstance(data_type, StringType):
        return (
            value.startswith("{") | value.startswith("[") | value.isin("true", "false")
        )
    return lit(False)


def _nullify_non_strings(value: Column, variant: Column, data_type: DataType) -> Column:
    """Null out strings coerced from objects, arrays or booleans, using the types from a second, variant parse."""
    if isinstance(data_type, StructType):
        fields = (
            _nullify_non_strings(
                value[field.name], variant[field.name], field.dataType
            ).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return zip_with(
            value,
            variant,
            lambda element, element_variant: _nullify_non_strings(
                element, element_variant, data_type.elementType
            ),
        )
    if isinstance(data_type, StringType):
        return when(~schema_of_variant(variant).rlike("^(OBJECT|ARRAY|BOOLEAN)"), value)
    return value


def with_json_object(
    df: DataFrame, output_col: str, schema_ddl: str, line_col: str = "line"
) -> DataFrame:
    """Parse each line into the struct column ``output_col``, which is null unless the line is exactly one JSON object.

    A field whose type does not match ``schema_ddl`` becomes null without affecting the others. Numbers are accepted
    in string fields and converted to text.
    """
    schema = StructType.fromDDL(schema_ddl)
    objects = col("_json.objects")
    # explode() acts as an optimiser barrier, so downstream filters do not each re-evaluate the parse.
    parsed = df.withColumn(
        "_json", explode(array(_parse_with_sentinels(line_col, schema.fields)))
    )
    # Spark reports syntax errors and type mismatches the same way; reparsing with no fields tells them apart.
    is_well_formed = (
        col("_json.problem").isNull()
        | _parse_with_sentinels(line_col, [])["problem"].isNull()
    )
    has_start_sentinel, has_end_sentinel = (
        get(objects, index)[_CHECKSUM_FIELD] == _line_checksum(line_col)
        for index in (0, 2)
    )
    variant_record = get(
        _parse_with_sentinels(line_col, _to_variant_schema(schema).fields)["objects"], 1
    )
    is_valid = (
        (size(objects) == 3) & has_start_sentinel & has_end_sentinel & is_well_formed
    )
    record = get(objects, 1)
    type_checked = transform(
        array(variant_record),
        lambda variant: _nullify_non_strings(record, variant, schema),
    )[0]
    validated = when(
        is_valid,
        when(_is_ambiguous_string(record, schema), type_checked).otherwise(
            record.dropFields(_CHECKSUM_FIELD)
        ),
    )
    return (
        parsed.withColumn("_json", validated)
        .withColumn(output_col, explode(array("_json")))
        .drop("_json")
    )
