"""Strict parsing of JSON string columns.

``from_json`` partially parses truncated documents, ignores trailing text and coerces numbers to strings. Here, input
that is not exactly one well-formed value parses to null, a field of the wrong type is null without affecting other
fields, and the last value wins for duplicate keys. Parsing runs entirely in the JVM, using the variant type.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from prospectra.functions.expressions import with_pushdown_barrier


def parse_json_object(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Add ``well_formed``, true if ``column`` is a single JSON object, and a column for each field in ``schema``."""
    field_exprs = (
        f"{_build_cast_sql(f'_json.{field.name}', field.dataType)} AS {field.name}"
        for field in schema
    )
    return (
        _with_parsed_json(df, column, schema)
        .selectExpr("*", "_json IS NOT NULL AS well_formed", *field_exprs)
        .drop("_json")
    )


def parse_json_value(
    df: DataFrame, column: str, data_type: DataType, output_column: str
) -> DataFrame:
    """Parse ``column`` into ``output_column``, which is null unless the input is a single JSON value of ``data_type``."""
    value = F.expr(_build_cast_sql("_json", data_type))
    return _with_column_computed_once(
        _with_parsed_json(df, column, data_type), output_column, value
    ).drop("_json")


def filter_malformed_objects(df: DataFrame, column: str) -> DataFrame:
    """Return, unchanged, the rows where ``column`` is not a single JSON object."""
    return (
        parse_json_object(df, column, StructType())
        .filter("NOT well_formed")
        .drop("well_formed")
    )


def prune_schema(data_type: DataType, paths: Sequence[str]) -> DataType:
    """Prune ``data_type`` to the fields on the dotted ``paths``, so that unused fields are not cast or shuffled.

    A path ending at a struct keeps it without fields, for presence checks. A path ending in ``*`` keeps all its fields.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_schema(data_type.elementType, paths))
    if "*" in paths or not isinstance(data_type, StructType):
        return data_type
    subpaths_by_field: dict[str, list[str]] = {}
    for name, _, subpath in (path.partition(".") for path in paths if path):
        subpaths_by_field.setdefault(name, []).append(subpath)
    pruned_schema = StructType()
    for name, subpaths in subpaths_by_field.items():
        pruned_schema.add(name, prune_schema(data_type[name].dataType, subpaths))
    return pruned_schema


def _with_parsed_json(df: DataFrame, column: str, data_type: DataType) -> DataFrame:
    # There is no parser option for this. Without the session config, a duplicate key nulls the whole document.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after one value. In "[text, checksum]", the checksum is second only if there is no trailing text.
    checksum = f"xxhash64({column})"
    pair = F.expr(f"try_parse_json(concat('[', {column}, ',', {checksum}, ']'))")
    is_single_value = F.expr(f"try_variant_get(_pair, '$[1]', 'bigint') = {checksum}")
    value = F.when(
        is_single_value,
        F.try_variant_get("_pair", "$[0]", _intermediate_type_ddl(data_type)),
    )
    return _with_column_computed_once(
        _with_column_computed_once(df, "_pair", pair), "_json", value
    ).drop("_pair")


def _with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated only once and is included in Spark's size estimate.

    Spark does not add a generator's output column to the estimate, but subtracts its width (2 KB per variant) when it
    is dropped. Parsed tables would be heavily underestimated and get broadcast, so the column is projected first.
    """
    return df.withColumn(name, value).withColumn(
        name, with_pushdown_barrier(F.col(name))
    )


def _intermediate_type_ddl(data_type: DataType) -> str:
    """Return the DDL type for a variant's initial cast, which nulls values with mismatched nesting.

    Scalar casts are lenient, so strings are read as binary, which only a JSON string can be cast to. Other scalars
    remain variants until the final cast.
    """
    match data_type:
        case StructType():
            return f"struct<{', '.join(f'{field.name}: {_intermediate_type_ddl(field.dataType)}' for field in data_type)} >"
        case ArrayType():
            return f"array<{_intermediate_type_ddl(data_type.elementType)}>"
        case MapType():
            return f"map<string, {_intermediate_type_ddl(data_type.valueType)}>"
        case _:
            return "binary" if data_type == StringType() else "variant"


def _build_cast_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression that casts ``value`` from its :func:`_intermediate_type_ddl` type to ``data_type``."""
    match data_type:
        case StructType():
            field_exprs = (
                f"'{field.name}', {_build_cast_sql(f'{value}.{field.name}', field.dataType)}"
                for field in data_type
            )
            return f"IF({value} IS NULL, NULL, named_struct({', '.join(field_exprs)}))"
        case ArrayType():
            return f"transform({value}, item -> {_build_cast_sql('item', data_type.elementType)})"
        case MapType():
            return f"transform_values({value}, (_, item) -> {_build_cast_sql('item', data_type.valueType)})"
        case StringType():
            return f"string({value})"
        # Booleans and numbers are parsed from their JSON text, where strings keep their quotes and so become null.
        case BooleanType():
            return (
                f"try_element_at(map('true', true, 'false', false), to_json({value}))"
            )
        case _:
            return f"try_cast(to_json({value}) AS {data_type.simpleString()})"
