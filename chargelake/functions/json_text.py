"""Strict JSON parsing that uses Spark's built-in parser and preserves numeric literals.

`from_json` stops reading after the first value, so by itself it accepts `{"a":1} junk` and two
documents on one line. To reject these, the input is wrapped in an envelope whose trailing sentinel key
is reached only if the input is exactly one value. The envelope keys are random, so input cannot spoof them.

When `from_json` returns part of a document as a string, it rounds decimals to the nearest double.
To avoid precision loss, these numbers are quoted and wrapped in a marker object during parsing.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    from_json,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from chargelake.functions.text import quoted_name
from chargelake.schemas import STRING, build_schema

STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# By default, Spark writes JSON timestamps with only millisecond precision.
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Matches any JSON object and keeps only its ID field.
ANY_OBJECT_SCHEMA = build_schema(ID=VariantType())

# Regexes for the contents of a JSON string and for a span of JSON with no numeric literals.
STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
NON_NUMERIC_PATTERN = rf'[^"0-9-]++|"{STRING_CONTENT_PATTERN}"'

_NUMBER_MARKER = f"m{secrets.token_hex(8)}"
_STRING_MARKER = f"s{secrets.token_hex(8)}"
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]*+)"
_VALUE_END_PATTERN = r"(?=\s*+[,\]}])"

# Decimals that round-trip through a double unchanged: no zero padding, no exponent needed, and at most 15 digits.
_PLAIN_DECIMAL_PATTERN = r"-?(?![0-9.]{17}|0\.000)[0-9]{1,7}+\.(?:0|[0-9]++(?<!0))"


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column | str, value_type: DataType
) -> DataFrame:
    """Add a column of parsed JSON, null unless the text is exactly one complete value of `value_type`."""
    envelope = from_json(
        concat(
            lit(f'{{"{_NUMBER_MARKER}":{{"value":'),
            text,
            lit(f',"{_NUMBER_MARKER}":null}}}}'),
        ),
        build_schema(
            **{_NUMBER_MARKER: MapType(STRING, value_type)}, envelope_error=STRING
        ),
        {**STRICT_OPTIONS, "columnNameOfCorruptRecord": "envelope_error"},
    )
    is_valid_sql = f"{output_col}.envelope_error IS NULL AND map_keys({output_col}.{_NUMBER_MARKER}) = array('value', '{_NUMBER_MARKER}')"
    # The explode stops the optimiser from inlining the parse into every downstream filter and projection.
    parsed_df = df.withColumn(output_col, explode(array(envelope)))
    return parsed_df.withColumn(
        output_col,
        expr(f"IF({is_valid_sql}, {output_col}.{_NUMBER_MARKER}['value'], NULL)"),
    )


def with_json_array_elements(
    df: DataFrame, output_col: str, text: Column | str
) -> DataFrame:
    """Add a column of JSON array elements as strings, preserving numeric literals; null if not a valid array."""
    parsed_df = with_parsed_json(
        df,
        output_col,
        _wrap_numbers(text, spared=f"{_PLAIN_DECIMAL_PATTERN}|{_INTEGER_PATTERN}"),
        ArrayType(STRING),
    )
    return parsed_df.withColumn(
        output_col, explode(array(transform(output_col, _unwrap_numbers)))
    )


def with_original_number_text(df: DataFrame, struct_col: str, text: str) -> DataFrame:
    """Restore the original numeric literals in the string fields of a struct parsed from `text`.

    Only rows that may be affected are reparsed.
    """
    value_type = df.schema[struct_col].dataType
    loosely_typed = from_json(
        _wrap_numbers(text, spared=_INTEGER_PATTERN),
        _to_string_or_variant_type(value_type),
        STRICT_OPTIONS,
    )
    reparsed = from_json(_unwrap_numbers(to_json(loosely_typed)), value_type)
    return df.withColumn(
        struct_col,
        when(expr(_needs_reparse_sql(struct_col, value_type)), reparsed).otherwise(
            col(struct_col)
        ),
    )


def parse_json_permissive(text: Column | str, value_type: DataType) -> Column:
    """Parse well-formed JSON as `value_type`, nulling only the fields and elements with a type mismatch.

    Each nesting level is parsed into strings, which are then parsed recursively. String values are tagged
    with a marker first, so their contents are never mistaken for a number, object or array.
    """
    string_value_pattern = (
        rf'\G((?:[^"]++|"{STRING_CONTENT_PATTERN}"\s*+:)*+)"({STRING_CONTENT_PATTERN})"'
    )
    tagged_json = regexp_replace(text, string_value_pattern, f'$1"{_STRING_MARKER}$2"')
    return _try_cast_nested(
        _wrap_numbers(tagged_json, spared=_INTEGER_PATTERN), value_type
    )


def integer_id(any_object: Column) -> Column:
    """Return the ID of an object parsed with ANY_OBJECT_SCHEMA, or null if it is not a 64-bit integer literal."""
    value = any_object["ID"]
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _wrap_numbers(text: Column | str, spared: str) -> Column:
    """Quote each numeric literal and wrap it in a marker object, skipping those that match the `spared` regex."""
    number_pattern = rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
    pattern = rf"\G((?:{NON_NUMERIC_PATTERN}|(?:{spared}){_VALUE_END_PATTERN})*+)({number_pattern}){_VALUE_END_PATTERN}"
    return regexp_replace(text, pattern, f'$1{{"{_NUMBER_MARKER}":"$2"}}')


def _unwrap_numbers(text: Column) -> Column:
    restored = regexp_replace(
        text, rf'\{{\\?"{_NUMBER_MARKER}\\?":\\?"([^"\\]++)\\?"\}}', "$1"
    )
    return when(text.contains(_NUMBER_MARKER), restored).otherwise(text)


def _try_cast_nested(fragment: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        raw_fields = from_json(
            fragment, build_schema(**dict.fromkeys(data_type.names, STRING))
        )

        def cast_fields(raw_struct: Column) -> Column:
            return struct(
                *(
                    _try_cast_nested(raw_struct[field.name], field.dataType).alias(
                        field.name
                    )
                    for field in data_type
                )
            )

        # Bind the object to a lambda argument so it is parsed once rather than once per field.
        return when(
            fragment.startswith("{") & ~fragment.startswith(f'{{"{_NUMBER_MARKER}"'),
            transform(array(raw_fields), cast_fields)[0],
        )
    if isinstance(data_type, ArrayType):
        elements = when(
            fragment.startswith("["), from_json(fragment, ArrayType(STRING))
        )
        return transform(
            elements, lambda element: _try_cast_nested(element, data_type.elementType)
        )
    if data_type == STRING:
        return replace(_unwrap_numbers(fragment), lit(_STRING_MARKER))
    return _unwrap_numbers(fragment).try_cast(data_type)


def _to_string_or_variant_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_string_or_variant_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_string_or_variant_type(data_type.elementType))
    return STRING if data_type == STRING else VariantType()


def _needs_reparse_sql(value_sql: str, data_type: DataType) -> str:
    """Return SQL checking whether any nested string starts like a decimal, object, array or quoted infinity."""
    if isinstance(data_type, StructType):
        predicates = [
            _needs_reparse_sql(f"{value_sql}.{quoted_name(field.name)}", field.dataType)
            for field in data_type
        ]
        return f"greatest(false, {', '.join(predicates or ['false'])})"
    if isinstance(data_type, ArrayType):
        return f"exists({value_sql}, item -> {_needs_reparse_sql('item', data_type.elementType)})"
    return (
        rf"""left({value_sql}, 10) RLIKE r'\A(-?[0-9]+\.[0-9]|[\[{{"])'"""
        if data_type == STRING
        else "false"
    )
