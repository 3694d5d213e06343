"""Converters that preserve the container types of Python values on a round trip through Spark."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Row
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

Converter = Callable[[Any], Any]


@dataclass(frozen=True)
class TypeConverter:
    """Converters to and from Spark for one data type. Both copy nested values and pass None through unchanged."""

    to_spark: Converter
    from_spark: Converter

    @classmethod
    def of(
        cls, data_type: DataType, example: Any, structs_as: type = Row
    ) -> TypeConverter:
        """Build converters that restore maps as dicts, and arrays and structs as the container types in `example`.

        Where `example` has no value, arrays default to lists and structs to `structs_as`. A `Row` supports access
        both by position and by field name.
        """
        return cls(
            _build_converter(data_type, None, tuple),
            _build_converter(data_type, example, structs_as),
        )


def _field_values(value: Any, field_names: list[str]) -> Any:
    return map(value.get, field_names) if isinstance(value, Mapping) else value


def _struct_constructor(container_type: type, field_names: list[str]) -> Converter:
    if issubclass(container_type, Mapping):
        return lambda values: dict(zip(field_names, values))
    if issubclass(container_type, Row):
        return lambda values: Row(*field_names)(*values)
    return getattr(container_type, "_make", container_type)


def _build_converter(data_type: DataType, example: Any, structs_as: type) -> Converter:
    def build_nested_converter(nested_type: DataType, examples: Any) -> Converter:
        return _build_converter(nested_type, next(iter(examples), None), structs_as)

    if isinstance(data_type, StructType):
        field_names = data_type.names
        examples = (
            [None] * len(field_names)
            if example is None
            else _field_values(example, field_names)
        )
        field_converters = [
            build_nested_converter(field.dataType, [field_example])
            for field, field_example in zip(data_type, examples, strict=True)
        ]
        build_struct = _struct_constructor(
            structs_as if example is None else type(example), field_names
        )

        def convert(value: Any) -> Any:
            return build_struct(
                converter(field)
                for converter, field in zip(
                    field_converters, _field_values(value, field_names), strict=True
                )
            )

    elif isinstance(data_type, MapType):
        example_dict = example if isinstance(example, dict) else {}
        convert_key = build_nested_converter(data_type.keyType, example_dict)
        convert_value = build_nested_converter(
            data_type.valueType, example_dict.values()
        )

        def convert(value: Any) -> Any:
            result = (
                example_dict.copy()
            )  # Preserves a Counter's type and a defaultdict's factory
            result.clear()
            result.update(
                {
                    convert_key(k): convert_value(v)
                    for k, v in (value.items() if isinstance(value, dict) else value)
                }
            )
            return result

    elif isinstance(data_type, ArrayType):
        container_type = (
            type(example) if isinstance(example, (tuple, set, frozenset)) else list
        )
        convert_element = build_nested_converter(
            data_type.elementType, () if example is None else example
        )

        def convert(value: Any) -> Any:
            return container_type(map(convert_element, value))

    else:
        return lambda value: value
    return lambda value: None if value is None else convert(value)
