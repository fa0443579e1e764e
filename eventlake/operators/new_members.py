"""Schema evolution: parse the extra JSON fields that newer clients send into their own columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, when
from pyspark.sql.types import AtomicType, DataType, StructField

from eventlake.functions.json_text import JSON_OPTIONS, parse_fields_as_strings
from eventlake.schemas import RAW_EVENTS


@dataclass(frozen=True)
class NewMember:
    """Maps the JSON field at ``path``, such as ``device.width``, to a typed ``column``."""

    column: str
    sql_type: str
    path: str

    def field(self) -> StructField:
        return StructField(self.column, DataType.fromDDL(self.sql_type))

    def value_in(self, root_fields: Column) -> Column:
        """Extract the field's value, or null if it is missing, null or can't be cast."""
        root_key, *nested_keys = self.path.split(".")
        raw_value = root_fields[root_key]
        data_type = self.field().dataType
        for key in nested_keys:
            raw_value = parse_fields_as_strings(raw_value, [key])[key]
        if isinstance(data_type, AtomicType):
            return raw_value.try_cast(data_type)
        return from_json(raw_value, data_type, JSON_OPTIONS)


def with_new_fields(decoded: DataFrame, fields: Sequence[NewMember]) -> DataFrame:
    """Add a column per field to decoded messages. All are null if the value isn't a JSON object.

    Fields are first parsed as strings, so a type mismatch in one never affects another.
    """
    if conflicts := {field.column for field in fields} & {
        *RAW_EVENTS.names,
        *decoded.columns,
    }:
        raise ValueError(f"These names are taken: {', '.join(sorted(conflicts))}.")
    json_text = when(col("is_object"), col("value").cast("string"))
    root_fields = parse_fields_as_strings(
        json_text, (field.path.split(".")[0] for field in fields)
    )
    columns = {field.column: field.value_in(col("_members")) for field in fields}
    return (
        decoded.withColumn("_members", root_fields)
        .withColumns(columns)
        .drop("_members")
    )
