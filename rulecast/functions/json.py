"""Column functions over JSON text, built on Spark's VARIANT type.

A record body is parsed once into a VARIANT; fields are then read by path,
so values are never cut out of text by position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


END_MARK = "end of the checked text"


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; null when the text is not valid JSON.

    Spark's parser stops after the first complete value, so text with trailing
    content (`{"a":1} x`) would parse. In an array followed by an end mark,
    only one whole value puts the mark second. The JSON literal `null` parses
    to a variant null, which is not a SQL null.
    """
    marked = F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))
    one_value = F.get_json_object(marked, "$[1]") == END_MARK
    return F.when(one_value, F.try_parse_json(text))


def get(v: Column, path: str) -> Column:
    """Sub-value of a VARIANT at a JSON path, as a VARIANT (null when absent)."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """JSON kind of a VARIANT: object, array, string, number, boolean or null."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .otherwise("number")
    )


def as_string(v: Column) -> Column:
    """The text of a JSON string value; null for any other kind."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def text(v: Column) -> Column:
    """JSON text of a VARIANT."""
    return F.to_json(v)


def unwrap(v: Column) -> Column:
    """A stored value as text: a JSON string unquoted and unescaped, any other
    value as its JSON text, null stays null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")).otherwise(
        F.when(~F.is_variant_null(v), F.to_json(v))
    )


def row_to_json(struct_col: Column) -> Column:
    """Serialize a struct as a JSON object, keeping null fields and nesting."""
    return F.to_json(struct_col, {"ignoreNullFields": "false"})
