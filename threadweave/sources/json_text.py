"""JSON objects and arrays in text columns, read strictly.

The text is parsed as the only element of an array, so anything before or behind
the value makes it invalid. All fields are read as text: a number where a word was
expected is kept as its digits instead of spoiling the whole object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _alone(text: Column, kind: str) -> Column:
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>")
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))


def parse_object(text: Column, fields: tuple[str, ...] | list[str], typed: tuple[str, ...] = ()) -> Column:
    """Struct of an object's ``fields`` as text; null if ``text`` is anything else.

    Fields in ``typed`` keep their JSON type; :func:`string_or_null` reads them."""
    kinds = ", ".join(f"`{name}`: {'variant' if name in typed else 'string'}" for name in fields)
    return _alone(text, f"struct<{kinds}>")


def string_or_null(value: Column) -> Column:
    """A typed field's text if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def parse_array(text: Column) -> Column:
    """Array of (is_object, element) of a JSON array, elements as JSON text; null
    if ``text`` is anything else."""
    elements, kinds = _alone(text, "array<string>"), _alone(text, "array<variant>")

    def described(element: Column, i: Column) -> Column:
        # An object that repeats a key has no type of its own; its text tells.
        kind = F.schema_of_variant(F.get(kinds, i))
        quoted = F.regexp_replace(F.to_json(F.array(element)), r"^\[|\]$", "")
        return F.struct(F.coalesce(kind.startswith("OBJECT"), element.startswith("{"), F.lit(False)).alias("is_object"),
                        F.coalesce(F.when(kind == "STRING", quoted).otherwise(element), F.lit("null")).alias("element"))

    return F.transform(elements, described)
