"""Decoding JSON-text place columns into typed columns, once per table.

Hand-labelled tables store nested values as JSON text, and that text is
dirty: blank, the word ``null``, malformed (``[oops``), single-quoted lists,
or the wrong shape. The rules here mirror a strict JSON reader:

* a list column decodes to ``array<string>``; strict JSON arrays give one
  element per array element, strings kept as they are and any other element
  (number, object, null) as a null element, so ``["a",1,null]`` has length 3;
  anything else gives an empty list, never null;
* ``sources`` decodes to ``array<struct<dataset, update_time>>`` with only
  string fields kept and non-object elements as null elements;
* ``addresses`` decodes to ``array<struct<freeform, locality, country>>``;
* ``categories`` decodes to a state (``missing``, ``no_key``,
  ``null_primary``, ``value``) and the primary category text.

All of it is built-in Spark expressions (variant parsing and higher-order
array functions), so decoding runs inside whole-stage code generation with
no Python in the row path. Native nested columns pass through unchanged,
apart from null lists becoming empty lists where a count is wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON allows only these four white-space characters around a value.
_JSON_WS = "[ \\t\\n\\r]*"
_ARRAY_TEXT = f"(?s)^{_JSON_WS}\\[.*\\]{_JSON_WS}$"
_OBJECT_TEXT = f"(?s)^{_JSON_WS}\\{{.*\\}}{_JSON_WS}$"

STRING_LIST = T.ArrayType(T.StringType())
SOURCE_TYPE = T.StructType(
    [T.StructField("dataset", T.StringType()), T.StructField("update_time", T.StringType())]
)
SOURCE_LIST = T.ArrayType(SOURCE_TYPE)
ADDRESS_TYPE = T.StructType(
    [
        T.StructField("freeform", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)
ADDRESS_LIST = T.ArrayType(ADDRESS_TYPE)


def _sql_text(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_array_elements(text: Column | str) -> Column:
    """``array<variant>`` of a JSON-text array; null for anything that is not one.

    Text with junk after the closing bracket is rejected, as a strict JSON
    reader would.
    """
    t = _sql_text(text)
    parsed = F.try_variant_get(F.try_parse_json(t), "$", "array<variant>")
    return F.when(t.rlike(_ARRAY_TEXT), parsed)


def _string_member(e: Column, name: str) -> Column:
    """Member ``name`` of object variant ``e``, kept only when it is a JSON string."""
    member = F.try_variant_get(e, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(member) == F.lit("STRING"), F.variant_get(member, "$", "string"))


def string_list_from_json(text: Column | str) -> Column:
    """JSON text to ``array<string>``; bad text gives an empty list."""
    elements = json_array_elements(text)
    return F.coalesce(
        F.transform(
            elements,
            lambda e: F.when(
                F.schema_of_variant(e) == F.lit("STRING"), F.variant_get(e, "$", "string")
            ),
        ),
        F.array().cast(STRING_LIST),
    )


def sources_from_json(text: Column | str) -> Column:
    """JSON text to ``array<struct<dataset, update_time>>``; bad text gives []."""
    elements = json_array_elements(text)

    def element(e: Column) -> Column:
        is_object = F.schema_of_variant(e).startswith("OBJECT")
        return F.when(
            is_object,
            F.struct(_string_member(e, "dataset").alias("dataset"), _string_member(e, "update_time").alias("update_time")),
        )

    return F.coalesce(F.transform(elements, element), F.array().cast(SOURCE_LIST))


def addresses_from_json(text: Column | str) -> Column:
    """JSON text to ``array<struct<freeform, locality, country>>``; bad text gives []."""
    elements = json_array_elements(text)

    def element(e: Column) -> Column:
        is_object = F.schema_of_variant(e).startswith("OBJECT")
        return F.when(
            is_object,
            F.struct(
                _string_member(e, "freeform").alias("freeform"),
                _string_member(e, "locality").alias("locality"),
                _string_member(e, "country").alias("country"),
            ),
        )

    return F.coalesce(F.transform(elements, element), F.array().cast(ADDRESS_LIST))


def category_state_from_json(text: Column | str) -> Column:
    """``missing``, ``no_key``, ``null_primary`` or ``value`` for categories text."""
    t = _sql_text(text)
    parsed = F.when(t.rlike(_OBJECT_TEXT), F.try_parse_json(t))
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    primary = F.try_variant_get(parsed, "$.primary", "variant")
    return (
        F.when(~is_object, F.lit("missing"))
        .when(primary.isNull(), F.lit("no_key"))
        .when(F.is_variant_null(primary), F.lit("null_primary"))
        .otherwise(F.lit("value"))
    )


def category_primary_from_json(text: Column | str) -> Column:
    """Primary category of categories text: ``unknown`` when missing, null when null."""
    t = _sql_text(text)
    state = category_state_from_json(t)
    parsed = F.when(t.rlike(_OBJECT_TEXT), F.try_parse_json(t))
    value = F.try_variant_get(parsed, "$.primary", "string")
    return (
        F.when(state.isin("missing", "no_key"), F.lit("unknown"))
        .when(state == F.lit("null_primary"), F.lit(None).cast("string"))
        .otherwise(value)
    )


def category_primary_from_struct(categories: Column | str) -> Column:
    """Primary category of a native categories struct: a null struct is ``unknown``."""
    c = _sql_text(categories)
    return F.when(c.isNull(), F.lit("unknown")).otherwise(c.getField("primary"))


def _dtype(df: DataFrame, name: str) -> T.DataType | None:
    return df.schema[name].dataType if name in df.columns else None


def string_list(df: DataFrame, name: str) -> Column:
    """Column ``name`` as ``array<string>`` whatever its stored form.

    JSON text is decoded; a native array passes through with null as [];
    a missing column gives null.
    """
    dtype = _dtype(df, name)
    if dtype is None:
        return F.lit(None).cast(STRING_LIST)
    if isinstance(dtype, T.StringType):
        return string_list_from_json(F.col(name))
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(F.col(name).cast(STRING_LIST), F.array().cast(STRING_LIST))
    raise TypeError(f"column {name} has type {dtype.simpleString()}, expected a list")


def source_list(df: DataFrame, name: str = "sources") -> Column:
    """Column ``name`` as ``array<struct<dataset, update_time>>``."""
    dtype = _dtype(df, name)
    if dtype is None:
        return F.lit(None).cast(SOURCE_LIST)
    if isinstance(dtype, T.StringType):
        return sources_from_json(F.col(name))
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(
            F.transform(
                F.col(name),
                lambda s: F.when(
                    s.isNotNull(),
                    F.struct(
                        s.getField("dataset").alias("dataset"),
                        s.getField("update_time").alias("update_time"),
                    ),
                ),
            ),
            F.array().cast(SOURCE_LIST),
        )
    raise TypeError(f"column {name} has type {dtype.simpleString()}, expected a list")


def address_list(df: DataFrame, name: str = "addresses") -> Column:
    """Column ``name`` as ``array<struct<freeform, locality, country>>``."""
    dtype = _dtype(df, name)
    if dtype is None:
        return F.lit(None).cast(ADDRESS_LIST)
    if isinstance(dtype, T.StringType):
        return addresses_from_json(F.col(name))
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(
            F.transform(
                F.col(name),
                lambda a: F.when(
                    a.isNotNull(),
                    F.struct(
                        a.getField("freeform").alias("freeform"),
                        a.getField("locality").alias("locality"),
                        a.getField("country").alias("country"),
                    ),
                ),
            ),
            F.array().cast(ADDRESS_LIST),
        )
    raise TypeError(f"column {name} has type {dtype.simpleString()}, expected a list")


def category_primary(df: DataFrame, name: str = "categories") -> Column:
    """Primary category from text or native categories."""
    dtype = _dtype(df, name)
    if isinstance(dtype, T.StringType):
        return category_primary_from_json(F.col(name))
    if isinstance(dtype, T.StructType):
        return category_primary_from_struct(F.col(name))
    raise TypeError(f"column {name} cannot hold categories")


def normalize_places(df: DataFrame) -> DataFrame:
    """Decode the contact, source and category columns of a labelled table once.

    Output: id, websites, socials, phones, emails, their ``base_`` twins (all
    ``array<string>``), sources and category_state.
    """
    lists = ["websites", "socials", "phones", "emails"]
    cols = [F.col("id")]
    cols += [string_list(df, c).alias(c) for c in lists]
    cols += [string_list(df, f"base_{c}").alias(f"base_{c}") for c in lists]
    cols.append(source_list(df, "sources").alias("sources"))
    if isinstance(_dtype(df, "categories"), T.StringType):
        cols.append(category_state_from_json(F.col("categories")).alias("category_state"))
    else:
        c = F.col("categories")
        cols.append(
            F.when(c.isNull(), F.lit("missing"))
            .when(c.getField("primary").isNull(), F.lit("null_primary"))
            .otherwise(F.lit("value"))
            .alias("category_state")
        )
    return df.select(*cols)
