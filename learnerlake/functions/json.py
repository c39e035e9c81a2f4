"""Helpers for JSON lists stored as text cells.

Cells hold either an array of objects, a lone object, or junk.  Parsing uses
``from_json`` with an array-of-struct schema, which accepts single quotes and
line breaks, wraps a lone object as one element, sets a field of the wrong
type to NULL and returns NULL for malformed text.  Keys are case-sensitive.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnerlake.functions._cols import as_col

# Shape guard for flattened JSON columns: an array must start with '[' and
# have a ']' later on its first line; an object must start with '{' and end
# with '}' on one line.
ARRAY_SHAPE = r"^\[.*\]"
OBJECT_SHAPE = r"^\{.*\}$"

# Element schemas of the JSON columns found in the exports.
ITEM_ELEMENT = T.StructType(
    [
        T.StructField("itemObjectId", T.StringType()),
        T.StructField("completionStatus", T.StringType()),
        T.StructField("index", T.IntegerType()),
    ]
)
PAYMENT_METHOD_ELEMENT = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]
)
COUNTRY_PRICE_ELEMENT = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("localiseBasePrice", T.BooleanType()),
    ]
)


def json_shape(col: Column | str) -> Column:
    """'array', 'object' or NULL by the shape guard (arrays tested first)."""
    c = as_col(col).cast("string")
    return F.when(c.rlike(ARRAY_SHAPE), F.lit("array")).when(
        c.rlike(OBJECT_SHAPE), F.lit("object")
    )


def parse_json_array(col: Column | str, element: T.StructType) -> Column:
    """Typed parse of an array of objects (or a lone object); malformed -> NULL."""
    return F.from_json(as_col(col), T.ArrayType(element))


def parse_json_list(col: Column | str, element: T.StructType) -> Column:
    """Guarded parse: only cells passing the shape guard are parsed."""
    return F.when(json_shape(col).isNotNull(), parse_json_array(col, element))


def json_item_count(
    col: Column | str, element: T.StructType, missing: int | None = -1
) -> Column:
    """Number of parsed elements; NULL or malformed cells give ``missing``.

    No shape guard applies, so pretty-printed or space-led arrays count.
    Arrays with anything but objects, and cells with text after the closing
    bracket, are malformed.
    """
    # Counted in one pass, for a second mention of the parsed list would parse it again.
    # One element that is no object makes the whole count NULL.
    count = F.aggregate(parse_json_array(col, element), F.lit(0), lambda n, x: F.when(x.isNotNull(), n + 1))
    size = F.when(as_col(col).rlike(r"[\]}]\s*$"), count)
    return size if missing is None else F.coalesce(size, F.lit(missing))


def pluck(array: Column, field: str) -> Column:
    """One field of every element as text (booleans become true/false)."""
    return F.transform(array, lambda x: x.getField(field).cast("string"))


def flatten_json_list(
    df: DataFrame,
    col: str,
    element: T.StructType,
    fields: Mapping[str, str],
) -> DataFrame:
    """Add one comma-joined text column per element field of a JSON list.

    The list is parsed once and shared by all output columns.  NULL fields
    are skipped, and a NULL, rejected or malformed cell gives ''.  The row
    count never changes.
    """
    parsed = parse_json_list(col, element)
    helper = f"__parsed_{col}"
    out = df.withColumn(helper, parsed)
    out = out.withColumns(
        {name: F.concat_ws(",", pluck(F.col(helper), field)) for field, name in fields.items()}
    )
    return out.drop(helper)
