"""JSON validity checks on raw payload strings, using the VARIANT parser.

``try_parse_json`` returns NULL for text that is not JSON, so validity and
field checks stay plain column expressions with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


# Follows the text inside the array it is parsed in; raw payloads don't hold it.
TEXT_END = "end-of-text-7f1c"


def parse_variant(text: Column) -> Column:
    """The JSON value of ``text``; NULL unless the whole text is one value.

    The parser stops after the first value, so the text is parsed as the first of
    two array elements: anything left over breaks the array, closes it before the
    second element or moves that element.  An object may repeat a key; the last
    one counts.
    """
    spark = SparkSession.getActiveSession()
    if spark is not None:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{TEXT_END}"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == TEXT_END, F.try_variant_get(both, "$[0]", "variant"))


def object_fields(variant: Column) -> Column:
    """The top-level object as map<string, variant>; NULL when not an object."""
    return F.try_variant_get(variant, "$", "map<string,variant>")


def field_as(variant: Column, key: str, type_: str) -> Column:
    """A top-level field cast to ``type_``; NULL when absent or not castable."""
    return F.try_variant_get(variant, _path(key), type_)


def _path(key: str) -> str:
    if key.replace("_", "").isalnum():
        return f"$.{key}"
    return "$['" + key.replace("'", "\\'") + "']"


def error_flag(variant: Column, present: Column) -> Column:
    """``malformed`` when not JSON, ``missing_field`` when a needed part is absent."""
    return (F.when(variant.isNull(), F.lit("malformed"))
            .when(~present, F.lit("missing_field")))
