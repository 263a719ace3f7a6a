"""Strict JSON parsing with Spark's own reader.

The reader stops at the end of the first value, so it takes text that goes on
after it, or that ends early, for a whole object. Each text is therefore read
as the first element of a list whose second element carries a hash of the
text: only a text that is exactly one value leaves both elements in place.
NaN, Infinity and repeated names (the last value counts) are accepted; numbers,
texts and nesting may be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_LIMIT = str(2**31 - 1)
JSON_OPTIONS = {"allowSingleQuotes": "false", "maxNumLen": NO_LIMIT, "maxNestingDepth": NO_LIMIT, "maxStringLen": NO_LIMIT}

# Reasons a non-empty line cannot be published.
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
BAD_KEY = "bad_key"
KEY_FIELD = "application_id"
_SEAL = "_seal"


def once(value: Column, use) -> Column:
    """`use(value)`, computing `value` a single time however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hash(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def one_object(text: Column, schema: T.StructType) -> Column:
    """The fields of a text that is exactly one JSON object; NULL for any other text.

    A field of the wrong type is NULL alone, except that a text field takes a
    number, boolean, list or object as its JSON text.
    """
    sealed = F.concat(F.lit("["), text, F.lit(f',{{"{_SEAL}":"'), _hash(text), F.lit('"}]'))
    rows = T.ArrayType(T.StructType([*schema.fields, T.StructField(_SEAL, T.StringType())]))
    return once(F.from_json(sealed, rows, JSON_OPTIONS), lambda parsed: F.when(
        (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[_SEAL] == _hash(text)), F.get(parsed, F.lit(0))))


def _one_value(text: Column) -> Column:
    """Whether a text is one JSON value of any kind; very deep lists count as none."""
    sealed = F.concat(F.lit("["), text, F.lit(',"'), _hash(text), F.lit('"]'))
    return once(F.from_json(sealed, T.ArrayType(T.StringType()), JSON_OPTIONS), lambda parsed: F.coalesce(
        (F.size(parsed) == 2) & (F.get(parsed, F.lit(1)) == _hash(text)), F.lit(False)))


def line_check(line: Column) -> Column:
    """Struct of (reason, message_key) for a line: why it cannot be published, or its key. Both NULL for an empty line."""
    key = T.StructType([T.StructField(KEY_FIELD, T.VariantType())])

    def checked(parsed: Column) -> Column:
        kind = F.schema_of_variant(parsed[KEY_FIELD])
        reason = (F.when(F.length(line) == 0, F.lit(None).cast("string"))
                  .when(parsed.isNull(), F.when(_one_value(line), NOT_OBJECT).otherwise(NOT_JSON))
                  .when(~kind.isin("STRING", "VOID"), BAD_KEY))
        text = F.when(kind == "STRING", F.variant_get(parsed[KEY_FIELD], "$", "string"))
        return F.struct(F.when(line.isNotNull(), reason).alias("reason"), text.alias("message_key"))

    return once(one_object(line, key), checked)
