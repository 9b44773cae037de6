"""Strict JSON decoding as native column expressions.

Spark's JSON parsers stop at the end of the first value and ignore what
follows, so ``{"a": 1} trailing`` would pass. To accept only text that is
exactly one JSON value, the text is wrapped as the first element of an
array whose second element is a fixed end marker: the wrapped text parses to
a two-element array ending in the marker only when nothing but white space
surrounds the value. Everything stays inside the JVM (variant functions), so
decoding runs in whole-stage code generation with no Python.

The helpers add the parsed value, its members and their JSON types as
columns (``with_json_object``, ``with_members``). Later expressions refer to
those columns, so each parse or lookup is generated and evaluated once per
row instead of once per use.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marker closing the wrapped text; it cannot appear in a value by accident
# without also being a syntax error there.
_END_MARKER = "#leadmill-end-of-json#"

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
TYPE_SUFFIX = "__type"


def with_json_object(df: DataFrame, src: str, dst: str, require_object: bool = True) -> DataFrame:
    """Add ``dst``: the variant of text column ``src`` when it is exactly one
    JSON object (or any one JSON value if ``require_object`` is false), else NULL.

    White space around the value is allowed; trailing text, a second value,
    single quotes, comments and duplicate keys give NULL. Once the text is
    known to hold exactly one value, it is an object exactly when its first
    non-blank character is '{' - a check on the text that avoids walking the
    parsed value.
    """
    wrapped = f"{dst}__wrapped"
    w = F.col(wrapped)
    closed = (F.try_variant_get(w, "$[1]", "string") == F.lit(_END_MARKER)) \
        & F.try_variant_get(w, "$[2]", "variant").isNull()
    if require_object:
        closed = closed & F.col(src).rlike(r"^[ \t\n\r]*\{")
    out = df.withColumn(wrapped, F.try_parse_json(
        F.concat(F.lit("["), F.col(src), F.lit(f'\n,"{_END_MARKER}"]'))))
    return out.withColumn(dst, F.when(closed, F.variant_get(w, "$[0]", "variant"))).drop(wrapped)


def with_members(df: DataFrame, obj: str, keys: Iterable[str], prefix: str) -> DataFrame:
    """Add ``prefix + key`` (member variant, SQL NULL when absent) and
    ``prefix + key + '__type'`` (its JSON type name) for each key.

    The members are taken out in one pass, by reading the object as a struct
    of variants.
    """
    keys = list(keys)
    every = f"{prefix}_members"
    spec = "struct<" + ",".join(f"`{k}`:variant" for k in keys) + ">"
    df = df.withColumn(every, F.try_variant_get(F.col(obj), "$", spec))
    df = df.withColumns({f"{prefix}{k}": F.col(every)[k] for k in keys}).drop(every)
    return df.withColumns({f"{prefix}{k}{TYPE_SUFFIX}": F.schema_of_variant(F.col(f"{prefix}{k}"))
                           for k in keys})


def with_path(df: DataFrame, obj: str, path: str, dst: str) -> DataFrame:
    """Add ``dst`` (variant at JSON ``path``, SQL NULL when missing) and its type."""
    df = df.withColumn(dst, F.try_variant_get(F.col(obj), path, "variant"))
    return df.withColumn(dst + TYPE_SUFFIX, F.schema_of_variant(F.col(dst)))


def member_columns(prefix: str, keys: Iterable[str]) -> list[str]:
    """Names of the columns :func:`with_members` adds, for dropping them later."""
    return [n for k in keys for n in (f"{prefix}{k}", f"{prefix}{k}{TYPE_SUFFIX}")]


class Member:
    """A member column and its type column, as added by :func:`with_members`."""

    def __init__(self, name: str):
        self.value = F.col(name)
        self.type = F.col(name + TYPE_SUFFIX)

    @property
    def absent(self) -> Column:
        return self.value.isNull()

    @property
    def is_null(self) -> Column:
        """An explicit JSON ``null`` (the member is present)."""
        return F.coalesce(self.type == "VOID", F.lit(False))

    @property
    def is_string(self) -> Column:
        return F.coalesce(self.type == "STRING", F.lit(False))

    @property
    def is_number(self) -> Column:
        return F.coalesce(self.type.rlike(_NUMBER_TYPES), F.lit(False))

    @property
    def is_boolean(self) -> Column:
        return F.coalesce(self.type == "BOOLEAN", F.lit(False))

    @property
    def is_object(self) -> Column:
        return F.coalesce(self.type.startswith("OBJECT"), F.lit(False))

    @property
    def string(self) -> Column:
        """The text of a JSON string; NULL for any other type."""
        return F.when(self.is_string, F.variant_get(self.value, "$", "string"))

    def number_as_int(self) -> Column:
        """A JSON number rounded half away from zero; NULL beyond 32-bit range."""
        return F.when(self.is_number, number_to_int(self.value, self.type))

    def as_double(self) -> Column:
        return F.when(self.is_number, F.try_variant_get(self.value, "$", "double"))


def number_to_int(value: Column, kind: Column) -> Column:
    """Round a JSON number half away from zero; NULL beyond 32-bit range.

    ``kind`` is its type: whole numbers are read as such, far cheaper than as decimals.
    """
    whole = F.try_variant_get(value, "$", "bigint")
    rounded = F.round(F.try_variant_get(value, "$", "decimal(38,18)"), 0)
    as_double = F.round(F.try_variant_get(value, "$", "double"), 0)
    exact = F.coalesce(rounded, as_double.try_cast("decimal(38,0)"))
    return (F.when(kind == "BIGINT", F.when(whole.between(-2147483648, 2147483647), whole.cast("int")))
            .when(exact.between(-2147483648, 2147483647), exact.cast("int")))


def text_to_int(text: Column) -> Column:
    """Integer written as text (``"80"``, ``" -3 "``); NULL otherwise."""
    trimmed = F.trim(text)
    as_long = F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))
    return F.when(as_long.between(-2147483648, 2147483647), as_long.cast("int"))


def key_count(obj: Column) -> Column:
    """Number of top-level keys of a variant object (NULL for other values)."""
    return F.size(F.try_variant_get(obj, "$", "map<string,variant>"))


def settled(flag: Column) -> Column:
    """``flag``, decided once per row.

    A filter on a decoded flag would be moved below the decoding, which repeats
    it for every mention of a decoded value. Filters never move below an
    expression that depends on the row's place, such as the always true one here.
    """
    return flag & (F.monotonically_increasing_id() >= 0)
