"""JSON helpers over Spark's variant type: typed lookups and canonical text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_KINDS = INTEGER_KINDS + ("FLOAT", "DOUBLE")


def parse(col: Column) -> Column:
    """Parse JSON text into a variant; NULL or unparsable text gives NULL."""
    return F.try_parse_json(col)


def kind(value: Column) -> Column:
    """The JSON kind of a variant value as Spark names it (BIGINT, DECIMAL(3,2), STRING, ...)."""
    return F.schema_of_variant(value)


def is_number(value: Column) -> Column:
    k = kind(value)
    return k.isin(*NUMBER_KINDS) | k.startswith("DECIMAL")


def is_whole(value: Column) -> Column:
    """Whether a value is a number without a fraction, of any size; 400.0 is one."""
    double = F.try_variant_get(value, "$", "double")
    in_decimals = kind(value).startswith("DECIMAL") & ~F.try_variant_get(value, "$", "string").rlike(r"\.0*[1-9]")
    return (kind(value) == "BIGINT") | in_decimals | (kind(value).isin("DOUBLE", "FLOAT") & (double == F.floor(double)))


def list_of(doc: Column, path: str, test, target: str) -> Column:
    """A list whose elements all pass ``test``, cast to ``target``; anything else gives NULL."""
    items = F.when(kind(F.try_variant_get(doc, path, "variant")).startswith("ARRAY"), F.try_variant_get(doc, path, "array<variant>"))
    return F.when(F.forall(items, lambda x: F.coalesce(test(x), F.lit(False))), F.transform(items, lambda x: F.try_variant_get(x, "$", target)))


def whole_number(doc: Column, path: str, target: str = "int") -> Column:
    """A field that holds a JSON number with no fraction, such as 900 or 900.0; text,
    fractions and values out of range give NULL."""
    exact = number(doc, path, "decimal(38,18)")
    return F.when(exact == F.floor(exact), F.try_variant_get(doc, path, target))


def number(doc: Column, path: str, target: str) -> Column:
    """A numeric field cast to ``target``; any other JSON kind gives NULL."""
    value = F.try_variant_get(doc, path, "variant")
    return F.when(is_number(value), F.try_variant_get(value, "$", target))


def boolean(doc: Column, path: str) -> Column:
    value = F.try_variant_get(doc, path, "variant")
    return F.when(kind(value) == F.lit("BOOLEAN"), F.try_variant_get(value, "$", "boolean"))


def string_list(doc: Column, path: str) -> Column:
    """A list whose elements are all strings, or an empty one; anything else gives NULL."""
    value = F.try_variant_get(doc, path, "variant")
    return F.when(kind(value).isin("ARRAY<STRING>", "ARRAY<VOID>"), F.try_variant_get(value, "$", "array<string>"))


def canonical(col: Column) -> Column:
    """Canonical JSON text: keys sorted, no spaces, array order kept.

    Text that does not parse is kept as stored so that it still groups with
    its exact repeats.
    """
    return F.coalesce(F.to_json(F.try_parse_json(col)), col)
