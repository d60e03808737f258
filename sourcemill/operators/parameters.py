"""Capability parameters in the types of the parameter dictionary.

Parameters arrive as JSON with numbers written as text, misspelt keys and values of other kinds. Search filters read
typed values only, so numbers in text become numbers, and the rest is reported.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcemill.functions import jsonx
from sourcemill.operators.identity import audit_diff
from sourcemill.operators.table_ops import touch_updated

# The parameter dictionary: the type of each parameter's value.
WHOLE, DECIMAL, TEXT, BOOLEAN, TEXTS = "whole", "decimal", "text", "boolean", "texts"
DICTIONARY = {
    WHOLE: "max_envelope_mm max_turning_dia_mm machine_count press_capacity_tonnes press_tonnage_min press_tonnage_max press_count max_shot_weight_g cavitation_max",
    DECIMAL: "tolerance_mm max_sheet_thickness_mm",
    TEXT: "casting_process cleanroom_class",
    BOOLEAN: "tooling_inhouse",
    TEXTS: "machine_brands materials_listed",
}
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def fields(parameters: Column) -> Column:
    """The (key, value) entries of a JSON object in their order, values as variants; NULL for anything else."""
    return F.map_entries(F.from_json(parameters, "map<string,variant>", STRICT))


def plain_number(text: Column) -> Column:
    """A number without needless zeros: 7 for 007, 0.5 for 0.50 and 0 for -0.0."""
    short = F.regexp_replace(F.regexp_replace(text, r"^(-?)0+(?=\d)", "$1"), r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(F.regexp_replace(short, r"\.$", ""), r"^-0$", "0")


def checked(key: Column, value: Column) -> Column:
    """(status, new_value) of one parameter: ok, converted with the number that its text holds, rejected, or unknown."""
    kind = F.try_element_at(F.create_map(*[F.lit(x) for kind, names in DICTIONARY.items() for name in names.split() for x in (name, kind)]), key)
    found = jsonx.kind(value)
    fits = (
        F.when(kind == WHOLE, jsonx.is_whole(value))
        .when(kind == DECIMAL, jsonx.is_number(value))
        .when(kind == TEXT, found == "STRING")
        .when(kind == BOOLEAN, found == "BOOLEAN")
        .otherwise(found.isin("ARRAY<STRING>", "ARRAY<VOID>"))
    )
    text = F.when(found == "STRING", F.regexp_replace(F.try_variant_get(value, "$", "string"), r"(?U)^\s+|\s+$", ""))
    number = F.when(((kind == WHOLE) & text.rlike(r"\A-?[0-9]+\z")) | ((kind == DECIMAL) & text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")), plain_number(text))
    status = F.when(kind.isNull(), "unknown").when((found == "VOID") | fits, "ok").when(number.isNotNull(), "converted").otherwise("rejected")
    return F.struct(key.alias("parameter"), status.alias("status"), F.when(status == "converted", number).alias("new_value"))


def last_of_each(entries: Column) -> Column:
    """The entries whose key no later entry repeats."""
    names = F.reverse(F.transform(entries, lambda e: e["key"]))
    return F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == F.size(entries) - i)


def parameter_types(caps: DataFrame) -> DataFrame:
    """(id, parameter, status, new_value) for each parameter of each claim. Parameters that are no JSON object are rejected as a whole."""
    no_object = F.array(F.struct(F.lit(None).cast("string").alias("parameter"), F.lit("rejected").alias("status"), F.lit(None).cast("string").alias("new_value")))
    read = caps.filter(F.col("parameters").isNotNull()).select("id", fields(F.col("parameters")).alias("fields"))
    return read.select("id", F.inline(F.coalesce(F.transform(last_of_each(F.col("fields")), lambda e: checked(e["key"], e["value"])), no_object)))


def with_parameter_types(caps: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The claims with converted parameters as JSON numbers, changed claims stamped as updated, and one audit row for each of those."""

    def typed(entry: Column) -> Column:
        number = checked(entry["key"], entry["value"])["new_value"]
        return F.struct(entry["key"].alias("key"), F.coalesce(F.try_parse_json(number), entry["value"]).alias("value"))

    converted = parameter_types(caps).filter("status = 'converted'").select("id").distinct()
    entries = caps.join(converted, "id", "left_semi").select("id", fields(F.col("parameters")).alias("fields"))
    texts = entries.select("id", F.to_json(F.map_from_entries(F.transform(last_of_each(F.col("fields")), typed))).alias("_typed"))
    stamped = touch_updated(caps, converted, ["id"], as_of)
    rewritten = stamped.join(texts, "id", "left").withColumn("parameters", F.coalesce("_typed", "parameters"))
    rewritten = rewritten.select(*[F.col(field.name).cast(field.dataType) for field in caps.schema])
    return rewritten, audit_diff(caps, rewritten, "id", ["parameters"], "firm_caps", "parameter_types")
