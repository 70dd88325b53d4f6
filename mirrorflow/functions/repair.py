"""Repairs of rejected deliveries: missing tags, compact dates and decimal commas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorflow.functions.decode import classify
from mirrorflow.specs import DECIMAL_KINDS, TableSpec

_DECIMAL_COMMA = r"^[+-]?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]+$"


def repaired_date(raw: Column) -> Column:
    """Eight digits as yyyy-MM-dd, eight zeros as no date; other text stays."""
    dashed = F.regexp_replace(raw, "^([0-9]{4})([0-9]{2})([0-9]{2})$", "$1-$2-$3")
    return F.when(raw == "00000000", F.lit(None).cast("string")).otherwise(dashed)


def repaired_number(raw: Column) -> Column:
    """A number with a decimal comma, as in 1.234,500, with a decimal point; other text stays."""
    return F.when(raw.rlike(_DECIMAL_COMMA), F.translate(raw, ",.", ".")).otherwise(raw)


def _fields_of_kind(specs: Mapping[str, TableSpec], kinds) -> Column:
    """The names of the fields of these kinds in the table that `tag` names."""
    names = F.lit(None).cast("array<string>")
    for tag, spec in specs.items():
        own = F.array(*[F.lit(n) for n, k in spec.fields if k in kinds]).cast("array<string>")
        names = F.when(F.col("tag") == tag, own).otherwise(names)
    return names


def read_again(rejected: DataFrame, specs: Mapping[str, TableSpec]) -> DataFrame:
    """Rejected deliveries, repaired and classified anew; `first_reason` keeps why they were set aside.

    Needs parsed, tag, data and msg_key. Only a missing tag is taken from the message
    key: a tag that is there but unknown stays as it is.
    """
    key_tag = F.when(F.col("msg_key").contains("+"), F.substring_index("msg_key", "+", 1))
    found = F.when(F.col("parsed") & key_tag.isin(list(specs)), key_tag)
    tagged = rejected.withColumnRenamed("reason", "first_reason").withColumn("tag", F.coalesce("tag", found))
    named = tagged.withColumn("_dates", _fields_of_kind(specs, "D")).withColumn(
        "_numbers", _fields_of_kind(specs, DECIMAL_KINDS)
    )
    repaired = F.transform_values(
        "data",
        lambda name, raw: F.when(F.array_contains("_dates", name), repaired_date(raw))
        .when(F.array_contains("_numbers", name), repaired_number(raw))
        .otherwise(raw),
    )
    return classify(named.withColumn("data", repaired).drop("_dates", "_numbers"), specs)
