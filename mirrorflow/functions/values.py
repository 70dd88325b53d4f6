"""Column expressions for image values: typing, validation, keys and prices.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation. Image values arrive as text in a string map; a typed field is
null when it is absent, JSON null, empty or only spaces, and is a *bad value*
when any other text is not a valid value of its kind.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mirrorflow.specs import DECIMAL_KINDS, KIND_TYPES, TEXT_KINDS, TableSpec

_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INT_RE = r"^[+-]?[0-9]+$"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def is_blank(raw: Column) -> Column:
    """Empty or only spaces (never null)."""
    return F.trim(raw) == F.lit("")


def _convert(raw: Column, kind: str) -> Column:
    """Convert non-blank text to the kind's type; null when it is not valid."""
    if kind == "D":
        return F.when(raw.rlike(_DATE_RE), raw.try_cast("date"))
    if kind in DECIMAL_KINDS:
        return F.when(raw.rlike(_DECIMAL_RE), raw.try_cast(KIND_TYPES[kind]))
    if kind == "I":
        return F.when(raw.rlike(_INT_RE), raw.try_cast(KIND_TYPES[kind]))
    if kind == "X":
        return F.when(raw.rlike(_TS_RE), raw.try_cast(KIND_TYPES[kind]))
    raise ValueError(kind)


def typed_value(raw: Column, kind: str) -> Column:
    """The stored value of one image field: text unchanged, typed kinds converted.

    Decimal text with more places than the type keeps is rounded half up.
    """
    if kind in TEXT_KINDS:
        return raw
    return F.when(raw.isNotNull() & ~is_blank(raw), _convert(raw, kind))


def is_bad_value(raw: Column, kind: str) -> Column:
    """True when a typed field holds non-blank text that does not convert."""
    if kind in TEXT_KINDS:
        return F.lit(False)
    return raw.isNotNull() & ~is_blank(raw) & _convert(raw, kind).isNull()


def image_field(image: Column, name: str) -> Column:
    """One field of an image map by exact name; absent or JSON null is null."""
    return image.getItem(name)


def _sql_quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def typed_value_sql(raw: str, kind: str) -> str:
    """SQL text of ``typed_value`` for a raw-text SQL expression ``raw``.

    Used to build a table's whole typed projection as one ``selectExpr``, which
    keeps plan construction cheap for wide tables.
    """
    if kind in TEXT_KINDS:
        return raw
    if kind == "D":
        conv = f"try_cast({raw} AS DATE)"
        pattern = _DATE_RE
    elif kind in DECIMAL_KINDS:
        conv = f"try_cast({raw} AS {KIND_TYPES[kind].simpleString()})"
        pattern = _DECIMAL_RE
    elif kind == "I":
        conv = f"try_cast({raw} AS INT)"
        pattern = _INT_RE
    elif kind == "X":
        conv = f"try_cast({raw} AS TIMESTAMP_NTZ)"
        pattern = _TS_RE
    else:
        raise ValueError(kind)
    return f"CASE WHEN trim({raw}) <> '' AND {raw} RLIKE {_sql_quote(pattern)} THEN {conv} END"


def typed_projection_sql(spec: TableSpec, image: str = "data") -> list[str]:
    """SQL select items typing every configured field of ``image`` (a map column).

    A lambda looks a typed field's text up once for all that its conversion asks of it,
    and keeps the code that Spark generates for a wide table small enough to be compiled.
    """
    items = []
    for n, k in spec.fields:
        raw = f"{image}[{_sql_quote(n)}]"
        typed = raw if k in TEXT_KINDS else f"transform(array({raw}), raw -> {typed_value_sql('raw', k)})[0]"
        items.append(f"{typed} AS `{n}`")
    return items


def first_null_key(image: Column, spec: TableSpec) -> Column:
    """Name of the first key field that is absent or null, in key order."""
    names = F.array(*[F.lit(k) for k in spec.key])
    return F.get(F.filter(names, lambda name: F.element_at(image, name).isNull()), F.lit(0))


def typed_field_list(spec: TableSpec) -> Column:
    """The typed fields of a table, in field-list order, as an array of (name, kind)."""
    fields = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(k).alias("kind")) for n, k in spec.typed_fields])
    return fields.cast("array<struct<name:string,kind:string>>")


def bad_values(image: Column, fields: Column) -> Column:
    """Those of ``fields`` (see ``typed_field_list``) that hold a bad value, in order.

    One lambda checks every field, so neither the plan nor the generated code grows with
    the field lists.
    """

    def is_bad(field: Column) -> Column:
        def fails(raw: Column) -> Column:
            kinds = [k for k in KIND_TYPES if k not in TEXT_KINDS]
            failed = F.when(field["kind"] == kinds[0], _convert(raw, kinds[0]).isNull())
            for kind in kinds[1:]:
                failed = failed.when(field["kind"] == kind, _convert(raw, kind).isNull())
            return ~is_blank(raw) & failed

        return F.exists(F.array(F.element_at(image, field["name"])), fails)

    return F.filter(fields, is_bad)


def row_key(*cols: Column) -> Column:
    """A mirror row's key values joined by '+', e.g. 100+4500000001+00010."""
    return F.concat_ws("+", *cols)


def change_sequence_number(cs: Column) -> Column:
    """The 35-digit change sequence as a number; null, empty or non-numeric is null."""
    return F.when(cs.rlike(r"^[0-9]{1,38}$"), cs.try_cast("decimal(38,0)"))


def unit_price(qty: Column, price: Column) -> Column:
    """Net price per unit: 0 for zero quantity, else price / quantity.

    The quotient keeps 16 places, rounded half up (DECIMAL(28,16)); it is null
    when either input is null and the quantity is not zero.
    """
    quotient = F.try_divide(price, qty).cast("decimal(28,16)")
    return F.when(qty == 0, F.lit(0).cast("decimal(28,16)")).otherwise(quotient).cast("decimal(28,16)")


def rounded_line_amount(qty: Column, price: Column) -> Column:
    """Line amount: the net price rounded half up to a whole number.

    Quantity times (price / quantity) is the price itself, so the price is rounded
    directly; there is no amount when the quantity is zero or missing.
    """
    return F.when(qty.isNotNull() & (qty != 0), F.round(price, 0).cast("decimal(10,0)")).cast(
        "decimal(10,0)"
    )


def duckdb_typed_value_sql(raw: str, kind: str) -> str:
    """DuckDB SQL of ``typed_value`` (null when blank or not convertible), for reference queries."""
    checks = {
        "D": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE"),
        "Q": ("[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)", "DECIMAL(13,3)"),
        "A": ("[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)", "DECIMAL(13,2)"),
        "P": ("[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)", "DECIMAL(11,2)"),
        "R": ("[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)", "DECIMAL(9,5)"),
        "T": ("[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)", "DECIMAL(3,1)"),
        "I": ("[+-]?[0-9]+", "INTEGER"),
        "X": ("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?", "TIMESTAMP"),
    }
    if kind in ("S", "H"):
        return raw
    pattern, target = checks[kind]
    return f"CASE WHEN trim({raw}) <> '' AND regexp_full_match({raw}, '{pattern}') THEN TRY_CAST({raw} AS {target}) END"
