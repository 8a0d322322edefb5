"""Deposit records as JSON text: encoding in the producer's shape and strict decoding.

The producer's JSON shape has four members, in this order: ``id``, ``customerName``,
``depositedAtTime`` and ``amountDeposited``. Note ``depositedAtTime``: the table column is
``deposited_at`` but the JSON member keeps the longer name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON member names of a deposit, in the order the producer writes them.
JSON_MEMBERS = ("id", "customerName", "depositedAtTime", "amountDeposited")

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1

# Every member is parsed as a VARIANT so that its JSON type stays visible: an integer must not
# be confused with a string of digits, an object given as a name must be told from a string, and
# a member given as null must be told from a missing one.
_VARIANT_SCHEMA = ", ".join(f"{m} VARIANT" for m in JSON_MEMBERS)


# Only JSON as the standard has it.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A number given as name or time. It is put in quotes before parsing, which keeps its text as written.
_NUMBER_AS_TEXT = (
    r'("(?:customerName|depositedAtTime)"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'
)


def deposit_json(id_: Column, customer_name: Column, deposited_at: Column, amount: Column) -> Column:
    """One compact JSON object per row, nulls written as ``null``.

    Strings are escaped the way Spark's JSON writer does it: quote and backslash with a
    backslash, the five short control escapes, other control characters as ``\\u00XX`` with
    upper-case hex; everything else, non-ASCII and ``/`` included, is written as itself.
    """
    doc = F.struct(
        id_.alias("id"),
        customer_name.alias("customerName"),
        deposited_at.alias("depositedAtTime"),
        amount.alias("amountDeposited"),
    )
    return F.to_json(doc, {"ignoreNullFields": "false"})


def _int32(member: Column) -> tuple[Column, Column]:
    """(accepted, value) for a JSON integer without fraction or exponent in the 32-bit range."""
    as_long = F.try_variant_get(member, "$", "bigint")
    ok = (F.schema_of_variant(member) == F.lit("BIGINT")) & as_long.between(_INT_MIN, _INT_MAX)
    return F.coalesce(ok, F.lit(False)), as_long.cast("int")


def _text(member: Column) -> tuple[Column, Column]:
    """(accepted, text): a string, number or boolean gives its text, null gives null,
    an object or an array is refused."""
    kind = F.schema_of_variant(member)
    ok = ~(kind.startswith("OBJECT") | kind.startswith("ARRAY"))
    return F.coalesce(ok, F.lit(False)), member.cast("string")


def decode_deposit_json(value: Column) -> Column:
    """Decodes one JSON text into a struct of ``accepted`` and the four typed deposit fields.

    A text is accepted when it starts with one JSON object (white space around it allowed, text
    after the first complete object ignored) holding all four members, with case-sensitive names;
    a member given twice takes its last value and other members are ignored. ``id`` and
    ``amountDeposited`` must be integers in the 32-bit range; ``customerName`` and
    ``depositedAtTime`` may be a string, null, a number (read as its text) or a boolean. Anything else, including a
    null or malformed text, is refused. Fields of a refused text are null.
    """
    quoted = F.regexp_replace(value, _NUMBER_AS_TEXT, r'$1"$2"')
    parsed = F.from_json(quoted, _VARIANT_SCHEMA, _STRICT)
    # A member that is absent, or a text that is not a JSON object, parses to SQL NULL; a member
    # given as JSON null parses to a variant null. One parse therefore tells them apart.
    has_all = F.lit(True)
    for m in JSON_MEMBERS:
        has_all = has_all & parsed[m].isNotNull()
    id_ok, id_v = _int32(parsed["id"])
    amount_ok, amount_v = _int32(parsed["amountDeposited"])
    name_ok, name_v = _text(parsed["customerName"])
    time_ok, time_v = _text(parsed["depositedAtTime"])
    accepted = has_all & id_ok & amount_ok & name_ok & time_ok
    return F.struct(
        accepted.alias("accepted"),
        F.when(accepted, id_v).alias("id"),
        F.when(accepted, name_v).alias("customer_name"),
        F.when(accepted, time_v).alias("deposited_at"),
        F.when(accepted, amount_v).alias("amount_deposited"),
    )


def deposit_value_from_json(text: Column) -> Column:
    """The deposit value struct (``id, customer_name, deposited_at, amount_deposited``) of an
    accepted JSON text, or null when the text is refused. Suited to mapping a topic of JSON
    deposits with ``decode_kafka_records(df, value=deposit_value_from_json(...))``; refused
    records then count as records without a value."""
    d = decode_deposit_json(text)
    return F.when(
        d["accepted"],
        F.struct(
            d["id"].alias("id"),
            d["customer_name"].alias("customer_name"),
            d["deposited_at"].alias("deposited_at"),
            d["amount_deposited"].alias("amount_deposited"),
        ),
    )
