"""Column expressions that decode and validate broker payloads.

Everything here is a built-in Spark expression, with no Python on the executors.
A payload is parsed once into one VARIANT per payment field; the JSON type of
each field is read from its variant, which tells a quoted "12.5" from the number
12.5 and a boolean from a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysift import config as C

# Fields a payment payload must carry, in payload order.
TEXT_FIELDS = ("user_id", "merchant_category", "location")
PAYLOAD_FIELDS = ("user_id", "timestamp", "merchant_category", "amount", "location")

# ISO-8601 form accepted for the payload timestamp: date, 'T', time, an optional
# fraction of 1 to 6 digits and an optional 'Z' or +HH:MM / -HH:MM offset.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"

# Quoted amounts that spell a non-finite number; any other quoted amount is malformed.
NON_FINITE_TEXTS = ("NaN", "Infinity", "-Infinity")

# JSON as payloads write it: double quotes only, with bare NaN and Infinity.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
# Field that closes a wrapped payload, see parse_pair.
_END = "end of payload"
# All up to a number outside strings, and the number.
_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9NI-]++)*+)(-?[0-9][0-9.eE+-]*+|NaN|-?Infinity)'
# All up to a byte that is not part of a UTF-8 character, and the byte; one character stands for each byte.
_INVALID_BYTE = (
    r"\G((?:[\x00-\x7f]++|[\xc2-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]{2}"
    r"|\xed[\x80-\x9f][\x80-\xbf]|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}|\xf4[\x80-\x8f][\x80-\xbf]{2})*+)"
    r"[\x80-\xff]"
)

_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def payload_text(value: Column) -> Column:
    """Raw payload bytes as a string, bytes untouched (may be invalid UTF-8)."""
    return value.cast("string")


def decoded_text(value: Column) -> Column:
    """Payload bytes decoded as UTF-8, each invalid byte replaced by U+FFFD."""
    text = value.cast("string")
    replaced = F.regexp_replace(F.decode(value, "ISO-8859-1"), _INVALID_BYTE, "$1\u00ef\u00bf\u00bd")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(replaced, "ISO-8859-1").cast("string"))


def parse_pair(text: Column, kind: str) -> Column:
    """Parse text that should hold one JSON object of type `kind`; read the result with parsed_object.

    Spark's parser stops after the first value and would not see what follows it.
    So the text is parsed as the first element of an array whose second one holds
    a hash of the text, which text that closes the array early can't foresee.
    Of a repeated field the last value counts.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), _hash(text), F.lit('"}]'))
    return F.from_json(wrapped, f"array<{kind}>", _JSON_OPTIONS)


def parsed_object(text: Column, pair: Column) -> Column:
    """The object that parse_pair found; null when the text is not exactly one JSON object."""
    whole = (F.size(pair) == 2) & (F.get(pair, F.lit(1))[_END] == _hash(text))
    return F.when(whole, F.get(pair, F.lit(0)))


def _hash(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


#: Type of a payload as parse_pair takes it: a variant per payment field.
PAYLOAD_TYPE = "struct<" + ", ".join(f"{name}: variant" for name in PAYLOAD_FIELDS) + f", `{_END}`: string>"


def json_kind(v: Column) -> Column:
    """JSON type of a variant: STRING, BIGINT, DECIMAL, DOUBLE, BOOLEAN, ARRAY,
    OBJECT or VOID (JSON null); null when absent.  A bare NaN is a DOUBLE."""
    # "DECIMAL(7,3)" -> "DECIMAL", "ARRAY<BIGINT>" -> "ARRAY".
    return F.substring_index(F.substring_index(F.schema_of_variant(v), "(", 1), "<", 1)


def is_number_kind(kind: Column) -> Column:
    return kind.isin(*_NUMBER_KINDS)


def number_texts(text: Column) -> Column:
    """The text fields of a payload, numbers exactly as written (12.50 stays 12.50)."""
    quoted = F.regexp_replace(text, _NUMBER, '$1"$2"')
    return F.from_json(quoted, ", ".join(f"{name} string" for name in TEXT_FIELDS), _JSON_OPTIONS)


def parse_event_time(text: Column) -> Column:
    """Instant of an ISO-8601 timestamp text; no offset means UTC.

    Null when the text does not have the accepted form or names no real instant.
    The result does not depend on the session time zone.
    """
    with_zone = F.when(text.rlike(_OFFSET_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(with_zone))


def cents(amount: Column) -> Column:
    """Amount rounded half away from zero to two decimals, as DECIMAL(14,2).

    The double is rounded through its shortest decimal text, so 5000.004 gives
    5000.00 and 1.005 gives 1.01.  Null when it does not fit the ledger column.
    """
    return amount.try_cast("decimal(14,2)")
