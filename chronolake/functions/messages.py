"""Column expressions for message keys and values.

Values travel as UTF-8 JSON bytes. Decoding never fails on content: each
value is classified as ``null``, ``invalid_utf8``, ``invalid_json``,
``snapshot`` (a JSON string holding a column-oriented document), ``row``
(a JSON object), ``other_json`` (any other JSON value) or ``too_large`` (for the
parser), and only rows yield fields.

An object may repeat a name, whose last value counts. Spark's parser accepts that only
in a session with :data:`REPEATED_NAMES` set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Last element appended when checking that a text holds exactly one JSON value.
_SENTINEL = "~chronolake-end-of-value~"

# The setting with which Spark's JSON parser accepts objects that repeat a name.
REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"

# Values beyond this size cannot be parsed.
PARSEABLE_BYTES = 127 * 1024 * 1024

NTZ_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value: Column | str) -> Column:
    """The bytes as text when they are valid UTF-8, else null."""
    s = _col(value).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def key_text(key: Column | str) -> Column:
    """Key bytes decoded as UTF-8 (invalid bytes replaced); empty text for a null key."""
    return F.coalesce(F.make_valid_utf8(_col(key).cast("string")), F.lit(""))


def parse_one_json(text: Column | str) -> Column:
    """Parse text that must hold exactly one JSON value; null otherwise.

    The parser stops after the first value, so the text is parsed as the
    first element of an array whose second element is a sentinel: trailing
    content then breaks the array or displaces the sentinel.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{_SENTINEL}"]')))
    ok = (
        (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def json_first_char(text: Column | str) -> Column:
    """First character of a text after JSON white space."""
    return F.regexp_extract(_col(text), r"^[ \t\r\n]*(.)", 1)


def classify_value(value: Column | str) -> tuple[Column, Column, Column]:
    """Return (status, text, parsed variant) for a binary message value."""
    text = utf8_text(value)
    too_large = F.octet_length(_col(value)) > PARSEABLE_BYTES
    parsed = parse_one_json(F.when(~too_large, text))
    first = json_first_char(text)
    status = (
        F.when(_col(value).isNull(), F.lit("null"))
        .when(text.isNull(), F.lit("invalid_utf8"))
        .when(too_large, F.lit("too_large"))
        .when(text.rlike(r"^[ \t\r\n]*null[ \t\r\n]*$"), F.lit("other_json"))
        .when(parsed.isNull(), F.lit("invalid_json"))
        .when(first == "{", F.lit("row"))
        .when(first == '"', F.lit("snapshot"))
        .otherwise(F.lit("other_json"))
    )
    return status, text, parsed


def kind_of(status: Column | str) -> Column:
    """Coarse kind of a status: ``row``, ``snapshot``, ``null`` or ``bad``."""
    s = _col(status)
    return F.when(s.isin("row", "snapshot", "null"), s).otherwise(F.lit("bad"))


def variant_fields(parsed: Column, schema: T.StructType) -> list[Column]:
    """Typed fields of a JSON object variant; null when absent, null or of the wrong type."""
    return [F.try_variant_get(parsed, f"$.{f.name}", f.dataType.simpleString()).alias(f.name)
            for f in schema.fields]


def _json_scalar(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(c.isNotNull() & ~F.isnan(c), c)
    return c


def encode_row_json(columns: Sequence[tuple[str, T.DataType]], overrides: dict[str, Column] | None = None) -> Column:
    """JSON text of a row: every field present, NaN as null, timestamps with microseconds."""
    overrides = overrides or {}
    fields = []
    for name, dtype in columns:
        c = overrides.get(name, F.col(name))
        fields.append(_json_scalar(c, dtype).alias(name))
    # The writer formats times without a zone as they are, whatever the session's zone.
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false", "timestampNTZFormat": NTZ_MICROS})


def wrap_json_text(text: Column | str) -> Column:
    """Encode text once more as a JSON string (the quoted-again form)."""
    return F.to_json(F.array(_col(text))).substr(F.lit(2), F.length(F.to_json(F.array(_col(text)))) - 2)


def unwrap_json_string(parsed: Column) -> Column:
    """The content of a parsed JSON string value."""
    return F.try_variant_get(parsed, "$", "string")


def utf8_bytes(text: Column | str) -> Column:
    return F.encode(_col(text), "UTF-8")
