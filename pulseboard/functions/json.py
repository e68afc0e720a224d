"""JSON typing on VARIANT values.

Request bodies are parsed once into VARIANT, and every check asks for the JSON
type of a field before reading it: casting would turn the number ``4`` into the
string ``"4"`` or ``true`` into ``1.0`` and hide a type error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. No blanks, hex, NaN or
# Infinity.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Largest magnitude of an epoch-millisecond time that maps to a date.
MAX_EPOCH_MS = 8.64e15


def parse_single_json(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON value, else NULL.

    The parser ignores what follows a complete value. So the text is parsed as
    the first element of an array whose second is a hash of the text: only if
    both are found, and nothing else, did the value end where the text ends.
    Repeated object keys, a byte-order mark and non-JSON text fail as well.
    """
    mark = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    elements = F.try_variant_get(wrapped, "$", "array<variant>")
    closed = (F.size(elements) == 2) & F.try_variant_get(F.get(elements, F.lit(1)), "$", "string").eqNullSafe(mark)
    return F.when(closed, F.get(elements, F.lit(0)))


def field(v: Column, path: str) -> Column:
    """Sub-value of a VARIANT at a JSON path; NULL when absent."""
    return F.try_variant_get(v, path, "variant")


# JSON type by the first two letters of ``schema_of_variant``.
_KIND_BY_PREFIX = {
    "VO": "null",
    "ST": "string",
    "BO": "boolean",
    "OB": "object",
    "AR": "array",
    "BI": "number",
    "IN": "number",
    "SM": "number",
    "TI": "number",
    "DE": "number",
    "DO": "number",
    "FL": "number",
}


def kind(v: Column) -> Column:
    """Coarse JSON type of a VARIANT: null, string, number, boolean, object, array.

    SQL NULL (an absent field) gives SQL NULL. One ``schema_of_variant`` call
    and a map lookup, so the test stays cheap inside lambda functions.
    """
    prefixes = F.create_map(*[F.lit(x) for pair in _KIND_BY_PREFIX.items() for x in pair])
    return F.try_element_at(prefixes, F.substring(F.schema_of_variant(v), 1, 2))


def is_structured(v: Column) -> Column:
    """True for booleans, objects and arrays: values no text column can hold."""
    return F.coalesce(kind(v).isin("boolean", "object", "array"), F.lit(False))


def number_text(v: Column) -> Column:
    """Decimal text of a JSON number as a JavaScript template would print it.

    Integral values print as plain digits (``1.7747e12`` gives
    ``1774700000000``); other values print their shortest decimal form without
    exponent (``1774819086629.25``). Integers and plain decimals keep their
    text; only numbers written with an exponent are held as doubles.
    """
    text = F.try_variant_get(v, "$", "string")
    d = F.try_variant_get(v, "$", "double")
    integral = F.when((d == F.floor(d)) & (F.abs(d) < F.lit(1e21)), d.cast("decimal(38,0)").cast("string"))
    fractional = F.regexp_replace(text.cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(text.rlike("[eE]"), F.coalesce(integral, fractional)).otherwise(
        F.regexp_replace(text, r"\.0$", "")
    )


def text_value(v: Column) -> Column:
    """A JSON string as is, a JSON number as its decimal text, otherwise NULL."""
    k = kind(v)
    return F.when(k == "string", F.try_variant_get(v, "$", "string")).when(k == "number", number_text(v))


def is_plain_decimal(text: Column) -> Column:
    return text.rlike(PLAIN_DECIMAL)
