"""JSON expressions over schemaless documents.

Documents are parsed once into Spark's VARIANT type and carried as
``MAP<STRING, VARIANT>``: top-level keys can be tested, removed and added
without a schema, and every other key keeps its value and JSON type.

A VARIANT rounds numbers beyond 38 digits or the range of a double.  Such numbers
are kept as marked strings instead; ``to_json_text`` writes them as they were.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's insignificant white space: space, tab, line feed, carriage return.
JSON_WS = "[ \\t\\n\\r]"
OBJECT_START = f"^{JSON_WS}*\\{{"
WHOLE_OBJECT = f"^{JSON_WS}*\\{{[\\s\\S]*\\}}{JSON_WS}*$"

# A JSON number that stands alone, and what only numbers that may be rounded have.
ALONE = r"(?<![-+.0-9A-Za-z])"
NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?(?![-+.0-9A-Za-z])"
LONG = r"[0-9.]{20}|[0-9.]{16,}[eE]|[0-9.]+[eE][-+]?[0-9]{3}"
MAYBE_LONG = r"[0-9.]{20}|[0-9.]{16}[eE]|[0-9][eE][-+]?[0-9]{3}"

# Private-use characters: around a number kept as a string, and for escapes.
OPEN, CLOSE = "\ue000#", "#\ue001"
BACKSLASH, QUOTE = "\ue002#", "\ue003#"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def numbers_as_strings(text: Column, only: str = "") -> Column:
    """JSON text whose numbers outside strings are marked strings.

    Without escapes, every other stretch between quotes lies outside strings.
    """
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit(BACKSLASH)), F.lit('\\"'), F.lit(QUOTE))
    pattern = f"{ALONE}(?=-?(?:{only})){NUMBER}"
    parts = F.transform(F.split(plain, '"'), lambda part, i: F.when(
        i % 2 == 0, F.regexp_replace(part, pattern, f'"{OPEN}$0{CLOSE}"')).otherwise(part))
    return F.replace(F.replace(F.array_join(parts, '"'), F.lit(QUOTE), F.lit('\\"')), F.lit(BACKSLASH), F.lit("\\\\"))


def parse_json(text: Column) -> Column:
    """The VARIANT of JSON text, with long numbers kept; null if it is invalid."""
    return F.try_parse_json(F.when(text.rlike(MAYBE_LONG), numbers_as_strings(text, LONG)).otherwise(text))


def parse_object(text: Column | str) -> Column:
    """Parse text that begins with one JSON object; null for anything else.

    Leading white space is skipped and text after the object is ignored.
    Arrays, scalars, truncated or invalid JSON give null.
    """
    t = _c(text)
    return F.when(t.rlike(OBJECT_START), parse_json(t))


def parse_whole_object(text: Column | str) -> Column:
    """Parse text whose whole content is one JSON object, as a document map.

    The parser ignores what follows a value.  So the text is read as the only
    item of a list and again as a member of an object: no text after it can
    close both.
    """
    t = _c(text)
    listed = parse_json(F.concat(F.lit("["), t, F.lit("]")))
    member = parse_json(F.concat(F.lit('{"x":'), t, F.lit("}")))
    alone = member.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(t.rlike(WHOLE_OBJECT),
                  F.when(alone, F.try_variant_get(listed, "$[0]", "map<string,variant>")))


def field(v: Column, path: str) -> Column:
    """A member of a variant as a variant; SQL null when it is absent."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """Coarse JSON type name of a variant value, or null for SQL null."""
    return F.schema_of_variant(v)


def as_map(v: Column) -> Column:
    """A variant object as ``MAP<STRING, VARIANT>``; null when not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def drop_null_members(doc: Column) -> Column:
    """Remove top-level keys whose value is JSON null."""
    return F.map_filter(doc, lambda k, v: ~F.is_variant_null(v))


def without_keys(doc: Column, keys: list[str]) -> Column:
    return F.map_filter(doc, lambda k, v: ~k.isin(*keys))


def is_number_text(v: Column) -> Column:
    """Whether a variant string stands for a number that is kept as text."""
    return F.coalesce(F.try_variant_get(v, "$", "string").startswith(OPEN), F.lit(False))


def scalar_text(v: Column) -> Column:
    """Text of a variant: a string as it is, other values as JSON text."""
    text = F.try_variant_get(v, "$", "string")
    return F.when(text.startswith(OPEN), F.substring(text, F.lit(len(OPEN) + 1), F.char_length(text) - len(OPEN + CLOSE))).otherwise(text)


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False)) & ~is_number_text(v)


def spelled_member(v: Column, key: str, envelope: Column) -> Column:
    """Text of a scalar member of an envelope's after image.

    A number with fraction or exponent is read again as ``envelope`` spells it.
    """
    after = field(F.try_parse_json(numbers_as_strings(envelope)), "$.after")
    held = F.try_variant_get(after, "$", "string")
    image = F.coalesce(as_map(after), F.try_variant_get(
        F.try_parse_json(numbers_as_strings(held)), "$", "map<string,variant>"))
    return F.when(F.schema_of_variant(v).rlike("^(DOUBLE|DECIMAL)"), scalar_text(image[key])).otherwise(scalar_text(v))


def to_json_text(value: Column) -> Column:
    """A variant or document map as JSON text, with long numbers as they were."""
    return F.replace(F.replace(F.to_json(value), F.lit('"' + OPEN), F.lit("")), F.lit(CLOSE + '"'), F.lit(""))


def string_variant(s: Column) -> Column:
    """A JSON string value holding ``s`` (null stays SQL null)."""
    return F.try_variant_get(F.try_parse_json(F.to_json(F.array(s))), "$[0]", "variant")


def put_members(doc: Column, members: dict[str, Column]) -> Column:
    """Add or overwrite top-level members; every other key is left alone.

    ``members`` maps keys to VARIANT columns.  A null column means "leave the
    key as it is" so that a failed enrichment adds nothing.
    """
    out = doc
    for key, value in members.items():
        replaced = F.map_concat(without_keys(out, [key]), F.create_map(F.lit(key), value))
        out = F.when(value.isNull(), out).otherwise(replaced)
    return out
