"""Reading raw payloads: JSON text that may be wrapped once in a JSON string."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.schemas import PAYLOAD_SCHEMA, STAGED_FIELDS


def unwrap_payload(raw_json: Column) -> Column:
    """The payload text, with one layer of JSON string encoding removed.

    Some loads stored a record as a JSON string holding the record's JSON
    text. ``get_json_object(x, '$')`` returns such a string's content; any other
    text is kept as it is.
    """
    return F.when(F.ltrim(raw_json).startswith('"'), F.get_json_object(raw_json, "$")).otherwise(raw_json)


def payload_fields(payload: Column) -> Column:
    """The payload's top-level fields as a map of name to value text, in one parse.

    Strings keep their content, other values become their JSON text, JSON null
    stays null; anything but an object gives null.
    """
    return F.from_json(payload, PAYLOAD_SCHEMA)


def json_array_texts(text: Column) -> Column:
    """The elements of a JSON array as JSON texts, in order; null unless the whole text is one valid JSON array.

    The parser stops where a value ends and would accept text after it. So the
    text is read as the first of two arrays. The second holds the text's hash,
    which the text itself can't hold: anything beyond one array breaks the list
    or takes the place of that mark.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    mark = F.hex(F.xxhash64(text))
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',["'), mark, F.lit('"]]')), "array<array<string>>", options)
    return F.when((F.size(both) == 2) & (F.get(F.get(both, 1), 0) == mark), F.get(both, 0))


def is_json_object(payload: Column) -> Column:
    """True when the whole text is one valid JSON object."""
    alone = F.size(json_array_texts(F.concat(F.lit("["), payload, F.lit("]")))) == 1
    return F.coalesce(payload.rlike(r"^\s*\{") & alone, F.lit(False))


def object_fields(payload: Column) -> Column:
    """The payload's field map when the whole text is one JSON object, else null."""
    return F.when(is_json_object(payload), payload_fields(payload))


def field_value(fields: Column, name: str) -> Column:
    """A field's value text from a field map; a repeated field gives its first value."""
    return F.element_at(fields, F.lit(name))


def record_from_fields(fields: Column) -> Column:
    """The staged record's eleven fields as text, taken from a field map."""
    return F.struct(*[field_value(fields, n).alias(n) for n in STAGED_FIELDS])


def json_value(text: Column) -> Column:
    """A JSON text parsed as a ``VARIANT``, or null when it is not valid JSON.

    Variant objects keep their fields sorted by name, so two texts that differ
    only in field order or spacing give the same value and the same
    ``to_json`` text.
    """
    return F.try_parse_json(text)


def canonical_json(text: Column) -> Column:
    """A text form of a JSON value that ignores field order and spacing."""
    return F.to_json(json_value(text))
