"""Strict decoding of JSON object text into text fields.

Spark's JSON reader is lenient in ways that matter here: it reads top-level
arrays as rows, accepts single quotes and renders non-string values as JSON
text. These helpers pin down one rule used everywhere in the library:

* a value counts as a record only when it is one JSON object;
* a field's text is a JSON string unchanged, or the JSON text of any other
  value (numbers, booleans, nested objects), or NULL when the field is missing
  or JSON null.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Name of the field that marks the end of the text.
END_MARKER = "_end_of_text"

# A number as JSON writes it, up to the end of its field.
_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?=\s*+[,}])"

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse ``text`` as one JSON object into a struct of text fields, else NULL.

    Spark's reader stops after the first value and ignores what follows. The
    text is therefore read as the first element of an array that ends in a
    marker: only if it is exactly one object are there two elements, the second
    being the marker. Bare numbers of the fields are quoted first, as the reader
    would turn them into doubles and write those out in its own way. An unescaped
    quote can't stand within a string, so only fields match. Texts in which every
    field begins a string, as most do, are spared that search.
    """
    fields = tuple(fields)
    if fields:
        quoted = F.regexp_replace(text, rf'("(?:{"|".join(map(re.escape, fields))})"\s*+:\s*+){_NUMBER}', '$1"$2"')
        strings = reduce(Column.__and__, (F.contains(text, F.lit(f'"{field}":"')) for field in fields))
        text = F.when(strings, text).otherwise(quoted)
    schema = ArrayType(StructType([StructField(f, StringType()) for f in (*fields, END_MARKER)]))
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END_MARKER}":"1"}}]')), schema, _JSON_OPTIONS)
    whole = (F.size(parts) == 2) & (F.element_at(parts, -1)[END_MARKER] == "1")
    return F.when(whole, F.element_at(parts, 1))


def with_parsed_object(df: DataFrame, text_col: str, fields: Iterable[str],
                       keep: Sequence[str], alias: str) -> DataFrame:
    """``keep`` columns plus the parsed JSON object as struct column ``alias``.

    The parse sits behind a one-row generator so the optimizer cannot inline
    it into every later field reference or push filters beneath it: each value
    is parsed exactly once however many fields and rules use it.
    """
    parsed = parse_object(F.col(text_col), fields)
    return df.select(*keep, F.inline(F.array(F.struct(parsed.alias(alias)))))


def is_object(parsed: Column) -> Column:
    """True when the parsed value was exactly one JSON object."""
    return parsed.isNotNull()


def object_field(parsed: Column, name: str) -> Column:
    """A field's text, NULL when the value is not a JSON object."""
    return F.when(is_object(parsed), parsed[name])
