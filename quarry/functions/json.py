"""Helpers for JSON carried in text or binary columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A text that no JSON value brings along by chance.
_END = "end of value 5d1f0c9ae7b34f62"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value: str | Column) -> Column:
    """Binary decoded as UTF-8, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_json(text: str | Column) -> Column:
    """True when the whole text is one JSON value other than null; single quotes are no JSON."""
    # The parser stops after the first value, so the text goes into an array before a closing mark:
    # only if the text is exactly one value does the array hold that value and the mark.
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), _col(text), F.lit(f', "{_END}"]')), "array<string>", options)
    return F.coalesce((F.size(listed) == 2) & F.get(listed, 0).isNotNull() & (F.get(listed, 1) == _END), F.lit(False))


def is_json_object(text: str | Column) -> Column:
    """True when the whole text is one JSON object; false for arrays, scalars and broken JSON."""
    return F.json_object_keys(_col(text)).isNotNull() & is_json(text)


def to_json_bytes(*columns: str) -> Column:
    """A record serialised to UTF-8 JSON bytes, null fields written as JSON null."""
    return F.encode(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), "UTF-8")


def with_parsed_json(df, text: str | Column, schema, name: str):
    """``df`` with the JSON in ``text`` parsed once into struct column ``name``.

    Reading many fields of a parsed struct lets the optimizer inline the parse into each
    field and run it once per field. Generating the struct as a one-element ``explode``
    makes it a column of its own, so every field reads the same parsed value. Rows are
    kept one for one; text that does not parse gives a null struct.
    """
    return df.select("*", F.explode(F.array(F.from_json(_col(text), schema))).alias(name))
