"""JSON access through Spark's VARIANT type.

Parsing once into a variant keeps the raw document's structure, so a job can
tell a missing key from a JSON null and a number from text, which a fixed
``from_json`` schema cannot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Bare non-finite number literals (NaN, Infinity, -Infinity) in value position.
_NON_FINITE = r"(?<=[:\[,]\s{0,9})(NaN|-?Infinity)(?=\s*[,}\]])"


def parse(text: Column) -> Column:
    """Parse text as JSON; null when it is not JSON.

    Producers that serialise floats loosely write ``NaN`` or ``Infinity`` as
    bare literals. Such a document is still read (the literal becomes JSON
    null, so the field counts as unusable), rather than the whole message
    being counted as malformed.
    """
    return F.coalesce(
        F.try_parse_json(text),
        F.try_parse_json(F.regexp_replace(text, _NON_FINITE, "null")),
    )


def is_object(doc: Column) -> Column:
    """True when the parsed document is a JSON object."""
    return F.try_variant_get(doc, "$", "map<string,variant>").isNotNull()


def node(doc: Column, path: str) -> Column:
    """The value at ``path`` as a variant: SQL null when the key is absent,
    a variant null when the key holds JSON null."""
    return F.try_variant_get(doc, path, "variant")


def present(doc: Column, path: str) -> Column:
    """True when ``path`` exists, whatever it holds (JSON null included)."""
    return node(doc, path).isNotNull()


def type_of(doc: Column, path: str) -> Column:
    """Type name of the value at ``path`` (``STRING``, ``BIGINT``, ``DOUBLE``,
    ``DECIMAL(p,s)``, ``OBJECT<...>``, ``VOID`` for JSON null); null if absent."""
    return F.schema_of_variant(node(doc, path))


def is_text(doc: Column, path: str) -> Column:
    return type_of(doc, path) == F.lit("STRING")


def is_number(doc: Column, path: str) -> Column:
    kind = type_of(doc, path)
    return kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith(
        "DECIMAL"
    )


def text(doc: Column, path: str) -> Column:
    """The value at ``path`` as text (numbers as their digits); null if absent
    or JSON null."""
    return F.try_variant_get(doc, path, "string")
