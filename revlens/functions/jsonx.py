"""JSON access with Python-like strictness, built on Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Two distinct end markers appended after the text when checking that it
# holds exactly one JSON value (see ``parse_json_exact``).
_END_A = "~revlens-end-a~"
_END_B = "~revlens-end-b~"


def _wrapped(text: Column, marker: str) -> tuple[Column, Column]:
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f'\n,"{marker}"]')))
    ok = F.coalesce(
        (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(marker))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull(),
        F.lit(False),
    )
    return wrapped, ok


def parse_json_exact(text: Column) -> Column:
    """Parse text holding exactly one JSON value; null otherwise.

    ``try_parse_json`` tolerates trailing text (``{"a":1}{"b":2}``), so the
    text is parsed inside an array followed by a marker: it is accepted only
    when that array holds exactly the value and the marker, and the value is
    taken from the array (one parse per line).  A second marker settles the
    rare text that itself contains the first one.

    An object with a repeated key is valid and its last value counts.  Spark
    refuses such objects unless the session allows them, so this allows them.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped, ok = _wrapped(text, _END_A)
    _, ok_b = _wrapped(text, _END_B)
    ok = F.when(F.contains(text, F.lit(_END_A)), ok & ok_b).otherwise(ok)
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def json_kind(v: Column, path: str = "$") -> Column:
    """Upper-case type name of the value at ``path`` (``OBJECT<...>``, ``STRING``,
    ``BIGINT``, ``VOID`` for JSON null, ...); SQL null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(json_kind(v).startswith("OBJECT"), F.lit(False))


def text_is_object(text: Column, v: Column) -> Column:
    """For text that parsed into ``v``: is the top level an object?  Decided
    from the first non-blank character, without walking the value."""
    return v.isNotNull() & F.coalesce(text.rlike(r"^[ \t\n\r]*\{"), F.lit(False))


def is_array(v: Column, path: str = "$") -> Column:
    return F.coalesce(json_kind(v, path).startswith("ARRAY"), F.lit(False))


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(json_kind(v, path) == "STRING", F.lit(False))


def has_key(v: Column, path: str) -> Column:
    """True when the key is present, even with a JSON null."""
    return F.try_variant_get(v, path, "variant").isNotNull()


def is_json_null(v: Column, path: str) -> Column:
    return F.coalesce(F.is_variant_null(F.try_variant_get(v, path, "variant")), F.lit(False))


def get_string(v: Column, path: str) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(is_string(v, path), F.try_variant_get(v, path, "string"))


def get_text(v: Column, path: str) -> Column:
    """A string as is, any other non-null value as its JSON text; null when
    absent or JSON null."""
    sub = F.try_variant_get(v, path, "variant")
    return (
        F.when(is_string(v, path), F.try_variant_get(v, path, "string"))
        .when(sub.isNotNull() & ~F.is_variant_null(sub), F.to_json(sub))
    )
