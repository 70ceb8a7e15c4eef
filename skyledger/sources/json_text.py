"""Parse JSON files with one object per line or one array per file.

Spark's JSON functions ignore anything after the first value, so the second of two concatenated
documents on a line would be silently lost. To detect this, the text is parsed as the first member
of a two-member envelope whose keys are random and therefore cannot be forged. The parsed envelope
has exactly those two members only if the text is a single JSON value.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.casts import to_decimal
from skyledger.functions.text import is_blank
from skyledger.operators.columns import with_pushdown_barrier
from skyledger.sources.outcomes import LOADED, OUTCOME, REJECTED, SKIPPED

_CONTENT = secrets.token_hex(6)
_SEAL = secrets.token_hex(6)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Matches a decimal that may exceed a double's 15-digit precision, or a string formatted like a
# double. Matching the decimal point first keeps the search fast.
_HIGH_PRECISION_PATTERN = r'\.(?:\d{11}|(?<=\d{6}\.)\d{6}|(?<=\d{11}\.)|\d++E-?\d++")'
_LARGE_EXPONENT_PATTERN = r"[eE]\+?\d{3,}+\s*+[,}]"
# A key and a number beyond a variant's 38 digits or a double's range. Only a string preserves it.
_OVERSIZED_NUMBER_PATTERN = (
    r'([{,]\s*"\w+"\s*:\s*)'
    r"((?=-?[\d.]{40})-?(?:0|[1-9]\d*)\.\d++(?![eE])|-?[1-9]\d*(?:\.\d+)?[eE]\+?0*[1-9]\d{2,}+)"
)


def parse_variants(df: DataFrame, text: Column) -> DataFrame:
    """Parse ``text`` into a variant ``document`` column, null unless it is a single JSON value."""
    members = F.try_parse_json(_wrap_in_envelope(text)).try_cast("map<string, variant>")
    return _unwrap_envelope(df, members)


def parse_with_schema(
    df: DataFrame,
    text: Column,
    schema: str,
    number_keys: Iterable[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Parse JSON ``text`` into a ``document`` column of DDL type ``schema``, with string leaves.

    The result is null unless the text is a single value matching the schema. A nested field of the
    wrong type, such as a string instead of an array, is null without affecting other fields. For
    ``number_keys``, only JSON numbers are rendered with an uppercase ``E`` exponent, so downstream
    casts can distinguish them from strings.

    ``from_json`` is much faster than variant parsing for typical input. The few records that it
    flags as corrupt, or whose numbers it would alter, fall back to variant parsing. Arrays use one
    variant per element because of the variant size limit. ``exact=False`` skips the check for
    numbers that would be altered.
    """
    sanitized_text = F.regexp_replace(text, _OVERSIZED_NUMBER_PATTERN, '$1"$2"')
    if key_pattern := "|".join(number_keys):
        sanitized_text = F.regexp_replace(
            sanitized_text, rf'([{{,]\s*"(?:{key_pattern})"\s*:\s*"-?\d\.\d+)E', "$1e"
        )
    if schema.startswith("array<"):
        # A single-element array makes Spark parse only once for both ``fault`` and ``members``.
        parsed = F.array(_parse_envelope(sanitized_text, "array<variant>"))
        variants = F.get(F.filter(parsed, lambda result: result["fault"].isNull()), 0)[
            "members"
        ]
    else:
        variants = F.try_parse_json(_wrap_in_envelope(sanitized_text))
    needs_exact_parse = F.lit(exact) & (
        text.rlike(_HIGH_PRECISION_PATTERN) | text.rlike(_LARGE_EXPONENT_PATTERN)
    )
    fast_path = F.when(
        F.col("_quick.fault").isNull() & ~needs_exact_parse, F.col("_quick.members")
    )
    members = fast_path.otherwise(variants.try_cast(f"map<string, {schema}>"))
    return _unwrap_envelope(
        df.withColumn("_quick", _parse_envelope(text, schema)), members
    ).drop("_quick")


def parse_objects(
    lines: DataFrame, fields: str, number_keys: Iterable[str] = ()
) -> DataFrame:
    """Parse each line as an object with the given DDL ``fields``, using ``parse_with_schema``."""
    return parse_with_schema(
        lines, F.col("line_text"), f"struct<{fields}>", number_keys
    )


def prefilter_lines(lines: DataFrame, *substrings: str) -> DataFrame:
    """Keep lines that may contain any of ``substrings``, literal or escaped, without parsing."""
    return lines.filter(
        reduce(or_, map(F.col("line_text").contains, (*substrings, "\\")))
    )


def classify_json_lines(lines: DataFrame) -> DataFrame:
    """Add ``outcome``: loaded for a single JSON object, skipped if blank, otherwise rejected."""
    outcome = (
        F.when(F.col("document").isNotNull(), LOADED)
        .when(is_blank(F.col("line_text")), SKIPPED)
        .otherwise(REJECTED)
    )
    parsed_df = parse_with_schema(
        lines, F.col("line_text"), "struct<unused string>", exact=False
    )
    return parsed_df.withColumn(OUTCOME, outcome).drop("document")


def classify_json_arrays(files: DataFrame, schema: StructType) -> DataFrame:
    """Explode the JSON array in each file's ``body`` into one record of decimals per element.

    Each column is read from the key matching its uppercased name, and ``place`` is the zero-based
    element index. Files are all-or-nothing: if the body is not an array or any value fails to cast,
    the file yields one rejected record that keeps the body. An empty array yields one skipped
    record. Both checks run before the row is exploded, so no shuffle is needed.
    """
    body, elements = F.col("body"), F.col("_elements")
    fields_ddl = ", ".join(f"{field.name.upper()} string" for field in schema)
    parsed_df = parse_with_schema(
        files, body, f"array<struct<{fields_ddl}>>", map(str.upper, schema.names)
    )
    typed_df = with_pushdown_barrier(
        parsed_df,
        "_elements",
        F.transform("document", lambda e: _cast_to_schema(e, schema)),
    )

    has_cast_failure = F.exists(
        elements, lambda element: _has_cast_failure(element, schema)
    )
    outcome = (
        F.when(elements.isNull() | has_cast_failure, REJECTED)
        .when(F.size(elements) == 0, SKIPPED)
        .otherwise(LOADED)
    )
    lineage_columns = [name for name in files.columns if name != "body"]
    classified_df = with_pushdown_barrier(typed_df, OUTCOME, outcome).select(
        *lineage_columns,
        OUTCOME,
        F.when(F.col(OUTCOME) == REJECTED, body).alias("body"),
        F.when(F.col(OUTCOME) == LOADED, elements["typed"]).alias("_elements"),
    )
    exploded_df = classified_df.select(
        "*", F.posexplode_outer(elements).alias("place", "_element")
    )
    return exploded_df.select("_element.*", *lineage_columns, "place", "body", OUTCOME)


def _wrap_in_envelope(text: Column) -> Column:
    return F.concat(F.lit(f'{{"{_CONTENT}":'), text, F.lit(f',"{_SEAL}":null}}'))


def _parse_envelope(text: Column, schema: str) -> Column:
    record = F.concat(F.lit('{"members":'), _wrap_in_envelope(text), F.lit("}"))
    return F.from_json(
        record, f"members map<string, {schema}>, fault string", _STRICT_JSON_OPTIONS
    )


def _unwrap_envelope(df: DataFrame, members: Column) -> DataFrame:
    """Extract the envelope's content into ``document``, or null if the envelope is invalid."""
    is_valid = f"size(_members) = 2 AND map_contains_key(_members, '{_SEAL}')"
    content = F.expr(f"if({is_valid}, _members['{_CONTENT}'], NULL)")
    return with_pushdown_barrier(
        df.withColumn("_members", members), "document", content
    ).drop("_members")


def _cast_to_schema(raw: Column, schema: StructType) -> Column:
    values = [to_decimal(raw[f.name.upper()], f.dataType).alias(f.name) for f in schema]
    return F.struct(raw.alias("sent"), F.struct(*values).alias("typed"))


def _has_cast_failure(element: Column, schema: StructType) -> Column:
    raw, typed = element["sent"], element["typed"]
    return reduce(
        or_, (raw[n.upper()].isNotNull() & typed[n].isNull() for n in schema.names)
    )
