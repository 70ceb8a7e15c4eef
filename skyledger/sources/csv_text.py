"""Parse unquoted CSV files with padded fields and variable field counts.

Spark's CSV reader drops blank lines, trims tabs as well as spaces and does not expose source line
numbers. Splitting numbered lines instead ensures that every line is accounted for.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.casts import PLAIN_NUMBER, to_date, to_whole_number
from skyledger.functions.text import is_blank, trim_to_null
from skyledger.operators.columns import with_pushdown_barrier
from skyledger.sources.outcomes import LOADED, OUTCOME, REJECTED, SKIPPED

_CONVERSIONS = {
    "bigint": partial(to_whole_number, spelling=PLAIN_NUMBER),
    "date": to_date,
}


def classify_csv_lines(
    lines: DataFrame, schema: str, header_lines: int = 1
) -> DataFrame:
    """Split lines on commas into the string, bigint and date columns of ``schema``, by position.

    Surrounding spaces are trimmed, empty and missing fields are null and extra fields are dropped.
    Headers and blank lines are marked as skipped. A line with a value that cannot be cast to its
    column type is marked as rejected. Only rejected rows keep their ``line_text``.
    """
    fields = StructType.fromDDL(schema)
    field_types = [field.dataType.simpleString() for field in fields]
    if unsupported_types := set(field_types) - {"string", *_CONVERSIONS}:
        raise TypeError(f"a CSV column cannot have the type {unsupported_types.pop()}")

    text = F.col("line_text")
    trimmed_values = F.transform(F.split(text, ",", len(fields) + 1), trim_to_null)
    df = with_pushdown_barrier(lines, "_string", trimmed_values)
    column_exprs = [f"get(_string, {position})" for position in range(len(fields))]
    has_cast_failure = F.lit(False)
    # Cast same-typed fields as one array. Per-column casts generate a method too large to JIT.
    for type_name, convert in _CONVERSIONS.items():
        positions = [
            position
            for position, field_type in enumerate(field_types)
            if field_type == type_name
        ]
        raw_values = F.array(
            *(F.expr(column_exprs[position]) for position in positions)
        ).cast("array<string>")
        df = with_pushdown_barrier(
            df, f"_{type_name}", F.transform(raw_values, lambda field: convert(field))
        )
        has_cast_failure |= F.size(F.array_compact(raw_values)) != F.size(
            F.array_compact(f"_{type_name}")
        )
        for index, position in enumerate(positions):
            column_exprs[position] = f"get(_{type_name}, {index})"

    outcome = (
        F.when((F.col("line_number") <= header_lines) | is_blank(text), SKIPPED)
        .when(has_cast_failure, REJECTED)
        .otherwise(LOADED)
    )
    return with_pushdown_barrier(df, OUTCOME, outcome).selectExpr(
        *(f"{expr} AS `{name}`" for expr, name in zip(column_exprs, fields.names)),
        "filename",
        "line_number",
        f"if({OUTCOME} = '{REJECTED}', line_text, NULL) AS line_text",
        OUTCOME,
    )
