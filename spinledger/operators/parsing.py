"""JSON column parsing that runs only once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from spinledger.functions.json_text import (
    unwrap_envelope,
    is_complete_json,
    parse_with_envelope,
)


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, for an expensive expression that is later both filtered on and selected.

    The optimizer inlines a regular column's expression into every filter it pushes down. It does not inline
    generator output, so exploding a single-element array evaluates the expression exactly once.
    """
    return df.withColumn(name, explode(array(value)))


def with_parsed_json(
    df: DataFrame, json_col: Column, schema: str, output_col: str
) -> DataFrame:
    """Parse `json_col` into the struct `output_col` and add the `mistyped` flag.

    The struct is null unless the input is a single complete JSON object. A value that doesn't match its
    declared type becomes null and sets the flag; the other fields are preserved.
    """
    parsed = col(output_col)
    return with_column_no_pushdown(
        df, output_col, parse_with_envelope(json_col, schema)
    ).withColumns(
        {
            output_col: when(
                is_complete_json(json_col, parsed), unwrap_envelope(parsed)
            ),
            "mistyped": parsed["rejected"].isNotNull(),
        }
    )
