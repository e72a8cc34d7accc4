"""Typed access to the JSON text of a quote record.

Payloads stay as JSON text at rest. They are parsed once per row into a
VARIANT, and each key a job reads is pulled out as a sub-variant whose JSON
type decides how it is treated. A payload that does not parse, repeats a
key, or is not a JSON object reads as if every key were missing. The field
rules build the same steps as SQL text (see ``functions/rules.py``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON types reported by schema_of_variant for numbers parsed from JSON text.
NUMBER_TYPE_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


# JSON parsers stop after the first value and ignore what follows it. These steps put the text into an array, before the
# text's own hash: only when the text is exactly one value is the hash the second element, where it is looked for.
def enclosed_sql(text: str) -> str:
    """SQL for an array of the column's value and its hash, as JSON text."""
    return f"concat('[', `{text}`, ',', xxhash64(`{text}`), ']')"


def only_value_sql(parsed: str, text: str) -> str:
    """SQL for the one value of column ``text``, from ``parsed``, its parsed :func:`enclosed_sql`; null if not one value."""
    return (f"CASE WHEN try_variant_get({parsed}, '$[1]', 'bigint') = xxhash64(`{text}`)"
            f" THEN try_variant_get({parsed}, '$[0]', 'variant') END")


def parse_column(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the VARIANT of a text column that is exactly one JSON value; null for any other text.

    The parser itself gives null for malformed text and repeated keys.
    """
    parsed = df.withColumn("_parsed", F.expr(f"try_parse_json({enclosed_sql(text)})"))
    return parsed.withColumn(name, F.expr(only_value_sql("_parsed", text))).drop("_parsed")


def field(doc: Column, key: str) -> Column:
    """Sub-variant of a top-level key (null when the key is absent)."""
    return F.try_variant_get(doc, f"$.{key}", "variant")


def json_type(value: Column) -> Column:
    """The JSON type of a sub-variant: STRING, BIGINT, DECIMAL(p,s), BOOLEAN, VOID, ..."""
    return F.schema_of_variant(value)


def is_number(vtype: Column) -> Column:
    return vtype.rlike(NUMBER_TYPE_PATTERN)


def json_value_kind(vtype: Column) -> Column:
    """Map a variant type to the JSON kinds string, number, boolean, null, array, object."""
    return (F.when(vtype == "STRING", F.lit("string"))
            .when(is_number(vtype), F.lit("number"))
            .when(vtype == "BOOLEAN", F.lit("boolean"))
            .when(vtype == "VOID", F.lit("null"))
            .when(vtype.startswith("ARRAY"), F.lit("array"))
            .when(vtype.startswith("OBJECT"), F.lit("object"))
            .otherwise(F.lit("other")))
