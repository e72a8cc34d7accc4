"""Declarative field rules for quote records and the typed columns they guard.

Each rule looks at one top-level payload key and yields at most one error
message, or null when the value passes. Rules are evaluated as column
expressions, so validation stays inside whole-stage code generation.

Text rules (``id``, ``symbol``, ``name``) fail with ``<label> is null or
empty`` when the key is missing, JSON null, or falsy in the feed's original
sense (empty text, the number 0, false, an empty array or object); white
space counts as text. Text longer than the typed column allows fails with
``<label> is too long``.

Number rules (``current_price``, ``market_cap``, ``market_cap_rank``) fail
with ``invalid <key>: <value>`` when the value is missing, null, not a JSON
number, not above zero, or too large for its typed column after rounding
half away from zero. ``<value>`` is the JSON text without quotes, or
``None`` when missing or null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import payload as P


@dataclass(frozen=True)
class RequiredText:
    """A key that must hold non-empty text of at most ``max_length`` characters."""
    key: str
    label: str
    column: str
    max_length: int


@dataclass(frozen=True)
class PositiveNumber:
    """A key that must hold a JSON number above zero that fits ``decimal(precision, scale)``."""
    key: str
    column: str
    precision: int
    scale: int
    integer: bool = False


# The six field rules of the market feed, in the order their errors are listed.
QUOTE_RULES = (
    RequiredText("id", "coin_id", "coin_id", 100),
    RequiredText("symbol", "symbol", "symbol", 50),
    RequiredText("name", "name", "coin_name", 200),
    PositiveNumber("current_price", "current_price", 20, 8),
    PositiveNumber("market_cap", "market_cap", 30, 2),
    PositiveNumber("market_cap_rank", "market_cap_rank", 10, 0, integer=True),
)

ERROR_SEPARATOR = " | "


def _vcol(rule) -> str:
    return f"_v_{rule.key}"


def _tcol(rule) -> str:
    return f"_t_{rule.key}"


def _scol(rule) -> str:
    return f"_s_{rule.key}"


def _dcol(rule) -> str:
    return f"_d_{rule.key}"


def _ncol(rule) -> str:
    return f"_n_{rule.key}"


def error_column(rule) -> str:
    """Name of the per-rule error column added by :func:`inspect_quotes`."""
    return f"{rule.key}_error"


# The expressions below are Spark SQL text: a whole rule set becomes a few
# projections built with one call each, instead of thousands of Column calls.
_NUMBER = f"RLIKE '{P.NUMBER_TYPE_PATTERN}'"


def _sql_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _is_number(rule) -> str:
    return f"{_tcol(rule)} {_NUMBER}"


def _text_sql(rule) -> str:
    v, t = _vcol(rule), _tcol(rule)
    return f"CASE WHEN {t} = 'STRING' THEN try_variant_get({v}, '$', 'string') ELSE to_json({v}) END"


def _number_sql(rule: PositiveNumber) -> str:
    rounded = f"try_variant_get({_vcol(rule)}, '$', 'decimal({rule.precision},{rule.scale})')"
    if rule.integer:
        rounded = f"try_cast({rounded} AS INT)"
    return f"CASE WHEN {_is_number(rule)} THEN {rounded} END"


def _falsy_sql(rule) -> str:
    """The feed's original emptiness test: missing, null, '', 0, false, [] or {}."""
    v, t, s, d = _vcol(rule), _tcol(rule), _scol(rule), _dcol(rule)
    return (f"({v} IS NULL OR {t} = 'VOID' OR ({t} = 'STRING' AND {s} = '') OR ({_is_number(rule)} AND {d} = 0)"
            f" OR ({t} = 'BOOLEAN' AND {s} = 'false') OR ({t} LIKE 'ARRAY%' AND {s} = '[]')"
            f" OR ({t} LIKE 'OBJECT%' AND {s} = '{{}}'))")


def rule_error_sql(rule) -> str:
    """SQL text of one rule's message (null when the value passes)."""
    if isinstance(rule, RequiredText):
        return (f"CASE WHEN {_falsy_sql(rule)} THEN {_sql_str(rule.label + ' is null or empty')}"
                f" WHEN char_length({_scol(rule)}) > {rule.max_length} THEN {_sql_str(rule.label + ' is too long')}"
                f" END")
    t, s = _tcol(rule), _scol(rule)
    passes = f"coalesce({_is_number(rule)} AND {_dcol(rule)} > 0 AND {_ncol(rule)} IS NOT NULL, false)"
    shown = f"coalesce(CASE WHEN {t} <> 'VOID' THEN {s} END, 'None')"
    return f"CASE WHEN NOT {passes} THEN concat({_sql_str('invalid ' + rule.key + ': ')}, {shown}) END"


# A JSON number and nothing else.
_NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?\\z"


def _number_from_text_sql(rule: PositiveNumber) -> str:
    """The rule's value, or the number that it spells when it is text."""
    v = _vcol(rule)
    text = f"try_variant_get({v}, '$', 'string')"
    return (f"CASE WHEN schema_of_variant({v}) = 'STRING' AND {text} RLIKE '{_NUMBER_TEXT}' THEN try_parse_json({text})"
            f" ELSE {v} END")


def inspect_quotes(df: DataFrame, payload_col: str = "payload", rules=QUOTE_RULES, keep_rule_errors: bool = False,
                   text_numbers: bool = False, keep_sent: tuple = ()) -> DataFrame:
    """Validate and type every row in one pass over its JSON text.

    Adds ``errors`` (array of messages in rule order, empty when valid),
    ``is_valid`` and one typed column per rule (``coin_id``, ``symbol``,
    ``coin_name``, ``current_price``, ``market_cap``, ``market_cap_rank``),
    which are meaningful on valid rows. With ``keep_rule_errors`` the
    per-rule messages stay as ``<key>_error`` columns. With ``text_numbers``,
    text that spells a JSON number counts as that number. For the number keys
    in ``keep_sent``, ``<key>_sent`` holds the value before rounding, as double.

    The work is laid out as narrow projections (document, per-key value,
    per-key type/text/number, per-rule error) so that every expression refers
    to plain columns and each payload is parsed once.
    """
    base = [f"`{c}`" for c in df.columns]
    keys = [_vcol(r) for r in rules]
    types = [_tcol(r) for r in rules]
    # Only objects are parsed; anything else reads as if every key were missing.
    parsed = f"CASE WHEN `{payload_col}` RLIKE '^\\\\s*[{{]' THEN try_parse_json({P.enclosed_sql(payload_col)}) END AS _parsed"
    step = df.selectExpr(*base, parsed)
    step = step.selectExpr(*base, f"{P.only_value_sql('_parsed', payload_col)} AS _doc")
    step = step.selectExpr(*base, *[f"try_variant_get(_doc, '$.{r.key}', 'variant') AS {_vcol(r)}" for r in rules])
    if text_numbers:
        step = step.selectExpr(*base, *[f"{_number_from_text_sql(r)} AS {_vcol(r)}" if isinstance(r, PositiveNumber)
                                        else _vcol(r) for r in rules])
    step = step.selectExpr(*base, *keys, *[f"schema_of_variant({_vcol(r)}) AS {_tcol(r)}" for r in rules])
    derived = []
    for r in rules:
        derived.append(f"{_text_sql(r)} AS {_scol(r)}")
        derived.append(f"CASE WHEN {_is_number(r)} THEN try_variant_get({_vcol(r)}, '$', 'double') END AS {_dcol(r)}")
        if isinstance(r, PositiveNumber):
            derived.append(f"{_number_sql(r)} AS {_ncol(r)}")
    step = step.selectExpr(*base, *keys, *types, *derived)
    typed = [f"{_scol(r) if isinstance(r, RequiredText) else _ncol(r)} AS {r.column}" for r in rules]
    sent = [f"{r.key}_sent" for r in rules if r.key in keep_sent]
    typed += [f"{_dcol(r)} AS {r.key}_sent" for r in rules if r.key in keep_sent]
    errs = [f"{rule_error_sql(r)} AS {error_column(r)}" for r in rules]
    step = step.selectExpr(*base, *errs, *typed)
    err_list = ", ".join(error_column(r) for r in rules)
    keep = [error_column(r) for r in rules] if keep_rule_errors else []
    step = step.selectExpr(*base, *keep, *[r.column for r in rules], *sent, f"array_compact(array({err_list})) AS errors")
    # Emit each checked row through a one-element generator. A later filter on
    # the verdict then stays above the generator instead of being pushed into
    # the scan with the whole rule expression inlined once per reference, so
    # every payload is parsed exactly once.
    return step.selectExpr("inline(array(struct(*, size(errors) = 0 AS is_valid)))")


def rejection_reason(errors: Column) -> Column:
    """All errors of a record joined by `` | ``; null for a valid record."""
    return F.when(F.size(errors) > 0, F.array_join(errors, ERROR_SEPARATOR))


def error_kind(message: Column) -> Column:
    """A message without its value part: 'invalid current_price: 0' -> 'invalid current_price'."""
    return F.when(message.startswith("invalid "), F.regexp_extract(message, r"^(invalid [^:]+):", 1)).otherwise(message)
