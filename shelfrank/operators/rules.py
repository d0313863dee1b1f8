"""Parse score boosts from a user-supplied table of business rules.

A rule has the form ``column operator operand``, where the operand is a number, a single-quoted string
or ``number * column``. Rule text is parsed against this grammar and never executed directly as SQL.
"""

from __future__ import annotations

import logging
import math
import re

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, NumericType, StringType, StructType

from shelfrank.functions.scores import Boost
from shelfrank.functions.sql import nan_to_null, literal, quoted
from shelfrank.operators.columns import select_columns

log = logging.getLogger(__name__)

_RULE_PATTERN = re.compile(
    r"(?P<column>\w+) +(?P<operator>==|!=|<=|>=|<|>) +"
    r"(?:'(?P<text>[^']*)'|(?P<number>[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)(?: +\* +(?P<other>\w+))?)",
    re.ASCII,
)


def parse_boost_rules(rules: DataFrame, schema: StructType) -> tuple[Boost, ...]:
    """Return boosts for the rules valid against ``schema``, sorted by name. Invalid rules are logged and skipped."""
    boosts = []
    rule_rows = select_columns(rules, "rule_name", "rule_text", "multiplier").collect()
    for name, rule_text, multiplier in sorted(rule_rows, key=lambda row: row[0]):
        try:
            if multiplier is None or math.isnan(multiplier):
                raise ValueError("it has no multiplier")
            boosts.append(
                Boost(name, parse_rule_condition(rule_text, schema), multiplier)
            )
        except ValueError as exc:
            log.warning("skipping rule %s: %s", name, exc)
    return tuple(boosts)


def parse_rule_condition(rule_text: str | None, schema: StructType) -> str:
    """Parse a rule into a SQL predicate that never matches null or NaN. Raises ValueError if the rule is invalid."""
    match = _RULE_PATTERN.fullmatch(rule_text or "")
    if not match:
        raise ValueError(f"{rule_text!r} is not of the form 'column operator value'")
    if match["text"] is not None:
        return f"{_column(match['column'], schema, StringType)} {match['operator']} {literal(match['text'])}"
    if match["other"]:
        operand = f"{literal(float(match['number']))} * {_column(match['other'], schema, NumericType)}"
    elif re.fullmatch(r"[+-]?\d{1,18}", match["number"]):
        operand = literal(int(match["number"]))
    else:
        operand = literal(float(match["number"]))
    return (
        f"{_column(match['column'], schema, NumericType)} {match['operator']} {operand}"
    )


def _column(name: str, schema: StructType, expected_type: type) -> str:
    if name not in schema.names:
        raise ValueError(f"there is no column {name}")
    data_type = schema[name].dataType
    if not isinstance(data_type, expected_type):
        raise ValueError(
            f"column {name} holds no {'text' if expected_type is StringType else 'numbers'}"
        )
    return (
        quoted(name)
        if isinstance(data_type, (StringType, IntegralType))
        else nan_to_null(quoted(name))
    )
