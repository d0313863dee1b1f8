"""Parse values from free text, CSV fields and JSON. Malformed input yields null instead of an error."""

from __future__ import annotations

from shelfrank.functions.sql import literal

# A lead time in weeks, such as '12 Weeks'; 'Week' is case-sensitive.
WEEKS_PATTERN = r"(?<![0-9])[0-9]++(?=[ \t\n\f\r]*+Week)"
# Plain decimal notation; Spark's casts would also accept 'NaN', 'Infinity', '1d' and hexadecimals.
DECIMAL_PATTERN = (
    r"\A *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
# Suffixes that sellers append for tape and reel, cut tape and lead-free packaging.
PACKAGING_SUFFIXES = ("/TR", "-CT", "#LF")


def normalize_part_number(column: str = "pn") -> str:
    """Uppercase a part number, strip its packaging suffix, and keep only letters, digits and decimal points."""
    strip_pattern = (
        rf"(?i:{'|'.join(PACKAGING_SUFFIXES)}) *\z|[^\p{{L}}\p{{N}}.]|\.(?![0-9])"
    )
    return f"upper(regexp_replace({column}, {literal(strip_pattern)}, ''))"


def leadtime_weeks(text: str = "leadtime") -> str:
    """Extract the first integer followed by 'Week': '6-8 Weeks' yields 8 and '3 weeks' yields null."""
    return f"try_cast(regexp_substr({text}, {literal(WEEKS_PATTERN)}) AS BIGINT)"


def decimal_number(text: str) -> str:
    """Parse a decimal string as a double, ignoring leading and trailing spaces."""
    return f"try_cast(regexp_substr({text}, {literal(DECIMAL_PATTERN)}) AS DOUBLE)"


def whole_number(text: str) -> str:
    """Parse a decimal string as a 64-bit integer: '12.0' yields 12, '1e1' yields 10 and '2.7' yields null."""
    decimal_expr = "try_cast(field AS DECIMAL(38, 19))"
    case_expr = f"""CASE
        WHEN field RLIKE {literal(INTEGER_PATTERN)} THEN try_cast(field AS BIGINT)
        WHEN {decimal_number("field")} = 0 THEN 0L
        WHEN abs({decimal_number("field")}) BETWEEN 1D AND 1e19
            THEN if({decimal_expr} = floor({decimal_expr}), try_cast({decimal_expr} AS BIGINT), NULL)
    END"""
    # Inlining the CASE for several columns would push the generated code past the JVM's method size limit.
    return f"transform(array({text}), field -> {case_expr})[0]"


def parse_json_document(text: str) -> str:
    """Parse JSON once for reuse by the extractors below. Invalid JSON and duplicate keys both yield null."""
    return f"try_parse_json({_wrap_with_checksum(text)})"


def first_price(text: str, document: str) -> str:
    """Extract the unit price of the first pricing tier."""
    return _extract_json_number("pricing[0].price", text, document)


def demand_index(text: str, document: str) -> str:
    """Extract the demand index of the latest period in a demand history."""
    return _extract_json_number("demand_totals[0].demand_index", text, document)


def demand_periods(text: str, document: str) -> str:
    """Count the periods in a demand history."""
    variant_expr = (
        f"try_variant_get({document}, '$[0].demand_totals', 'array<variant>')"
    )
    fallback_expr = f"from_json({text}, 'demand_totals array<string>').demand_totals"
    return f"bigint({_json_value_with_fallback(text, document, f'array_size({variant_expr})', f'array_size({fallback_expr})')})"


def _extract_json_number(path: str, text: str, document: str) -> str:
    variant_expr = f"try_variant_get({document}, '$[0].{path}', 'string')"
    fallback_expr = f"get_json_object({text}, '$.{path}')"
    return decimal_number(
        _json_value_with_fallback(text, document, variant_expr, fallback_expr)
    )


def _wrap_with_checksum(text: str) -> str:
    """Wrap the text and its hash in a JSON array to detect trailing content.

    Spark stops parsing after the first complete value, and the input could close any brackets added around it.
    The input cannot contain its own hash, so the hash is the second element only if the text is exactly one JSON value.
    """
    return f"""concat('[', {text}, ',"', xxhash64({text}), '"]')"""


def _json_value_with_fallback(
    text: str, document: str, variant_expr: str, fallback_expr: str
) -> str:
    """Read a value from the parsed document, falling back to a lenient parser in the rare case of duplicate keys."""
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    return f"""CASE string(xxhash64({text}))
        WHEN try_variant_get({document}, '$[1]', 'string') THEN {variant_expr}
        WHEN get(from_json({_wrap_with_checksum(text)}, 'array<string>', {strict_options}), 1) THEN {fallback_expr}
    END"""
