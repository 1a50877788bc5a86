"""SQL expressions for parsing CSV lines and JSON payloads."""

from __future__ import annotations

# Matches one field and its leading comma. Possessive quantifiers prevent backtracking on long fields.
CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"|")*+)'
QUOTED_FIELD_PATTERN = r'^\s*"[^"]*"\s*$'
HEADER_NOISE_PATTERN = r'^[\s"\x{FEFF}]+|[\s"\x{FEFF}]+$|["\x{FEFF}]'
STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

# Matches a JSON array of arrays of finite numbers, nulls and simple strings, so every comma and bracket is a delimiter.
# Negative zero is excluded because a JSON parser may drop its sign. Possessive quantifiers prevent stack overflows.
_FINITE_NUMBER = r"(?:-?+[1-9]\d{0,29}+|0)(?:\.\d{1,30}+)?+(?:[eE][-+]?+\d{1,2}+)?+"
_FLAT_VALUE = rf'(?:{_FINITE_NUMBER}|null|"[^"\\,\[\]\x00-\x1f]{{0,64}}+")'
_FLAT_ROW = rf"\[(?:{_FLAT_VALUE}(?:, ?+{_FLAT_VALUE})*+)?+\]"
FLAT_JSON_PATTERN = rf"\A\[{_FLAT_ROW}(?:, ?+{_FLAT_ROW})*+\]\z"


def is_not_blank(text: str) -> str:
    """Check whether a string contains a non-whitespace character."""
    return rf"({text} RLIKE r'\S')"


def split_csv_fields(line: str) -> str:
    """Split a CSV line on commas outside double quotes, preserving the quotes."""
    quote_aware_split = (
        f"regexp_extract_all(concat(',', {line}), r'{CSV_FIELD_PATTERN}', 1)"
    )
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def unquote(field: str) -> str:
    """Extract the contents of a quoted field, leaving other fields unchanged."""
    unquoted = f"""substring_index(substring_index({field}, '"', 2), '"', -1)"""
    return f"""if(contains({field}, '"') AND {field} RLIKE r'{QUOTED_FIELD_PATTERN}', {unquoted}, {field})"""


def header_names(line: str) -> str:
    """Parse a header line into lowercase column names, stripping quotes, the BOM and surrounding whitespace."""
    return f"transform({split_csv_fields(line)}, name -> lower(regexp_replace(name, r'{HEADER_NOISE_PATTERN}', '')))"


def _parse_json_array(text: str, element_type: str) -> str:
    """Parse a string containing exactly one JSON array, returning null for anything else.

    `from_json` ignores trailing content after the first value. To detect it, the input is wrapped in an outer
    array with its hash appended as a sentinel, which is the second element only if the input is one complete value.
    """
    sentinel = f"string(xxhash64({text}))"
    wrapped = f"from_json(concat('[', {text}, ',[[', {sentinel}, ']]]'), 'array<array<{element_type}>>', {STRICT_JSON})"
    is_complete = f"size(pair) = 2 AND contains(string(get(pair, 1)), {sentinel})"
    return (
        f"transform(array({wrapped}), pair -> if({is_complete}, get(pair, 0), NULL))[0]"
    )


def json_array_size(text: str) -> str:
    """Count the top-level elements of a complete JSON array, returning null for anything else."""
    return f"array_size({_parse_json_array(text, 'string')})"


def json_rows(text: str) -> str:
    """Parse a complete JSON array of arrays, with inner values as strings. Non-array elements become null.

    A well-formed payload is parsed in one pass. Per-element parsing is only a fallback for non-array elements.
    """
    per_element_fallback = (
        f"zip_with({_parse_json_array(text, 'string')}, {_parse_json_array(text, 'variant')}, (raw, typed) -> "
        f"if(startswith(to_json(typed), '['), from_json(raw, 'array<string>', {STRICT_JSON}), NULL))"
    )
    return (
        f"coalesce({_parse_json_array(text, 'array<string>')}, {per_element_fallback})"
    )


def is_flat_json(text: str) -> str:
    """Check whether a string can be parsed by `flat_json_rows`, which is much cheaper than `json_rows`."""
    return f"({text} RLIKE r'{FLAT_JSON_PATTERN}')"


def flat_json_rows(text: str) -> str:
    """Split a flat JSON payload into one string per inner array, without the brackets."""
    return rf"split(substring({text}, 3, length({text}) - 4), r'\], ?\[')"


def is_numeric_row(row: str) -> str:
    """Check whether a row from `flat_json_rows` contains no strings or nulls."""
    return f"""NOT (contains({row}, '"') OR contains({row}, 'null'))"""


def strip_quotes_and_nulls(row: str) -> str:
    """Unquote strings and replace nulls with empty fields in a row from `flat_json_rows`."""
    return f"""regexp_replace({row}, '"([^"]*+)"|null', '$1')"""
