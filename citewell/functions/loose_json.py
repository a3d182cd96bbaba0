"""Expressions for strict JSON validation and lenient type coercion of JSON values."""

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# Group 1 captures everything up to the next number outside a string; group 2 captures that number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-\d][-+.\deE]*+)'


def _parse_single_value(
    body: str, schema: str, opening: str, closing: str, sentinel_path: str
) -> str:
    # from_json stops after the first value and ignores trailing content. To detect it, wrap the body
    # in an array followed by a sentinel. The sentinel is the body's own hash, so the body cannot forge it.
    sentinel = f"string(xxhash64({body}))"
    wrapped = (
        f"""concat('[', {body}, ',{opening}{{"id":"', {sentinel}, '"}}{closing}]')"""
    )
    return (
        f"transform(array(from_json({wrapped}, 'array<{schema}>', {_STRICT_JSON_OPTIONS})), parsed ->"
        f" if(array_size(parsed) = 2 AND {sentinel_path} = {sentinel}, get(parsed, 0), NULL))[0]"
    )


def extract_object_ids(body: str) -> str:
    """Extract each element's ``id`` if the body is exactly one JSON array of objects; otherwise null."""
    objects = _parse_single_value(
        body, "array<struct<id: string>>", "[", "]", "get(get(parsed, 1), 0).id"
    )
    return (
        f"transform(array({objects}),"
        " objects -> if(exists(objects, item -> item IS NULL), NULL, objects.id))[0]"
    )


def is_json_object(body: str) -> str:
    """Check whether the body is exactly one complete JSON object."""
    return f"({_parse_single_value(body, 'struct<id: string>', '', '', 'get(parsed, 1).id')} IS NOT NULL)"


def get_json_member(text: str, name: str, data_type: str = "string") -> str:
    """Extract a member of a JSON object, using the last value for duplicate keys; null for any other input."""
    return f"from_json({text}, '{name} {data_type}').{name}"


def preserve_number_literal(value: str, body: str, member: str) -> str:
    """Return the string ``value`` of a top-level member, preserving a number's original literal from the body.

    The JSON parser turns 1.50 into '1.5' and 1e999 into '"Infinity"'. Values that may have been numbers
    are therefore extracted again from a copy of the body in which all numbers are quoted.
    """
    quoted_body = f"""regexp_replace({body}, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""
    may_be_number = f"""{value} RLIKE r'{_DECIMAL_PATTERN}|^"-?Infinity"'"""
    return f"if({may_be_number}, {get_json_member(quoted_body, member)}, {value})"


def as_boolean(text: str) -> str:
    """Parse true/1/yes as true and false/0/no as false, case-insensitively; otherwise null."""
    return (
        rf"CASE WHEN {text} RLIKE r'(?i)^(true|1|yes)\z' THEN true"
        rf" WHEN {text} RLIKE r'(?i)^(false|0|no)\z' THEN false END"
    )


def as_double(text: str) -> str:
    """Parse a decimal string as a finite double; otherwise null."""
    number = f"try_cast({text} AS double)"
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}' AND abs({number}) < double('inf'), {number}, NULL)"


def as_integer(variant: str) -> str:
    """Cast a number (truncated toward zero) or an integer string to bigint; 3.7 gives 3, but '3.7' gives null."""
    return rf"""if(to_json({variant}) RLIKE r'^(-?\d|"[+-]?\d+"\z)', try_cast({variant} AS bigint), NULL)"""


def elements(text: str) -> str:
    """Parse a JSON array into one string per element; null for any other input."""
    return f"from_json({text}, 'array<string>')"
