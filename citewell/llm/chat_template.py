"""Chat template for formatting and parsing conversations. Roles and text round-trip losslessly."""

import re

BEGIN = "<s>"
# Opening and closing tags for the standard roles. Any other role is written out by name.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_END_OF_TEXT = "[/TEXT]"

CONTROL_STRINGS = (
    BEGIN,
    *(tag for tags in ROLE_DELIMITERS.values() for tag in tags),
    _ROLE,
    _TEXT,
    _END_OF_TEXT,
)
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_CLOSING_TAG = {closing: role for role, (_, closing) in ROLE_DELIMITERS.items()}


def escape(text: str) -> str:
    """Double every backslash, then insert a backslash after the first character of each control string."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening delimiter, escaped text and closing delimiter."""
    opening, closing = ROLE_DELIMITERS.get(role) or (
        f"{_ROLE}{escape(role)}{_TEXT}",
        _END_OF_TEXT,
    )
    return opening, escape(text), closing


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, text) pairs."""
    parts = _CONTROL_PATTERN.split(formatted)
    turns, custom_role = [], ""
    for content, tag in zip(parts[::2], parts[1::2], strict=False):
        if tag == _TEXT:
            custom_role = unescape(content)
        elif tag == _END_OF_TEXT or tag in _ROLE_BY_CLOSING_TAG:
            turns.append(
                (_ROLE_BY_CLOSING_TAG.get(tag, custom_role), unescape(content))
            )
    return turns
