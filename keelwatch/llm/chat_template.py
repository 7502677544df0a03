"""The chat template: turn delimiters, and escaping to prevent delimiter injection.

A user turn is ``[INST]text[/INST]``, an assistant turn ``<s>text</s>`` and a system turn ``[SYS]text[/SYS]``. Any other
role is named explicitly: ``[ROLE]role[/ROLE]text[/TURN]``. Roles and texts are escaped by doubling each backslash and
inserting a backslash after the first character of every control string, so ``</s>`` becomes ``<\\/s>``.
"""

import re

_ROLE_DELIMITERS = {
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
    "system": ("[SYS]", "[/SYS]"),
}
_ROLE_START = "[ROLE]"
_ROLE_END = "[/ROLE]"
_TURN_END = "[/TURN]"

CONTROL_STRINGS = (
    *(delimiter for pair in _ROLE_DELIMITERS.values() for delimiter in pair),
    _ROLE_START,
    _ROLE_END,
    _TURN_END,
)

_NEEDS_ESCAPE = re.compile(rf"\\|(?={'|'.join(map(re.escape, CONTROL_STRINGS))}).")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Escape backslashes and control strings so that the result contains no control string."""
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Restore text that was escaped by :func:`escape`."""
    return _ESCAPED.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as (opening delimiter, escaped text, closing delimiter)."""
    opening, closing = _ROLE_DELIMITERS.get(role) or (
        _ROLE_START + escape(role) + _ROLE_END,
        _TURN_END,
    )
    return opening, escape(text), closing


def parse(turn: str) -> tuple[str, str]:
    """Parse a rendered turn into (role, text)."""
    for role, (opening, closing) in _ROLE_DELIMITERS.items():
        if turn.startswith(opening) and turn.endswith(closing):
            return role, unescape(turn[len(opening) : -len(closing)])
    role, separator, text = (
        turn.removeprefix(_ROLE_START).removesuffix(_TURN_END).partition(_ROLE_END)
    )
    if not (separator and turn.startswith(_ROLE_START) and turn.endswith(_TURN_END)):
        raise ValueError(f"Not a turn of the chat template: {turn[:80]!r}")
    return unescape(role), unescape(text)
