"""Chat template: special tokens that delimit turns, and escaping to prevent their injection.

    <s>[SYS]system text[/SYS][INST]user text[/INST][ANSWER]assistant text</s>

Any other role is rendered as `[ROLE]name[SAYS]text[/ROLE]`. In role names and text, special tokens
are escaped with a backslash after their first character, and literal backslashes are doubled.
"""

import re

ASSISTANT = "assistant"
SYSTEM = "system"

BOS_TOKEN = "<s>"
_ROLE_DELIMITERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", "</s>"),
}
_ROLE = "[ROLE]"
_SAYS = "[SAYS]"
_ROLE_END = "[/ROLE]"
MARKERS = (
    BOS_TOKEN,
    *(m for pair in _ROLE_DELIMITERS.values() for m in pair),
    _ROLE,
    _SAYS,
    _ROLE_END,
)

_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, MARKERS))})")
_NEEDS_ESCAPE_PATTERN = re.compile(rf"\\|{_MARKER_PATTERN.pattern}")
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"\\(.)")


def escape(text: str) -> str:
    """Escape special tokens and backslashes in `text`."""
    return _NEEDS_ESCAPE_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text
    )


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPE_SEQUENCE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> list[str]:
    """Render a turn as alternating special tokens and escaped strings. The text is second to last."""
    if role in _ROLE_DELIMITERS:
        start_token, end_token = _ROLE_DELIMITERS[role]
        return [start_token, escape(text), end_token]
    return [_ROLE, escape(role), _SAYS, escape(text), _ROLE_END]


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into one `(role, text)` tuple per turn."""
    role_by_token = {
        start_token: role for role, (start_token, _) in _ROLE_DELIMITERS.items()
    }
    parts = _MARKER_PATTERN.split(formatted_text)
    return [
        (
            unescape(before) if marker == _SAYS else role_by_token[marker],
            unescape(after),
        )
        for before, marker, after in zip(parts[::2], parts[1::2], parts[2::2])
        if marker == _SAYS or marker in role_by_token
    ]
