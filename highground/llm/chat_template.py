"""Chat template that wraps each turn in its role's markers and escapes control strings in the text."""

from __future__ import annotations

import re

# Opening and closing markers for each known role. Any other role name is written out between the fallback markers.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
# Strings that tokenizers interpret as special tokens.
SPECIAL_TOKENS = ("<s>", "<unk>", "<|startoftext|>", "<|endoftext|>")

CONTROL_STRINGS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *FALLBACK_ROLE_MARKERS,
    *SPECIAL_TOKENS,
)
CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}


def escape(text: str) -> str:
    """Double every backslash, and insert a backslash after the first character of every control string."""
    return CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return ESCAPE_PATTERN.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as its opening marker, escaped text, and closing marker with a trailing newline."""
    opening, closing = ROLE_MARKERS.get(role) or (
        f"{FALLBACK_ROLE_MARKERS[0]}{escape(role)}{FALLBACK_ROLE_MARKERS[1]}",
        FALLBACK_ROLE_MARKERS[2],
    )
    return opening, escape(text), f"{closing}\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse rendered turns back into their roles and original texts."""
    parts = CONTROL_PATTERN.split(formatted)
    turns, custom_role = [], ""
    for marker, content in zip(parts[1::2], parts[2::2]):
        if marker == FALLBACK_ROLE_MARKERS[0]:
            custom_role = unescape(content)
        elif marker == FALLBACK_ROLE_MARKERS[1]:
            turns.append((custom_role, unescape(content)))
        elif marker in ROLE_BY_OPENING_MARKER:
            turns.append((ROLE_BY_OPENING_MARKER[marker], unescape(content)))
    return turns
