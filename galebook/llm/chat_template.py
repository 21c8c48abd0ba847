"""A chat template that round-trips losslessly, regardless of turn content."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

BEGIN = "<s>"
# Opening and closing markers per role. Any other role is rendered as [ROLE]name[SAYS]text[/ROLE].
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE = "[ROLE]"
SAYS = "[SAYS]"
ROLE_END = "[/ROLE]"
ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;"}

_CONTROL_PATTERN = "|".join(
    map(re.escape, [BEGIN, ROLE, SAYS, ROLE_END, *chain(*MARKERS.values())])
)
_ENTITY_PATTERN = "|".join(ENTITIES.values())
_CONTROL_RE = re.compile(f"({_CONTROL_PATTERN})")
_ENTITY_RE = re.compile(_ENTITY_PATTERN)
_RESERVED_RE = re.compile(f"{_CONTROL_PATTERN}|{_ENTITY_PATTERN}")
_ENTITY_TO_CHAR = {entity: character for character, entity in ENTITIES.items()}
_MARKER_TO_ROLE = {opening: role for role, (opening, _) in MARKERS.items()}


class Turn(NamedTuple):
    """A single conversation turn: a role and its message text."""

    role: str
    text: str


def escape(text: str) -> str:
    """Entity-encode the first character of each control string or entity, leaving other text unchanged."""
    return _RESERVED_RE.sub(lambda match: ENTITIES[match[0][0]] + match[0][1:], text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ENTITY_RE.sub(lambda match: _ENTITY_TO_CHAR[match[0]], text)


def render(turns: Sequence[Turn]) -> str:
    """Render turns as a single string, escaping any control strings in their roles or text."""
    segments = [BEGIN]
    for role, text in turns:
        opening, closing = MARKERS.get(role) or (ROLE + escape(role) + SAYS, ROLE_END)
        segments += [opening, escape(text), closing]
    return "".join(segments)


def parse_turns(formatted: str) -> list[Turn]:
    """Parse the output of :func:`render`, or any slice of it made up of complete turns."""
    _, *segments = _CONTROL_RE.split(formatted)
    turns, custom_role = [], ""
    for marker, text in zip(segments[::2], segments[1::2]):
        if marker == ROLE:
            custom_role = unescape(text)
        elif marker == SAYS or marker in _MARKER_TO_ROLE:
            turns.append(Turn(_MARKER_TO_ROLE.get(marker, custom_role), unescape(text)))
    return turns
