"""Snake-case naming of landed column names."""

from __future__ import annotations

import re

_CAMEL_BOUNDARY = re.compile(r"([a-z])([A-Z])")


def snake_name(name: str) -> str:
    """``reporterISO`` -> ``reporter_iso``; spaces become ``_``; other characters stay.

    An underscore goes between a lowercase letter and a following uppercase
    letter, then spaces are replaced and the result lowercased. The rule is
    idempotent on its own output.
    """
    return _CAMEL_BOUNDARY.sub(r"\1_\2", name).replace(" ", "_").lower()
