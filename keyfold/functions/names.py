"""Column-name rules of the report sink."""

from __future__ import annotations

import re

_SEPARATOR = re.compile(r"[^0-9a-z]")


def camel_case(name: str) -> str:
    """Lower-case, split at every non-alphanumeric character, capitalise later words.

    ``is_new`` → ``isNew``, ``orderId`` → ``orderid``, ``_col4`` → ``Col4``.
    Empty later words are skipped.
    """
    words = _SEPARATOR.split(name.lower())
    first, rest = words[0], words[1:]
    return first + "".join(w[:1].upper() + w[1:] for w in rest if w)


def camel_case_columns(names: list[str]) -> list[str]:
    """Rename a column list, rejecting names that collide after renaming."""
    out = [camel_case(n) for n in names]
    seen: dict[str, str] = {}
    for src, dst in zip(names, out):
        if dst in seen:
            raise ValueError(f"columns {seen[dst]!r} and {src!r} both become {dst!r}")
        seen[dst] = src
    return out
