"""Checks on client file names before they are used as storage names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make a name a path or a pattern rather than a plain name.
PATH_SEPARATORS = ["/", "\\"]
GLOB_CHARACTERS = ["*", "?", "[", "]", "{", "}"]


def _contains_any(c: Column, chars: list[str]) -> Column:
    out = F.lit(False)
    for ch in chars:
        out = out | (F.instr(c, ch) > 0)
    return out


def unsafe_name_reason(c: str | Column) -> Column:
    """The first reason a name is refused, or null when it is safe.

    Order: 'empty', 'path separator', 'parent reference' ('..'), 'glob character'. Spaces,
    case, length and non-ASCII letters are allowed.
    """
    name = F.col(c) if isinstance(c, str) else c
    return (
        F.when(name.isNull() | (F.length(name) == 0), F.lit("empty"))
        .when(_contains_any(name, PATH_SEPARATORS), F.lit("path separator"))
        .when(F.instr(name, "..") > 0, F.lit("parent reference"))
        .when(_contains_any(name, GLOB_CHARACTERS), F.lit("glob character"))
    )


def check_result_name(name: str) -> str:
    """Driver-side guard for one result name; raises ValueError for an unsafe name."""
    if name is None or name == "":
        raise ValueError("refused result name: empty")
    if any(ch in name for ch in PATH_SEPARATORS):
        raise ValueError(f"refused result name {name!r}: path separator")
    if ".." in name:
        raise ValueError(f"refused result name {name!r}: parent reference")
    if any(ch in name for ch in GLOB_CHARACTERS):
        raise ValueError(f"refused result name {name!r}: glob character")
    return name
