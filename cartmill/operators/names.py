"""Helpers for arguments that accept a column name or a sequence of names."""

from __future__ import annotations

from collections.abc import Sequence

Names = str | Sequence[str]


def as_list(names: Names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
