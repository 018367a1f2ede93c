"""Small helpers for intermediate tables of the text operators."""

from __future__ import annotations

from postlens.workspace import stored

__all__ = ["stored"]
