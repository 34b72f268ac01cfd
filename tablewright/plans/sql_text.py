"""SQL text of SQL tables.

A SQL table's text may hold ``{name}`` placeholders.  When the spec has
arguments they are filled in as raw text with ``str.format``, so an argument
may be a table name, a value or a whole fragment, and doubled braces stand for
literal braces.  Without arguments the text runs untouched, braces included.
Specs are trusted input: placeholders are not escaped.  For untrusted values,
use Spark's own parameter markers (``spark.sql(text, args=...)``) instead.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from .specs import SpecError


def placeholders(text: str) -> list[str]:
    """Names of the ``{name}`` placeholders in ``text``."""
    return [field for _, field, _, _ in string.Formatter().parse(text) if field is not None]


def fill_sql(text: str, args: Mapping[str, object] | None) -> str:
    """The SQL text with placeholders filled from ``args``; unused arguments
    are ignored and a missing one is an error naming it."""
    if not args:
        return text
    try:
        return text.format(**{k: v for k, v in args.items()})
    except KeyError as missing:
        raise SpecError(f"SQL text needs argument {missing.args[0]!r}, which is not given") from None
    except (IndexError, ValueError) as bad:
        raise SpecError(f"SQL text has a malformed placeholder: {bad}") from None
