"""Text repair and cleaning expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operator names that arrive mis-decoded (UTF-8 bytes read as Windows-1252),
# with the text that replaces them.  Applied in this order, case-sensitive,
# to every occurrence; other garbled text is left as it is.
COMPANY_REPAIRS: tuple[tuple[str, str], ...] = (
    ("VÃ©loCitÃ©", "VéloCité"),
    ("Le vÃ©lo", "Le vélo"),
    ("VÃ©lo'V", "Vélo'V"),
    ("vÃ©lOstan'lib", "vélOstan'lib"),
    ("VÃ©lÃ´", "Vélô"),
    ("GÃ¶teborg", "Göteborg"),
)


def replace_all(text: Column, pairs: Sequence[tuple[str, str]]) -> Column:
    """Apply literal substring replacements in order (null stays null)."""
    out = text
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def repair_company(text: Column, pairs: Sequence[tuple[str, str]] = COMPANY_REPAIRS) -> Column:
    """Undo the known mis-decodings of operator names."""
    return replace_all(text, pairs)


def nth_piece(text: Column, separator: str, n: int) -> Column:
    """The n-th (0-based) piece of ``text`` split at a literal separator, null if absent."""
    return F.get(F.split(text, _regex_literal(separator)), n)


def _regex_literal(s: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in s)


def null_if_empty(text: Column) -> Column:
    return F.when(text != F.lit(""), text)
