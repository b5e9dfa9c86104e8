"""Taxon-name cleaners.

Names arrive with bracketed qualifiers such as ``(Subgenus)`` or ``(Group 4)``,
doubled inner spaces, and leading or trailing tabs and no-break spaces. The
reports key taxa in three slightly different ways, so three cleaners exist:

* ``collapse`` removes each ``(...)`` with the white space before it, turns
  white-space runs into one space and trims;
* ``drop`` removes each ``(...)`` with the white space before it and trims;
* ``spaced`` replaces each non-empty ``(...)`` and the white space around it
  by one space and trims.

All three treat Unicode white space (tab, no-break space, ideographic space,
...) as white space, as Python's ``str.strip`` does. Null stays null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters counted as white space: ASCII controls 0x09-0x0D and 0x1C-0x20,
# NEL, no-break space, and the Unicode space separators.
WS = (
    r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

QUALIFIER_WITH_LEADING_SPACE = WS + r"*\([^)]*\)"
NONEMPTY_QUALIFIER_WITH_SPACES = WS + r"*\([^)]+\)" + WS + "*"
OUTER_SPACE = "^" + WS + "+|" + WS + "+$"
#: Found in every text that a cleaner changes: an opening bracket, a doubled or outer space, or
#: anything but printable ASCII. One look for it costs far less than the replacements.
UNTIDY = r"[^ -')-~]|  |^ | $"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _where_untidy(c: Column | str, clean: Callable[[Column], Column]) -> Column:
    """``clean(c)``, worked out only for texts that it can change."""
    c = _col(c)
    return F.when(c.rlike(UNTIDY), clean(c)).otherwise(c)


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, OUTER_SPACE, "")


def unicode_trim(c: Column | str) -> Column:
    """Trim Unicode white space from both ends."""
    return _where_untidy(c, _trimmed)


def clean_collapse(c: Column | str) -> Column:
    """Remove qualifiers, collapse white-space runs to one space, trim."""
    no_qualifier = lambda text: F.regexp_replace(text, QUALIFIER_WITH_LEADING_SPACE, "")
    return _where_untidy(c, lambda text: _trimmed(F.regexp_replace(no_qualifier(text), WS + "+", " ")))


def clean_drop(c: Column | str) -> Column:
    """Remove qualifiers and the white space before them, trim; inner runs are kept."""
    return _where_untidy(c, lambda text: _trimmed(F.regexp_replace(text, QUALIFIER_WITH_LEADING_SPACE, "")))


def clean_spaced(c: Column | str) -> Column:
    """Replace each non-empty qualifier and its surrounding white space by one space, trim."""
    return _where_untidy(c, lambda text: _trimmed(F.regexp_replace(text, NONEMPTY_QUALIFIER_WITH_SPACES, " ")))


def is_blank(c: Column | str) -> Column:
    """True where the text is null or only white space."""
    c = _col(c)
    return c.isNull() | (unicode_trim(c) == "")


# The same cleaners as DuckDB SQL text, for the reference queries the tests run.
def sql_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '{OUTER_SPACE}', '', 'g')"


def sql_clean_collapse(expr: str) -> str:
    inner = f"regexp_replace(regexp_replace({expr}, '{QUALIFIER_WITH_LEADING_SPACE}', '', 'g'), '{WS}+', ' ', 'g')"
    return sql_trim(inner)


def sql_clean_drop(expr: str) -> str:
    return sql_trim(f"regexp_replace({expr}, '{QUALIFIER_WITH_LEADING_SPACE}', '', 'g')")


def sql_clean_spaced(expr: str) -> str:
    return sql_trim(f"regexp_replace({expr}, '{NONEMPTY_QUALIFIER_WITH_SPACES}', ' ', 'g')")
