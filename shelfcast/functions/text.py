"""Text predicates and cleaners used by the cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode "space separator" characters (general category Zs): space,
# no-break space, ogham space mark, en quad .. hair space (U+2000-U+200A),
# narrow no-break space, medium mathematical space, ideographic space.
# Tabs and line breaks are not in the category and stay.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# A product code starts with five ASCII digits; anything may follow.
PRODUCT_CODE_PATTERN = r"^[0-9]{5}"


def trim_space_separators(col: Column | str) -> Column:
    """Strip Unicode space separators from both ends; NULL stays NULL.

    ``btrim`` looks only at the ends of the text, so long descriptions cost
    no more than short ones.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(SPACE_SEPARATORS))


def starts_with_five_digits(col: Column | str) -> Column:
    """True when the text begins with five ASCII digits; NULL when NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(PRODUCT_CODE_PATTERN)


def starts_with_upper_c(col: Column | str) -> Column:
    """True for credit-note invoice numbers (upper-case ``C`` prefix only)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.startswith("C")
