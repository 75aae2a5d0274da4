"""Text clean-up expressions: null tokens, Unicode trimming and customer-id normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tally.schema import NULL_TOKENS

# Unicode White_Space: separators (Zs, Zl, Zp) plus the ASCII controls tab, LF, VT, FF,
# CR and NEL.  Written so that Java and RE2 regular expressions read it alike.
WHITE_SPACE = r"[\p{Z}\t\n\x0B\f\r\x{85}]"

# The same set spelled out: tab, LF, VT, FF, CR, space, NEL, no-break space, ogham space
# mark, en quad .. hair space, line separator, paragraph separator, narrow no-break space,
# medium mathematical space, ideographic space.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify_tokens(c) -> Column:
    """Null out the exact feed tokens that mean "missing" ('', NA, N/A, NULL, ...)."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def trim_unicode(c) -> Column:
    """Strip leading and trailing Unicode white space (tabs and no-break spaces included).

    Most values are visible ASCII characters only and stay as they are; looking for the
    white-space characters one by one is left to the others."""
    c = _col(c)
    return F.when(c.rlike(r"^[!-~]*\z"), c).otherwise(F.btrim(c, F.lit(WHITE_SPACE_CHARS)))


def normalize_customer_id(c, prefix: str = "C") -> Column:
    """Join key of a customer id.

    White space is trimmed; ``prefix`` followed only by ASCII digits loses its leading
    zeros (``C000042`` -> ``C42``, ``C000`` -> ``C0``); any other shape stays trimmed.
    Null stays null.  The result is idempotent.
    """
    t = trim_unicode(c)
    digits = F.ltrim(F.substring(t, len(prefix) + 1, 1 << 30), F.lit("0"))
    unpadded = F.concat(F.lit(prefix), F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(t.rlike(rf"^{prefix}[0-9]+$"), unpadded).otherwise(t)
