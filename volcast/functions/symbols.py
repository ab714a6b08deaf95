"""Symbol forms: canonical ``000938.SZ`` and the vendor's ``sz000938``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A vendor code: lower-case market prefix then exactly six ASCII digits.
_VENDOR_CODE = r"^(sh|sz)([0-9]{6})\z"
# A canonical code the bar fetcher can serve: six digits, a dot, SH or SZ.
_SERVABLE_CANONICAL = r"^([0-9]{6})\.(SH|SZ)\z"


def canonical_symbol(raw: Column) -> Column:
    """Map any code text to its canonical symbol.

    ``sz000938`` (any case) becomes ``000938.SZ``, likewise ``sh``; any other
    text is just upper-cased.  Surrounding spaces are kept, so a padded code
    stays distinct and is not servable.
    """
    low = F.lower(raw)
    is_vendor = low.rlike(_VENDOR_CODE)
    converted = F.concat(F.substring(low, 3, 6), F.lit("."), F.upper(F.substring(low, 1, 2)))
    return F.when(is_vendor, converted).otherwise(F.upper(raw))


def vendor_symbol(canonical: Column) -> Column:
    """Inverse of :func:`canonical_symbol` for SH and SZ symbols, else null."""
    ok = canonical.rlike(_SERVABLE_CANONICAL)
    return F.when(ok, F.concat(F.lower(F.substring(canonical, 8, 2)), F.substring(canonical, 1, 6)))


def spot_code_symbol(code: Column) -> Column:
    """Canonical symbol of a spot code already known to start with ``sh``/``sz``."""
    return F.concat(F.substring(code, 3, 6), F.lit("."), F.upper(F.substring(code, 1, 2)))


def is_lower_sh_sz(code: Column) -> Column:
    """Case-sensitive test for the two markets the universe draws from."""
    return code.startswith("sh") | code.startswith("sz")
