"""Parsing of abbreviated follower counts such as ``25k``, ``1.5M`` or ``2B``.

Two readings are offered:

``compat``
    The historical cleaning rule, kept so that results match tables that
    were built with it. A text ending in lower-case ``k``, upper-case ``M``
    or upper-case ``B`` has *every* occurrence of that letter replaced by 3,
    6 or 9 zeros and is then read as a 32-bit integer the lenient way:
    leading white space skipped, optional sign, digits, an optional fraction
    that is dropped toward zero, and an empty whole part read as 0. Anything
    else is NULL. This loses data: ``613`` and ``5K`` become NULL and
    ``1.5k`` becomes 1.

``exact``
    The correct reading as a 64-bit integer: trim spaces, upper-case, accept
    ``digits[.digits][K|M|B]``, multiply by the suffix, drop any remaining
    fraction toward zero. The multiplication is done by moving the decimal
    point in the text, so no precision is lost and no float is involved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of zeros each suffix letter stands for.
SUFFIX_ZEROS = {"k": 3, "M": 6, "B": 9}

# Lenient integer text: white space, sign, whole digits, optional fraction.
_LENIENT_INT = r"^\s*([+-]?)([0-9]*)(?:\.[0-9]*)?\z"

# Exact count text after trimming and upper-casing.
_EXACT_COUNT = r"^([0-9]+)(?:\.([0-9]+))?([KMB]?)\z"


def expand_count_compat(c: Column) -> Column:
    """32-bit count by the historical suffix-replacement rule (see module doc)."""
    c = F.col(c) if isinstance(c, str) else c
    replaced = F.when(c.endswith("k"), F.replace(c, F.lit("k"), F.lit("0" * SUFFIX_ZEROS["k"])))
    for letter in ("M", "B"):
        replaced = replaced.when(
            c.endswith(letter), F.replace(c, F.lit(letter), F.lit("0" * SUFFIX_ZEROS[letter]))
        )
    # "<sign>0<digits>" keeps the sign, makes an empty whole part read as 0 and
    # drops the fraction; text the pattern does not match stays as it is and
    # fails the cast below.
    whole = F.regexp_replace(replaced, _LENIENT_INT, "$10$2")
    return whole.try_cast("int")


def expand_count_exact(c: Column) -> Column:
    """64-bit count with K, M or B multipliers and no loss (see module doc)."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.upper(F.trim(c))
    matches = t.rlike(_EXACT_COUNT)
    whole = F.regexp_extract(t, _EXACT_COUNT, 1)
    fraction = F.regexp_extract(t, _EXACT_COUNT, 2)
    suffix = F.regexp_extract(t, _EXACT_COUNT, 3)
    zeros = (
        F.when(suffix == "K", F.lit(3))
        .when(suffix == "M", F.lit(6))
        .when(suffix == "B", F.lit(9))
        .otherwise(F.lit(0))
    )
    # Move the decimal point right by `zeros` places, padding with zeros and
    # cutting off whatever fraction remains.
    shifted = F.concat(whole, F.rpad(fraction, zeros, F.lit("0")))
    return F.when(matches, shifted.try_cast("bigint"))
