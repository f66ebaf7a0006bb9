"""Number helpers with exactly specified rounding and text forms.

Reports round their errors the way Python's ``round`` and ``format`` do: the
exact binary value of the double is rounded, an exact tie going to the even
digit. Spark's ``round``/``bround`` and ``format_number`` start from the
shortest decimal text of the double instead, which differs near ties (2.675
is stored as 2.67499999..., so it must round to 2.67). The expressions below
decompose a double into an integer mantissa and a power of two, both exact,
and round with integer decimal arithmetic, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Beyond this magnitude (times 10^places) a double has no fractional digits
# worth rounding exactly and the result falls back to Spark's bround.
_EXACT_LIMIT = float(2**53)
# Fractions below 2^-115 cannot reach half a unit of the 18th decimal place.
_MAX_SHIFT = 115


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_at_zero(x: Column | str) -> Column:
    """Negative values become 0.0; NULL stays NULL (unlike ``greatest``)."""
    c = _col(x)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def gain_pct(new: Column | str, old: Column | str) -> Column:
    """Percentage by which ``new`` is below ``old``: 100 * (1 - new / old).

    Evaluated in doubles in exactly that order; 0.0 when ``old`` is 0.
    """
    n, o = _col(new), _col(old)
    return F.when(o == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.lit(1.0) - F.try_divide(n, o))
    )


def _let(value: Column, body) -> Column:
    """Bind ``value`` once and evaluate ``body(bound)``.

    Reusing a Column object copies its expression tree into every use; a
    one-element ``transform`` binds it to a lambda variable instead, which
    keeps multi-step exact arithmetic small.
    """
    return F.transform(F.array(value), body)[0]


def _pow2_decimal(k: Column) -> Column:
    """2^k as an exact DECIMAL(38,0), for 0 <= k <= 115."""
    lo = F.least(k, F.lit(58))
    one = F.lit(1).cast("bigint")
    return F.call_function("shiftleft", one, lo).cast("decimal(38,0)") * F.call_function(
        "shiftleft", one, k - lo
    ).cast("decimal(38,0)")


def _scaled_half_even(x: Column, places: int) -> Column:
    """|x| * 10^places rounded half-even on the exact binary value, as BIGINT.

    Valid where |x| * 10^places < 2^53 (see ``_exact_range``); 0 elsewhere.
    """
    scale = 10**places
    dec0 = F.lit(0).cast("decimal(38,0)")

    def split(a: Column) -> Column:
        whole = F.floor(a)  # exact: |x| < 2^53
        return F.struct(whole.alias("whole"), (a - whole.cast("double")).alias("frac"))

    def exponent(p: Column) -> Column:
        frac = p["frac"]
        safe = F.when(frac > 0, frac).otherwise(F.lit(0.5))
        return F.struct(
            p["whole"].alias("whole"),
            frac.alias("frac"),
            safe.alias("safe"),
            F.floor(F.log2(safe)).alias("e0"),
        )

    def mantissa(p: Column) -> Column:
        # safe = m / 2^k with m an integer in [2^52, 2^53).
        m0 = p["safe"] * F.pow(F.lit(2.0), F.lit(52) - p["e0"])
        adjust = F.when(m0 >= 2.0**53, -1).when(m0 < 2.0**52, 1).otherwise(0)
        k = (F.lit(52) - p["e0"] + adjust).cast("int")
        k_cap = F.least(k, F.lit(_MAX_SHIFT))
        mant = (p["safe"] * F.pow(F.lit(2.0), k_cap)).cast("bigint").cast("decimal(38,0)")
        return F.struct(
            p["whole"].alias("whole"),
            ((p["frac"] > 0) & (k <= _MAX_SHIFT)).alias("usable"),
            (mant * F.lit(scale).cast("decimal(38,0)")).alias("num"),
            _pow2_decimal(k_cap).alias("den"),
        )

    def quotient(p: Column) -> Column:
        q0 = F.floor(p["num"] / p["den"]).cast("decimal(38,0)")
        return F.struct(
            p["whole"].alias("whole"),
            p["usable"].alias("usable"),
            p["den"].alias("den"),
            q0.alias("q0"),
            (p["num"] - q0 * p["den"]).alias("r0"),
        )

    def finish(p: Column) -> Column:
        den, q0, r0 = p["den"], p["q0"], p["r0"]
        q1 = F.when(r0 < 0, q0 - 1).when(r0 >= den, q0 + 1).otherwise(q0)
        r1 = F.when(r0 < 0, r0 + den).when(r0 >= den, r0 - den).otherwise(r0)
        usable = p["usable"]
        qf = F.when(usable, q1).otherwise(dec0).cast("bigint")
        twice_r = F.when(usable, r1 * 2).otherwise(dec0)
        den1 = F.when(usable, den).otherwise(F.lit(1).cast("decimal(38,0)"))
        base = p["whole"].cast("bigint") * F.lit(scale) + qf
        tie_to_odd = (twice_r == den1) & (F.pmod(base, F.lit(2)) == 1)
        return base + F.when((twice_r > den1) | tie_to_odd, 1).otherwise(0)

    ax = F.when(_exact_range(x, places), F.abs(x)).otherwise(F.lit(0.0))
    return _let(
        _let(_let(_let(_let(ax, split), exponent), mantissa), quotient), finish
    )


def _exact_range(x: Column, places: int) -> Column:
    """True where |x| * 10^places < 2^53; false for NaN, NULL-safe."""
    return F.coalesce(F.abs(x) * F.lit(float(10**places)) < F.lit(_EXACT_LIMIT), F.lit(False))


def python_round(x: Column | str, places: int) -> Column:
    """Round a DOUBLE to ``places`` decimals like Python's ``round``.

    The exact binary value is rounded, ties to even; the result is the double
    nearest to the rounded decimal. NULL stays NULL.
    """
    c = _col(x)
    scaled, exact = _scaled_half_even(c, places), _exact_range(c, places)
    rounded = F.when(c < 0, F.lit(-1.0)).otherwise(F.lit(1.0)) * (
        scaled.cast("double") / F.lit(float(10**places))
    )
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(c) | ~exact | (c == 0), F.bround(c, places))
        .otherwise(rounded)
    )


def python_round_text(x: Column | str, places: int) -> Column:
    """Fixed-point text of a DOUBLE like Python's ``f"{x:.{places}f}"``."""
    c = _col(x)
    scaled, exact = _scaled_half_even(c, places), _exact_range(c, places)
    p = 10**places
    negative = c.cast("string").startswith("-")
    sign = F.when(negative, F.lit("-")).otherwise(F.lit(""))
    int_part = F.floor(scaled / F.lit(p)).cast("bigint").cast("string")
    if places > 0:
        digits = F.lpad(F.pmod(scaled, F.lit(p)).cast("string"), places, "0")
        body = F.concat(int_part, F.lit("."), digits)
    else:
        body = int_part
    zero_text = "0." + "0" * places if places > 0 else "0"
    fallback = F.format_string(f"%.{places}f", c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c == 0, F.concat(sign, F.lit(zero_text)))
        .when(~exact, fallback)
        .otherwise(F.concat(sign, body))
    )


def shortest_decimal_text(x: Column | str) -> Column:
    """Shortest text that reads back as the same double, in plain decimals.

    Always has at least one fractional digit: 5.0, 3.575, 0.0005, 12345678.9.
    """
    c = _col(x)
    ax = F.abs(c)
    java_text = c.cast("string")

    def trimmed(dec_type: str) -> Column:
        text = F.regexp_replace(c.cast(dec_type).cast("string"), "0+$", "")
        return F.when(text.endswith("."), F.concat(text, F.lit("0"))).otherwise(text)

    in_java_plain_range = (c == 0) | ((ax >= 1e-3) & (ax < 1e7))
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(in_java_plain_range | F.isnan(c), java_text)
        .when((ax >= 1e-18) & (ax < 1e-3), trimmed("decimal(38,36)"))
        .when((ax >= 1e7) & (ax < 1e20), trimmed("decimal(38,17)"))
        .otherwise(java_text)
    )
