"""Code decoders: vendor names and dispatching-base labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Company names of the taxi technology vendors by vendor code; other codes have no name.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}


def decode_codes(c: str | Column, mapping: dict) -> Column:
    """Map codes to labels with a literal map; unknown codes and NULL give NULL."""
    col = F.col(c) if isinstance(c, str) else c
    pairs = list(chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.when(col.isNotNull(), F.try_element_at(F.create_map(*pairs), col))


def vendor_name(c: str | Column) -> Column:
    return decode_codes(c, VENDOR_NAMES)


def base_code(c: str | Column) -> Column:
    """Short label of a dispatching base number such as ``B02884``.

    n is the number written after the first character. The label is ``s/``
    when n is divisible by 7, else ``a/`` when divisible by 3, else ``e/``,
    followed by n in lower-case hex with at least three digits. A NULL base or
    a remainder that is not all digits gives NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    rest = F.substring(col, 2, 1 << 30)
    n = F.when(rest.rlike("^[0-9]{1,18}$"), rest.try_cast("bigint"))
    n_mod_21 = F.when(n.isNotNull(), n % 21).otherwise(_mod_of_digits(rest, 21))
    digits = F.when(n.isNotNull(), F.format_string("%03x", n)).otherwise(_hex_of_digits(rest))
    prefix = F.when(n_mod_21 % 7 == 0, F.lit("s/")).when(n_mod_21 % 3 == 0, F.lit("a/")).otherwise(F.lit("e/"))
    return F.when(rest.rlike("^[0-9]+$"), F.concat(prefix, digits))


def _digits(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit("([0-9])"), 1), lambda d: d.cast("bigint"))


def _mod_of_digits(text: Column, divisor: int) -> Column:
    """Remainder of a decimal number of any length."""
    return F.aggregate(_digits(text), F.lit(0).cast("bigint"), lambda rest, d: (rest * 10 + d) % divisor)


def _hex_of_digits(text: Column) -> Column:
    """Lower-case hex, at least three digits, of a decimal number of any length.

    The number is built digit by digit in parts of 32 bits, lowest first.
    """
    part = 1 << 32

    def times_ten_plus(parts: Column, digit: Column) -> Column:
        start = F.struct(F.array().cast("array<bigint>").alias("done"), digit.alias("carry"))
        step = lambda state, value: F.struct(
            F.array_append(state["done"], (value * 10 + state["carry"]) % part).alias("done"),
            F.floor((value * 10 + state["carry"]) / part).cast("bigint").alias("carry"),
        )
        return F.aggregate(parts, start, step, lambda state: F.when(state["carry"] > 0, F.array_append(state["done"], state["carry"])).otherwise(state["done"]))

    parts = F.aggregate(_digits(text), F.array().cast("array<bigint>"), times_ten_plus)
    joined = F.array_join(F.transform(F.reverse(parts), lambda value: F.lpad(F.hex(value), 8, "0")), "")
    plain = F.lower(F.regexp_replace(joined, "^0+", ""))
    return F.when(F.length(plain) < 3, F.lpad(plain, 3, "0")).otherwise(plain)
