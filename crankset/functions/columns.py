"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money totals are exact decimals with four fractional digits (two from the
# price, two from the discount); sums are widened to the largest precision.
REVENUE_TYPE = "decimal(38,4)"


def net_amount(quantity="quantity", price="list_price", discount="discount") -> Column:
    """Net revenue of one order line: quantity * price * (1 - discount).

    Exact decimal arithmetic; a null in any input makes the result null.
    """
    qty, prc, dsc = (F.col(c) if isinstance(c, str) else c for c in (quantity, price, discount))
    one = F.lit(1).cast("decimal(1,0)")
    return qty.cast("decimal(10,0)") * prc * (one - dsc)


def revenue_sum(amount: Column | None = None) -> Column:
    """Sum of line revenue as ``decimal(38,4)``; nulls add nothing."""
    return F.sum(net_amount() if amount is None else amount).cast(REVENUE_TYPE)


def full_name(first="first_name", last="last_name") -> Column:
    """First and last name joined by one space; null if either is null."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def round_half_up(col: Column, scale: int) -> Column:
    """Round with halves away from zero (``round``, not banker's ``bround``)."""
    return F.round(col, scale)


def year_range(date_col: str, year: int) -> Column:
    """``year(date) = year`` written as a half-open range so it reaches the scan."""
    return (F.col(date_col) >= F.lit(f"{year}-01-01").cast("date")) & (
        F.col(date_col) < F.lit(f"{year + 1}-01-01").cast("date"))


def bands(value: Column, rules: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """Searched CASE: the first rule whose condition is true gives the label."""
    expr = None
    for condition, label in rules:
        expr = F.when(condition, F.lit(label)) if expr is None else expr.when(condition, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def code_to_label(col: Column, mapping: Mapping[object, str], default: str | None = None) -> Column:
    """Map codes to readable labels (e.g. order status 1 -> 'Pending')."""
    return bands(col, [(col == F.lit(code), label) for code, label in mapping.items()], default)


def coalesce_fallback(cols: Iterable[str], default: str) -> Column:
    """First non-null of the columns, else a fixed text."""
    return F.coalesce(*[F.col(c) for c in cols], F.lit(default))


def like_literal(col: Column, text: str, escape: str = "\\") -> Column:
    """``col`` contains ``text`` with every character taken literally.

    The wildcards ``%`` and ``_`` and the escape character are escaped, so a
    user-typed search text never acts as a pattern.
    """
    escaped = (text.replace(escape, escape + escape)
               .replace("%", escape + "%").replace("_", escape + "_"))
    return F.like(col, F.lit(f"%{escaped}%"), F.lit(escape))


def digits_only(col: Column) -> Column:
    """Keep only the digits of a text; null stays null."""
    return F.regexp_replace(col, r"[^0-9]", "")


def title_case_words(col: Column) -> Column:
    """Each space-separated word with its first letter upper case, the rest lower.

    ``initcap`` applies exactly this rule with Unicode case mapping.
    """
    return F.initcap(col)


def first_of_month(date_col: str | Column) -> Column:
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(col, "month")


# The characters that Unicode counts as white space.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
               "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def trim_space(column: str | Column) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.trim(column, F.lit(WHITE_SPACE))
