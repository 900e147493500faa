"""Column expressions shared by the staging rules, marts and dashboard views.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Amounts are decimals: sums of decimals do not depend on the
order in which partitions are combined, and rounding a decimal is half away
from zero, as the published figures require.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Published amount type (line and aggregated amounts).
MONEY = "decimal(18,2)"
#: Unit prices are read as their shortest decimal form at this precision, the
#: widest that keeps all decimals of a product with a decimal(18,0) quantity.
PRICE = "decimal(19,8)"
#: Working precision for exact ratios of amounts.
WORK = "decimal(28,4)"
#: The same for sums of unrounded amounts, and differences of such sums.
UNROUNDED = "decimal(26,8)"

#: Stock codes of shipping charges.
SHIPPING_CODES = ["POST", "DOT", "C2"]
#: Stock codes of manual adjustments, fees and charges (exact match).
ADJUSTMENT_CODES = ["M", "D", "B", "S", "ADJUST", "PADS", "BANK CHARGES", "AMAZONFEE", "CRUK"]

#: Warehouse notes written in the description field instead of a product name:
#: a description starting (after optional whitespace, any case) with one of
#: these is not a candidate product name.
ANNOTATION_PREFIX = (
    r"(?i)^[ \t\n\r\f]*(check|\?+|found|missing|lost|damage|smashed|broken|wet|mould"
    r"|test|adjust|thrown|sold as)"
)
#: Words that mark a description as a warehouse annotation anywhere in the text.
ANNOTATION_WORDS = r"(?i)(check|damage|lost|missing|found|smashed|broken|thrown)"

#: Whitespace for description normalisation (no-break space excluded).
WHITESPACE_RUN = r"[ \t\n\r\f]+"

#: Day names by day of week, 0 = Sunday.
DAY_NAMES = ["Domingo", "Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado"]
#: Month names, January first.
MONTH_NAMES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]

HOME_MARKET = "United Kingdom"
UNCLASSIFIED_REGION = "Sin clasificar"
#: Name of products without a usable description.
NO_NAME = "SIN DESCRIPCION"


def round_money(c: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero and type it as an amount."""
    return F.round(c, scale).cast(MONEY)


def line_amount(quantity: Column, price: Column) -> Column:
    """Quantity times price, the price taken as its shortest decimal form,
    rounded half away from zero to cents."""
    exact = quantity.cast("decimal(18,0)") * price.cast(PRICE)
    return round_money(exact, 2)


def exact_amount(quantity: Column, price: Column) -> Column:
    """Unrounded quantity times price as a decimal (for exact sums)."""
    return quantity.cast("decimal(18,0)") * price.cast(PRICE)


def exact_ratio(num: Column, den: Column, scale: int | None, factor: int = 1, work: str = WORK) -> Column:
    """``factor * num / den`` as a double, rounded half away from zero to
    ``scale`` decimals, or unrounded when ``scale`` is None.

    Rounding is exact: twice the scaled quotient is taken by whole-number
    division, so no digit is lost before the half is decided.  A zero or null
    denominator gives null instead of raising.  ``work``: a decimal type that
    holds both values exactly.
    """
    n, d = num.cast(work), den.cast(work)
    if scale is None:
        return F.when(d != 0, F.lit(float(factor)) * n.cast("double") / d.cast("double"))
    steps = F.lit(2 * factor * 10**scale).cast("decimal(10,0)")
    twice = F.call_function("div", F.abs(n) * steps, F.nullif(F.abs(d), F.lit(0).cast(work)))
    whole = F.call_function("div", twice + 1, F.lit(2)).cast("double")
    return F.signum(n).cast("double") * F.signum(d).cast("double") * whole / F.lit(float(10**scale)) + F.lit(0.0)


def exact_mean(total: Column, count: Column, scale: int | None) -> Column:
    """Mean from an exact sum and a count, rounded half away from zero."""
    return exact_ratio(total, count, scale)


def round_double(c: Column, scale: int) -> Column:
    """Round a double half away from zero through its shortest decimal form."""
    return F.round(c.cast("decimal(38,12)"), scale).cast("double")


def line_type(stock_code: Column) -> Column:
    """Kind of line from its stock code, first matching rule wins."""
    code = F.upper(stock_code)
    return (
        F.when(code.isin(SHIPPING_CODES), F.lit("envio"))
        .when(code.startswith("GIFT_"), F.lit("voucher"))
        .when(code.isin(ADJUSTMENT_CODES), F.lit("ajuste"))
        .when(code.startswith("TEST"), F.lit("prueba"))
        .otherwise(F.lit("producto"))
    )


def nature(invoice: Column, quantity: Column) -> Column:
    """Sale, return (credit note: invoice starting with upper-case C) or
    stock write-off (negative quantity without a credit note)."""
    return (
        F.when(invoice.startswith("C"), F.lit("devolucion"))
        .when(quantity < 0, F.lit("baja_inventario"))
        .otherwise(F.lit("venta"))
    )


def normalised_description(description: Column) -> Column:
    """Runs of whitespace collapsed to one space, trimmed, upper case."""
    return F.upper(F.trim(F.regexp_replace(description, WHITESPACE_RUN, " ")))


def is_name_candidate(description: Column) -> Column:
    """A description usable as a product name: present, not blank and not a
    warehouse annotation."""
    return (
        description.isNotNull()
        & (F.trim(description) != "")
        & ~description.rlike(ANNOTATION_PREFIX)
    )


def day_of_week(date: Column) -> Column:
    """Day of week with 0 = Sunday to 6 = Saturday."""
    return F.dayofweek(date) - 1


def _lookup(names: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index + 1)


def day_name(dow: Column) -> Column:
    """Spanish day name for a 0 = Sunday day of week."""
    return _lookup(DAY_NAMES, dow)


def month_name(month: Column) -> Column:
    """Spanish month name for month 1-12."""
    return _lookup(MONTH_NAMES, month - 1)


def month_start(date: Column) -> Column:
    return F.trunc(date, "MM")


def year_month(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")


def month_number(date: Column) -> Column:
    """Months since year 0, for month differences."""
    return F.year(date) * 12 + F.month(date)


def compact_gbp(value: Column) -> Column:
    """Compact pound label: 1.2B / 3.4M / 5.6K with one decimal, else whole
    pounds; '-' for null.  Thousands separated by commas, ties to even."""
    v = value.cast("double")
    a = F.abs(v)
    return (
        F.when(v.isNull(), F.lit("-"))
        .when(a >= 1e9, F.concat(F.lit("£"), F.format_number(v / 1e9, 1), F.lit("B")))
        .when(a >= 1e6, F.concat(F.lit("£"), F.format_number(v / 1e6, 1), F.lit("M")))
        .when(a >= 1e3, F.concat(F.lit("£"), F.format_number(v / 1e3, 1), F.lit("K")))
        .otherwise(F.concat(F.lit("£"), F.format_number(v, 0)))
    )


def truncated_label(text: Column, width: int = 34) -> Column:
    """Text of at most ``width`` characters, else its first ``width - 1``
    characters and an ellipsis."""
    return F.when(
        F.char_length(text) > width,
        F.concat(F.substring(text, 1, width - 1), F.lit("…")),
    ).otherwise(text)
