"""The wide monthly currency panel, read into one long numeric series per currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.parsing import parse_locale_number, parse_us_date

CURRENCIES = ["usd", "eur", "jpy", "cny", "rub"]


def panel_to_long(raw: DataFrame, currencies=CURRENCIES) -> DataFrame:
    """``symbol, date, month_end, currency, value``: one row per panel row and currency.

    Values use a decimal comma and no-break spaces between thousands; text that
    does not parse becomes NULL and the row is kept.  ``month_end`` is the
    calendar month-end of ``date`` (dates themselves are kept as given).
    """
    pairs = ", ".join(f"'{c.upper()}', {c}" for c in currencies)
    long = raw.select("symbol", parse_us_date("month_date").alias("date"),
                      F.expr(f"stack({len(currencies)}, {pairs}) as (currency, text)"))
    return long.select("symbol", "date", F.last_day("date").alias("month_end"), "currency",
                       parse_locale_number("text").alias("value"))
