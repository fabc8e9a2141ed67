"""Jobs on daily quotes: cleaning, big moves, event prices and calendar profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.calendar import MONTH_NAMES, WEEKDAY_NAMES
from barsmith.operators.windows import ordered, top_and_bottom
from barsmith.plans.common import daily_quotes
from barsmith.plans.volume import calendar_profile
from barsmith.session import read_table


def daily_quotes_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed daily quotes with mean-filled volume, percent move, weekday and month."""
    return daily_quotes(spark, base_dir)


def daily_big_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest and ten smallest daily percent moves per symbol (earlier date wins ties)."""
    q = daily_quotes(spark, base_dir)
    return top_and_bottom(q, "price_change_pct", 10, ["quote_date", "price", "price_change_pct"], ts="quote_date")


def macro_event_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price and move of every symbol on each event date that has a quote."""
    events = read_table(spark, base_dir, "macro_events").select(
        F.col("event_date").alias("quote_date"), "event_name", "category")
    q = daily_quotes(spark, base_dir).select("symbol", "quote_date", "price", "price_change_pct")
    joined = q.join(events, "quote_date")
    return joined.select("symbol", F.col("quote_date").alias("event_date"), "event_name", "category",
                         "price", "price_change_pct")


def event_impact_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every symbol's move across each market event beside its usual daily move.

    The move runs from the last quote before the event date to the first one on
    or after it.  Each quote is laid out over the days since the quote before
    it, so events on closed days meet the next quote by an equality join.
    """
    events = read_table(spark, base_dir, "macro_events").select("event_date", "event_name", "category")
    q = daily_quotes(spark, base_dir).filter(F.col("quote_date").isNotNull() & F.col("price").isNotNull())
    usual = q.groupBy("symbol").agg(F.stddev_samp("price_change_pct").alias("usual_move_pct"))
    by_date = ordered(ts="quote_date")
    pairs = q.select("symbol", F.lag("quote_date").over(by_date).alias("date_before"), F.lag("price").over(by_date).alias("price_before"),
                     F.col("quote_date").alias("date_after"), F.col("price").alias("price_after")).filter("date_before is not null")
    days = pairs.withColumn("event_date", F.explode(F.sequence(F.date_add("date_before", 1), F.col("date_after"))))
    move = F.lit(100.0) * (F.try_divide(F.col("price_after"), F.col("price_before")) - 1)
    return (days.join(events, "event_date").join(usual, "symbol").withColumn("move_pct", move)
            .select("symbol", "event_date", "event_name", "category", "date_before", "price_before", "date_after", "price_after",
                    "move_pct", "usual_move_pct", F.try_divide(F.abs("move_pct"), F.col("usual_move_pct")).alias("move_ratio")))


def bucket_names(names: list[str], first: int):
    """Column mapping a bucket number to its name (``first`` is the number of names[0])."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.col("bucket") - F.lit(first - 1))


def daily_price_calendar_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price by month of year (months with quotes) and by weekday (all seven)."""
    q = daily_quotes(spark, base_dir)
    prof = calendar_profile(q, "price", {"month": F.col("month"), "weekday": F.col("day_of_week")},
                            {"weekday": (0, 6)}, mean_name="mean_price", count_name="quote_count")
    name = F.when(F.col("grouping") == "month", bucket_names(MONTH_NAMES, 1)).otherwise(bucket_names(WEEKDAY_NAMES, 0))
    return prof.select("symbol", F.col("grouping").alias("calendar"), F.col("bucket").cast("int"),
                       name.alias("bucket_name"), "mean_price", F.col("quote_count").cast("long"))


def daily_volume_vs_move(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's volume beside its percent move and the move's size."""
    q = daily_quotes(spark, base_dir).filter(F.col("price_change_pct").isNotNull())
    return q.select("symbol", "quote_date", "vol", "price_change_pct", F.abs("price_change_pct").alias("abs_move"))


# ----------------------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over the raw tables registered as views.
# ----------------------------------------------------------------------------------------

def _us_date(col: str) -> str:
    return (f"make_date(try_cast(split_part(trim({col}), '/', 3) as integer), try_cast(split_part(trim({col}), '/', 1) as integer), "
            f"try_cast(split_part(trim({col}), '/', 2) as integer))")


_VOL = r"regexp_replace(replace(vol, ',', ''), '^\s+|\s+$', '', 'g')"
_VOL_RE = r"'^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))\s*([KkMm]?)$'"

QUOTES_CTE = f"""picked as (
  select * from (select *, {_us_date('quote_date')} as d,
                        row_number() over (partition by symbol, {_us_date('quote_date')} order by quote_date) as rn
                 from daily_quotes) where rn = 1),
typed as (
  select symbol, d as quote_date,
         try_cast(trim(replace(price, ',', '')) as double) as price, try_cast(trim(replace(open, ',', '')) as double) as open,
         try_cast(trim(replace(high, ',', '')) as double) as high, try_cast(trim(replace(low, ',', '')) as double) as low,
         case when regexp_extract({_VOL}, {_VOL_RE}, 1) <> '' then
              try_cast(regexp_extract({_VOL}, {_VOL_RE}, 1) as double)
              * case upper(regexp_extract({_VOL}, {_VOL_RE}, 3)) when 'K' then 1e3 when 'M' then 1e6 else 1 end end as vol_raw,
         try_cast(trim(replace(change_pct, '%', '')) as double) as change_pct
  from picked),
quotes as (
  select symbol, quote_date, price, open, high, low, coalesce(vol_raw, avg(vol_raw) over (partition by symbol)) as vol, change_pct,
         case when lag(price) over w = 0 then null else 100 * (price / lag(price) over w - 1) end as price_change_pct,
         isodow(quote_date) - 1 as day_of_week, month(quote_date) as month
  from typed window w as (partition by symbol order by quote_date))"""

DAILY_QUOTES_SQL = f"with {QUOTES_CTE} select * from quotes"

BIG_MOVES_SQL = f"""with {QUOTES_CTE},
m as (select symbol, quote_date, price, price_change_pct,
             row_number() over (partition by symbol order by price_change_pct desc, quote_date) as hi,
             row_number() over (partition by symbol order by price_change_pct asc, quote_date) as lo
      from quotes where price_change_pct is not null)
select symbol, 'largest' as side, hi as rank, quote_date, price, price_change_pct from m where hi <= 10
union all select symbol, 'smallest', lo, quote_date, price, price_change_pct from m where lo <= 10"""

EVENT_PRICES_SQL = f"""with {QUOTES_CTE}
select q.symbol, e.event_date, e.event_name, e.category, q.price, q.price_change_pct
from quotes q join macro_events e on q.quote_date = e.event_date"""

CALENDAR_PROFILE_SQL = f"""with {QUOTES_CTE},
months as (select symbol, 'month' as calendar, month as bucket, monthname(make_date(2000, month, 1)) as bucket_name,
                  avg(price) as mean_price, count(*) as quote_count from quotes group by symbol, month),
days as (select s.symbol, 'weekday' as calendar, d.bucket, dayname(DATE '2024-01-01' + cast(d.bucket as integer)) as bucket_name,
                avg(q.price) as mean_price, count(q.symbol) as quote_count
         from (select distinct symbol from quotes) s cross join range(0, 7) d(bucket)
         left join quotes q on q.symbol = s.symbol and q.day_of_week = d.bucket
         group by s.symbol, d.bucket)
select * from months union all select * from days"""

VOLUME_VS_MOVE_SQL = f"""with {QUOTES_CTE}
select symbol, quote_date, vol, price_change_pct, abs(price_change_pct) as abs_move from quotes where price_change_pct is not null"""

EVENT_IMPACT_SQL = f"""with {QUOTES_CTE},
q as (select * from quotes where quote_date is not null and price is not null),
usual as (select symbol, stddev_samp(price_change_pct) as usual_move_pct from q group by symbol),
sides as (select s.symbol, e.event_date, e.event_name, e.category,
                 (select max(quote_date) from q where q.symbol = s.symbol and quote_date < e.event_date) as date_before,
                 (select min(quote_date) from q where q.symbol = s.symbol and quote_date >= e.event_date) as date_after
          from usual s, macro_events e),
m as (select s.*, b.price as price_before, a.price as price_after, u.usual_move_pct,
             case when b.price <> 0 then 100 * (a.price / b.price - 1) end as move_pct
      from sides s join q b on b.symbol = s.symbol and b.quote_date = s.date_before
      join q a on a.symbol = s.symbol and a.quote_date = s.date_after join usual u on u.symbol = s.symbol)
select symbol, event_date, event_name, category, date_before, price_before, date_after, price_after, move_pct, usual_move_pct,
       case when usual_move_pct <> 0 then abs(move_pct) / usual_move_pct end as move_ratio from m"""
