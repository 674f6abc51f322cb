"""Common table expressions and SQL fragments shared by several query definitions."""

MORNING_ENTRY_FILTER = "hour(bar_time) = 9 AND minute(bar_time) = 0"


def seconds_between_sql(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def trade_exits_sql(
    trades: str, candles: str = "candles", same_series: str = "c.symbol = t.symbol"
) -> str:
    """Build SQL for each trade's profit and the first candle to hit its take profit or stop loss."""
    return f"""
    SELECT *, CASE WHEN exit_time IS NOT NULL THEN {PROFIT_EXPR} END AS utility_pips
    FROM (
        SELECT t.*,
               min(c.bar_id) AS exit_bar_id,
               arg_min(c.bar_time, c.bar_id) AS exit_time,
               arg_min(c.bar_open, c.bar_id) AS exit_open,
               arg_min(c.bar_high, c.bar_id) AS exit_high,
               arg_min(c.bar_low, c.bar_id) AS exit_low,
               arg_min(if(c.bar_high >= greatest(tp_price, sl_price), c.bar_high, c.bar_low),
                       c.bar_id)::DECIMAL(7,2) AS close_price
        FROM {trades} t
        LEFT JOIN {candles} c
          ON {same_series} AND c.bar_time >= t.entry_time
         AND (c.bar_high >= greatest(tp_price, sl_price) OR c.bar_low <= least(tp_price, sl_price))
        GROUP BY ALL)"""


def buy_entries_sql(
    candles: str = "candles", where: str = MORNING_ENTRY_FILTER, series: str = "symbol"
) -> str:
    """Build SQL for a buy with take profit 10 and stop loss 5 on each candle matching `where`."""
    return f"""(
    SELECT {series}, bar_id AS entry_bar_id, bar_time AS entry_time, 'buy' AS type_order,
           bar_open::DECIMAL(7,2) AS open_price,
           (bar_open + 10)::DECIMAL(7,2) AS tp_price, (bar_open - 5)::DECIMAL(7,2) AS sl_price
    FROM {candles} WHERE {where})"""


def half_up_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL dividing non-negative integers, rounding half up to two decimals without floats."""
    hundredths = (
        f"(200 * {numerator} + {denominator}) // (2 * nullif({denominator}, 0))"
    )
    return f"(({hundredths})::BIGINT * 0.01)::DECIMAL(18,2)"


def statistics(
    journal: str, groups: str, keys: str, order: str, pips: str = "utility_pips"
) -> str:
    """Build SQL computing the ten summary statistics of `journal` for each row of `groups`."""
    return f"""
    SELECT {keys}, total_trades,
           coalesce(wins, 0) AS win_trades, coalesce(losses, 0) AS loss_trades,
           pips_gains, pips_losses, pips_utility,
           concat({half_up_ratio_sql("100 * wins", "total_trades")}, '%') AS win_rate,
           {half_up_ratio_sql("pips_gains", "pips_losses")} AS profit_factor,
           max_pips_utility, min_pips_utility
    FROM ({groups})
    LEFT JOIN (
        SELECT {keys}, count(*) AS total_trades,
               count(*) FILTER ({pips} > 0) AS wins, count(*) FILTER ({pips} < 0) AS losses,
               round(sum({pips}) FILTER ({pips} > 0))::BIGINT AS pips_gains,
               round(-sum({pips}) FILTER ({pips} < 0))::BIGINT AS pips_losses,
               round(sum({pips}))::BIGINT AS pips_utility,
               round(max(running))::BIGINT AS max_pips_utility,
               round(min(running))::BIGINT AS min_pips_utility
        FROM (SELECT *, sum({pips}) OVER (PARTITION BY {keys} ORDER BY {order}) AS running
              FROM {journal})
        GROUP BY {keys}) USING ({keys})"""


PROFIT_EXPR = """
    CASE WHEN type_order = 'buy' AND close_price > open_price
           OR type_order = 'sell' AND close_price < open_price
         THEN abs(open_price - tp_price) ELSE -abs(open_price - sl_price) END"""

OUTCOME_AGGREGATES = """
    count(utility_pips) AS closed_trades, count(*) FILTER (utility_pips > 0) AS win_trades,
    coalesce(sum(utility_pips), 0)::BIGINT AS net_pips"""

NEW_YORK_TIME_EXPR = r"""
    CASE WHEN regexp_full_match(date_text, '\d{4}\.\d\d?\.\d\d?') AND date_text NOT LIKE '0000%'
          AND regexp_full_match(hour_text, '([01]?\d|2[0-3]):[0-5]?\d')
         THEN timezone('America/New_York', timezone('UTC',
              try_strptime(date_text || ' ' || hour_text, '%Y.%m.%d %H:%M') + INTERVAL 5 HOUR))
    END"""

MORNING_TRADES = f"""
trades AS ({trade_exits_sql(buy_entries_sql())}),
closed AS (FROM trades WHERE exit_time IS NOT NULL)"""

CHECKED_LINES = r"""
split_lines AS (
    SELECT *, [regexp_replace(field, '(?s)^"(.*)"$', '\1')
               FOR field IN string_split(line_text, ',')] AS f
    FROM candle_lines),
lines AS (
    SELECT delivery_id, symbol, line_no, line_text, f[1] AS date_text, f[2] AS hour_text,
           row_number() OVER (PARTITION BY delivery_id, symbol ORDER BY line_no) AS id,
           [round(try_cast(trim(price, ' ') AS DECIMAL(38,20)), 2) FOR price IN f[3:6]] AS prices,
           try_cast(prices[1] AS DECIMAL(6,2)) AS bar_open,
           try_cast(prices[2] AS DECIMAL(6,2)) AS bar_high,
           try_cast(prices[3] AS DECIMAL(6,2)) AS bar_low,
           try_cast(prices[4] AS DECIMAL(6,2)) AS bar_close,
           lower(trim(f[7], ' ')) IN ('1', 't', 'true', 'y', 'yes', 'on') AS delete_flag,
           CASE WHEN len(f) <> 7 THEN 'field_count'
                WHEN list_contains(f, '') THEN 'empty_field'
                WHEN length(f[1]) > 11 OR length(f[2]) > 6 THEN 'too_long'
                WHEN false IN [regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+) *')
                               FOR price IN f[3:6]] THEN 'bad_number'
                WHEN true IN [price IS NULL OR abs(price) >= 10000 FOR price IN prices]
                     THEN 'out_of_range'
                WHEN NOT delete_flag
                 AND lower(trim(f[7], ' ')) NOT IN ('0', 'f', 'false', 'n', 'no', 'off')
                     THEN 'bad_flag' END AS reason
    FROM split_lines)"""

PREPARED_LINES = f"""
{CHECKED_LINES},
prepared AS (
    FROM (SELECT *, id AS bar_id, {NEW_YORK_TIME_EXPR} AS bar_time FROM lines)
    QUALIFY bool_and(reason IS NULL AND bar_time IS NOT NULL)
            OVER (PARTITION BY delivery_id, symbol))"""

ACCEPTED_LOADS = f"""
accepted AS (
    FROM (SELECT *, {NEW_YORK_TIME_EXPR} AS bar_time FROM staged_candles)
    QUALIFY bool_and(bar_time IS NOT NULL) OVER (PARTITION BY load_id)),
newest AS (FROM accepted QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, bar_time))"""

USABLE_TICKS = (
    "(SELECT DISTINCT * FROM ticks WHERE tick_time IS NOT NULL AND price IS NOT NULL)"
)


def tick_candles(where: str = "true") -> str:
    """Build SQL aggregating valid, deduplicated ticks matching `where` into minute candles."""
    return f"""
    SELECT symbol, date_trunc('minute', tick_time) AS bar_time,
           first(price ORDER BY tick_time, tick_id) AS bar_open,
           max(price) AS bar_high, min(price) AS bar_low,
           last(price ORDER BY tick_time, tick_id) AS bar_close,
           count(*) AS tick_count, coalesce(sum(quantity), 0)::BIGINT AS volume
    FROM {USABLE_TICKS} WHERE {where} GROUP BY ALL"""


# The latest candle per symbol and minute; `n` is its row number per symbol, ordered by time.
NUMBERED_MINUTES = """
minutes AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS n
    FROM (FROM candles QUALIFY bar_id = max(bar_id) OVER (
              PARTITION BY symbol, date_trunc('minute', bar_time))))"""
