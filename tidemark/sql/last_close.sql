-- Each symbol's newest non-null daily close in the trailing 31 days, to two decimals.
WITH daily AS (
    SELECT symbol, bar_time, arg_max_null(close, fetched_at) AS close FROM bar_feed
    WHERE "interval" = '1d'
      AND bar_time BETWEEN TIMESTAMPTZ '${OPTION_AS_OF}+00' - INTERVAL 31 DAY AND TIMESTAMPTZ '${OPTION_AS_OF}+00'
    GROUP BY symbol, bar_time
)
SELECT symbol, CAST(printf('%.2f', arg_max(close, bar_time)) AS DOUBLE) AS close_2dp
FROM daily WHERE close IS NOT NULL AND NOT isnan(close) GROUP BY symbol
