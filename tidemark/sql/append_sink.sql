-- The bars table after appending the landings from the cut on to those before it.
SELECT symbol AS Symbol, bar_time AS UTCDatetime, close AS Close, open AS Open, high AS High,
       low AS Low, volume AS Volume, adj_close AS AdjClose
FROM bar_feed WHERE "interval" = '30m' AND fetched_at < TIMESTAMPTZ '${LOAD_CUT}+00'
UNION ALL
SELECT symbol, bar_time, close, open, high, low, volume, adj_close
FROM bar_feed WHERE "interval" = '30m' AND fetched_at >= TIMESTAMPTZ '${LOAD_CUT}+00'
