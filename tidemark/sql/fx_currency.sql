-- Currency code of each FX ticker: the text before its first '='.
SELECT ticker, split_part(ticker, '=', 1) AS currency FROM (SELECT DISTINCT ticker FROM fx_bars)
