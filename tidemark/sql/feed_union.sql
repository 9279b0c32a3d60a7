-- Lines of several lists stacked, duplicates kept.
SELECT symbol, list_name, seq FROM tickers WHERE list_name IN ('us', 'asia', 'global')
