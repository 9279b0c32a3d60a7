-- Lines of one named list, unchanged.
SELECT symbol, seq FROM tickers WHERE list_name = '${GLOBAL_LIST}'
