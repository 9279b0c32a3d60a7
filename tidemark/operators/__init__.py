"""DataFrame operators of the loading jobs, grouped by domain.

Each operator takes DataFrames and plain parameters and returns a
DataFrame; none collects data, loops over symbols or reads the clock.
"""
