"""End-to-end loading jobs: compute the rows, write them, report what was set aside."""

from .jobs import (JobResult, factors_job, financials_archive_job, fx_history_job, fx_snapshot_job,
                   intraday_bars_job, intraday_bars_rows, news_archive_job, news_fundamentals_job,
                   option_snapshot_job, quote_snapshot_job, tagged_snapshot_job, us_rates_job)

__all__ = ["JobResult", "factors_job", "financials_archive_job", "fx_history_job", "fx_snapshot_job",
           "intraday_bars_job", "intraday_bars_rows", "news_archive_job", "news_fundamentals_job",
           "option_snapshot_job", "quote_snapshot_job", "tagged_snapshot_job", "us_rates_job"]
