"""Models fitted to each symbol's stored prices: volatility, next price and market regimes."""
