"""Reports on cash, portfolios, trading, performance and the market."""
