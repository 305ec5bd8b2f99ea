"""Apply batches of trades, ledger calls and price updates to the stored tables."""
