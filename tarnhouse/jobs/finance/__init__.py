"""Finance jobs: calendar, exchange rates, ledger, valuation, accruals and tax."""
