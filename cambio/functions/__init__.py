"""Column expressions shared by the ledger and order-book jobs."""
