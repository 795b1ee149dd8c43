"""DataFrame-to-DataFrame operators of the ledger and order-book domains."""
