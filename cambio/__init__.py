"""Exchange ledger reports and order-book spread analytics on Spark."""
