"""Jobs that modify the ledger tables. Each plans a batch of writes and commits it atomically."""
