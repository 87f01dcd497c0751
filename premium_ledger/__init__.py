"""Insurance premium collection, agent commission and ledger posting on Apache Spark."""
