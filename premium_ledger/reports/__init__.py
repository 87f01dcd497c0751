"""Read-only reports and audits over the collections desk, the policy register and the ledger."""
