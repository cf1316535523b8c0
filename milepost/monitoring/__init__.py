"""The run ledger that every stage writes to, and the operational reports built on it."""
