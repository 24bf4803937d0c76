"""Orchestration of the three warehouse loads as one run, with a ledger that accounts for every input row."""
