"""Price history: per-symbol downloads, the daily stock fact table and the indicators computed from it."""
