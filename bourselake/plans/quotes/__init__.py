"""Daily market summaries: the exchange's closing quotes for the ready (spot) and futures markets."""
