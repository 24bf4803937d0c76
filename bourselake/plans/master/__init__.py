"""Master data: countries, cities, exchanges, industries and stocks, and the report rows that reference them."""
