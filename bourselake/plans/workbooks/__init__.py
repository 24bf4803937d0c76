"""The two daily workbooks: futures open interest and index weights."""
