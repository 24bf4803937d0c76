-- uses: exact_price_coverage
-- Leaves out the two estimates.
SELECT period, row_count FROM exact_price_coverage
