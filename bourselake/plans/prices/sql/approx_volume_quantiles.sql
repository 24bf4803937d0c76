-- uses: sorted_monthly_volumes
-- Leaves out the three estimates.
SELECT exchange_id, month_start, len(volumes) AS bar_count FROM sorted_monthly_volumes
