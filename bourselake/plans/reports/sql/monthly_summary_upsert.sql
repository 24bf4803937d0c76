-- uses: report_six_month_summary
WITH statements AS (
    SELECT s.*, arrived_at,
           try_strptime(regexp_extract(trim(month_label), '^[A-Za-z]{3} \d{4}$'), '%b %Y')::DATE AS month_start
    FROM report_six_month_summary s JOIN landing_files USING (file_id)
    WHERE report_date IS NOT NULL AND month_start IS NOT NULL
)
SELECT exchange_id, month_start, report_date,
       listed_capital, market_cap, ready_turnover, futures_turnover, lead_index, all_share_index,
       greatest(count(DISTINCT listed_capital) OVER same_month, count(DISTINCT market_cap) OVER same_month,
                count(DISTINCT ready_turnover) OVER same_month, count(DISTINCT futures_turnover) OVER same_month,
                count(DISTINCT lead_index) OVER same_month, count(DISTINCT all_share_index) OVER same_month) > 1
                    AS restated
FROM statements
WINDOW same_month AS (PARTITION BY exchange_id, month_start)
QUALIFY row_number() OVER (
    PARTITION BY exchange_id, month_start
    ORDER BY report_date DESC, arrived_at DESC, file_id DESC, table_no DESC, row_no DESC) = 1
