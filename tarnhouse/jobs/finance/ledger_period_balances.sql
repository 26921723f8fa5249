WITH settings AS (
    SELECT key_value AS chart_code, first(cvalue ORDER BY row_no) AS account_in
    FROM control_rows
    WHERE active_flg AND table_id = 'SEG_ACCOUNT'
    GROUP BY ALL
), posted AS (
    SELECT
        chart_code, period_name, journal_id,
        CASE account_in
            WHEN 'segment1' THEN segment1 WHEN 'segment2' THEN segment2 WHEN 'segment3' THEN segment3
            WHEN 'segment4' THEN segment4 WHEN 'segment5' THEN segment5 WHEN 'segment6' THEN segment6
        END AS gl_account,
        if(accounted_dr <= 1000000000, accounted_dr, 0) AS dr,
        if(accounted_cr <= 1000000000, accounted_cr, 0) AS cr
    FROM ledger_lines LEFT JOIN settings USING (chart_code)
    WHERE status = 'P'
)
SELECT
    chart_code, gl_account, period_name,
    sum(dr)::DECIMAL(26, 2) AS debit,
    sum(cr)::DECIMAL(26, 2) AS credit,
    sum(dr - cr)::DECIMAL(26, 2) AS net,
    count(*) AS line_count,
    count(DISTINCT journal_id) AS journal_count
FROM posted
GROUP BY ALL
