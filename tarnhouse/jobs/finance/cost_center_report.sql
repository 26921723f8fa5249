WITH settings AS (
    SELECT
        key_value AS chart_code,
        first(cvalue ORDER BY row_no) FILTER (table_id = 'SEG_COST_CENTER') AS cost_center_in,
        first(cvalue ORDER BY row_no) FILTER (table_id = 'SEG_ACCOUNT') AS account_in,
        first(cvalue ORDER BY row_no) FILTER (table_id = 'SEG_PROFIT_CENTER') AS profit_center_in
    FROM control_rows
    WHERE active_flg
    GROUP BY ALL
), lines AS (
    SELECT
        *,
        MAP {
            'segment1': segment1, 'segment2': segment2, 'segment3': segment3,
            'segment4': segment4, 'segment5': segment5, 'segment6': segment6
        } AS segments,
        CASE WHEN period_name SIMILAR TO '[A-Z][a-z]{2}-\d\d'
            THEN last_day(try_strptime(replace(period_name, '-', '-20'), '%b-%Y'))
        END AS period_end
    FROM ledger_lines LEFT JOIN settings USING (chart_code)
), rates AS (
    SELECT * FROM control_rows
    WHERE active_flg AND nvalue > 0
    QUALIFY row_number() OVER (PARTITION BY table_id, key_value, cvalue ORDER BY row_no) = 1
), totals AS (
    SELECT
        (year(period_end) + if(month(period_end) >= 7, 1, 0))::INT AS fiscal_year,
        period_end, chart_code,
        segments[cost_center_in] AS cost_center,
        segments[account_in] AS gl_account,
        currency,
        sum(if(entered_dr <= 1000000000, entered_dr, 0) - if(entered_cr <= 1000000000, entered_cr, 0))::DECIMAL(26, 2)
            AS amount
    FROM lines
    WHERE status = 'P' AND period_end IS NOT NULL
    GROUP BY ALL
)
SELECT
    totals.*,
    CASE
        WHEN currency = 'USD' THEN 'USD' ELSE coalesce(d.table_id, a.table_id, b.table_id, 'FX_NONE')[4:]
    END AS rate_type,
    CASE WHEN currency = 'USD' THEN 1 ELSE coalesce(d.nvalue, a.nvalue, b.nvalue) END::DECIMAL(16, 6) AS rate,
    round((amount / rate)::DECIMAL(30, 9), 2)::DECIMAL(26, 2) AS amount_usd
FROM totals
LEFT JOIN rates d
    ON d.table_id = 'FX_DAILY' AND d.key_value = currency AND d.cvalue = strftime(period_end, '%Y-%m-%d')
LEFT JOIN rates a
    ON a.table_id = 'FX_AVERAGE' AND a.key_value = currency AND a.cvalue = strftime(period_end, '%Y-%m')
LEFT JOIN rates b
    ON b.table_id = 'FX_BUDGET' AND b.key_value = currency
    AND '20' || b.cvalue = strftime(period_end + INTERVAL 6 MONTH, '%Y')
