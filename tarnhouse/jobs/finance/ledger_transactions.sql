WITH settings AS (
    SELECT
        key_value AS chart_code,
        first(cvalue ORDER BY row_no) FILTER (table_id = 'SEG_COST_CENTER') AS cost_center_in,
        first(cvalue ORDER BY row_no) FILTER (table_id = 'SEG_ACCOUNT') AS account_in,
        first(cvalue ORDER BY row_no) FILTER (table_id = 'SEG_PROFIT_CENTER') AS profit_center_in
    FROM control_rows
    WHERE active_flg
    GROUP BY ALL
), posted AS (
    SELECT *, MAP {
        'segment1': segment1, 'segment2': segment2, 'segment3': segment3,
        'segment4': segment4, 'segment5': segment5, 'segment6': segment6
    } AS segments
    FROM ledger_lines
    WHERE status = 'P'
)
SELECT
    journal_line_id,
    segments[cost_center_in] AS cost_center,
    segments[account_in] AS gl_account,
    segments[profit_center_in] AS profit_center,
    (if(entered_dr <= 1000000000, entered_dr, 0) - if(entered_cr <= 1000000000, entered_cr, 0))::DECIMAL(18, 2)
        AS document_amount,
    (if(accounted_dr <= 1000000000, accounted_dr, 0) - if(accounted_cr <= 1000000000, accounted_cr, 0))::DECIMAL(18, 2)
        AS local_amount,
    if(coalesce(entered_dr, 0) < coalesce(entered_cr, 0), 'CREDIT', 'DEBIT') AS side,
    CASE WHEN period_name SIMILAR TO '[A-Z][a-z]{2}-\d\d'
        THEN last_day(try_strptime(replace(period_name, '-', '-20'), '%b-%Y'))
    END AS period_end
FROM posted LEFT JOIN settings USING (chart_code)
