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
), used AS (
    SELECT
        chart_code,
        concat(segment1, '.', segment2, '.', segment3, '.', segment4, '.', segment5, '.', segment6) AS combination,
        max(segments[cost_center_in]) AS cost_center,
        max(segments[account_in]) AS gl_account,
        max(segments[profit_center_in]) AS profit_center,
        min(period_end) AS first_period_end,
        max(period_end) AS last_period_end
    FROM lines
    GROUP BY ALL
)
SELECT sha256(combination || '||' || chart_code) AS combination_key, * FROM used
UNION ALL
SELECT '0', 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown', DATE '1900-01-01', DATE '1900-01-01'
