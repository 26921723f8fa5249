WITH classified AS (
    SELECT
        *,
        coalesce(entered_dr, 0) - coalesce(entered_cr, 0) AS amount,
        CASE
            WHEN accounting_class = if(subledger = 'AP', 'LIABILITY', 'RECEIVABLE') THEN 'gross'
            WHEN accounting_class = 'TAX' THEN 'tax'
            ELSE 'net'
        END AS kind
    FROM ledger_lines
    WHERE status = 'P' AND subledger IN ('AP', 'AR') AND document_no IS NOT NULL
)
SELECT
    subledger, chart_code, document_no, currency,
    sum(if(kind = 'gross', if(subledger = 'AP', -amount, amount), 0))::DECIMAL(26, 2) AS gross_amount,
    sum(if(kind = 'tax', if(subledger = 'AP', amount, -amount), 0))::DECIMAL(26, 2) AS tax_amount,
    sum(if(kind = 'net', if(subledger = 'AP', amount, -amount), 0))::DECIMAL(26, 2) AS net_amount,
    gross_amount = net_amount + tax_amount AS balanced,
    count(*) AS line_count
FROM classified
GROUP BY subledger, chart_code, document_no, currency
