WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(ordered_at)), 1, 1), make_date(year(max(ordered_at)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS d
    FROM order_extracts
)
SELECT
    d AS calendar_date,
    strftime(d, '%Y%m%d')::INT AS day_id,
    strftime(d, '%a') AS weekday_name,
    date_trunc('week', d)::DATE AS week_start,
    week(d)::INT AS iso_week,
    last_day(d) AS month_end,
    last_day(make_date(year(d), quarter(d) * 3, 1)) AS quarter_end,
    (year(d) + (month(d) >= 7)::INT)::INT AS fiscal_year,
    ((month(d) + 5) % 12 + 1)::INT AS fiscal_month,
    CASE strftime(d, '%Y-%m')
        WHEN '2024-05' THEN 'Previous' WHEN '2024-06' THEN 'Current' WHEN '2024-07' THEN 'Next'
    END AS period_code,
    CASE fiscal_year WHEN 2023 THEN 'Previous' WHEN 2024 THEN 'Current' WHEN 2025 THEN 'Next' END AS fiscal_year_code
FROM days
