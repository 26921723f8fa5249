WITH exports AS (
    SELECT DISTINCT *, [*COLUMNS('^rslf')] AS net, [*COLUMNS('^sysf')] AS stat
    FROM forecast_exports
    WHERE COLUMNS('item_code|warehouse|customer_group|asof_date') IS NOT NULL
)
SELECT
    item_code, warehouse, customer_group,
    last_day(asof_date) AS generation_date,
    n::INT AS months_lag,
    last_day(asof_date + to_months(n::INT)) AS forecast_month,
    avg(net[n]) FILTER (NOT isnan(net[n])) AS net_forecast,
    avg(stat[n]) FILTER (NOT isnan(stat[n])) AS stat_forecast
FROM exports, range(1, 13) AS lags(n)
GROUP BY ALL
