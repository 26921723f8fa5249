WITH latest AS (
    SELECT * FROM service_records
    WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_system, record_id ORDER BY modified_at DESC NULLS LAST, row_id DESC
    ) = 1
), steps AS (
    SELECT
        row_id,
        min(step.changed_at) FILTER (step.status ILIKE 'open%') AS opened_at,
        max(step.changed_at) FILTER (step.status ILIKE 'closed%') AS closed_at,
        min(floor(epoch(step.changed_at))) FILTER (step.status = 'Investigating') AS investigating,
        max(floor(epoch(step.changed_at))) FILTER (step.status = 'In review') - investigating AS investigation,
        max(floor(epoch(step.changed_at))) FILTER (step.status = 'Approved') - investigating AS plant,
        floor(epoch(closed_at)) - min(floor(epoch(step.changed_at))) FILTER (step.status = 'Approved') AS reply
    FROM latest, unnest(history) AS entries(step)
    GROUP BY row_id
)
SELECT
    source_system, record_id, opened_at, closed_at,
    (round(investigation / 8640) / 10)::DECIMAL(12, 1) AS investigation_days,
    (round(plant / 8640) / 10)::DECIMAL(12, 1) AS plant_days,
    (round(reply / 8640) / 10)::DECIMAL(12, 1) AS reply_days,
    (round((coalesce(plant, 0) + coalesce(reply, 0)) / 8640) / 10)::DECIMAL(12, 1) AS total_days,
    (
        if(status LIKE 'Closed%' OR status LIKE 'Cancelled%', closed_at::DATE, DATE '2024-06-12') - created_at::DATE
    )::INT AS days_open
FROM latest LEFT JOIN steps USING (row_id)
WHERE record_kind = 'COMPLAINT' AND deleted IS NOT TRUE
