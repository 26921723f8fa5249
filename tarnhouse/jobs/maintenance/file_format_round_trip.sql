SELECT
    file_format,
    distributor,
    count(*) AS row_count,
    count(*) FILTER (end_user_name IS NULL) AS null_names,
    count(*) FILTER (end_user_name = '') AS empty_names,
    coalesce(sum(length(end_user_name)), 0)::BIGINT AS name_chars,
    coalesce(sum(quantity), 0)::BIGINT AS quantity_total
FROM pos_claims, unnest(['csv_gzip', 'pipe_no_header', 'json_gzip', 'parquet_snappy']) AS formats(file_format)
GROUP BY ALL
