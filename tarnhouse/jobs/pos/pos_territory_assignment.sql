WITH claims AS (
    SELECT DISTINCT * FROM pos_claims
), entries AS (
    SELECT * FROM control_rows WHERE active_flg
), candidates AS (
    SELECT claim_id, 1 AS precedence, 'override' AS match_rule, cvalue AS territory
    FROM claims JOIN entries ON table_id = 'TERRITORY_OVERRIDE' AND key_value = end_user_id AND cvalue IS NOT NULL
    UNION ALL
    SELECT claim_id, 2, 'zip', z.key_value
    FROM claims
    JOIN entries z ON z.table_id = 'TERRITORY_ZIP' AND z.cvalue = trim(postal_code, ' ')[:3]
    JOIN entries v ON v.table_id = 'TERRITORY_VERTICALS' AND v.key_value = z.key_value
    WHERE list_contains([trim(piece, ' ') FOR piece IN string_split(v.cvalue, ',')], vertical)
    UNION ALL
    SELECT claim_id, 3, 'default', cvalue
    FROM claims JOIN entries ON table_id = 'TERRITORY_DEFAULT' AND key_value = vertical AND cvalue IS NOT NULL
    UNION ALL
    SELECT claim_id, 4, 'none', NULL FROM claims
)
SELECT claim_id, territory, match_rule
FROM candidates
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY precedence, territory) = 1
