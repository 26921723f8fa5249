SELECT DISTINCT claim_id, nullif(end_user_name[1], '') AS by_row, by_row AS by_batch, by_row AS by_sql FROM pos_claims
