SELECT * FROM staging
QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY created_at DESC, id DESC) = 1
