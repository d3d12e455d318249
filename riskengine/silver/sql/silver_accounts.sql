SELECT account_number, bank_id, trim(r.bank_name, ' ') AS bank_name, entity_id,
       trim(r.entity_name, ' ') AS entity_name, trim(r.entity_type, ' ') AS entity_type,
       CASE WHEN r.entity_name LIKE '%Corporation%' THEN 0
            WHEN r.entity_name LIKE '%Partnership%' THEN 1
            WHEN r.entity_name LIKE '%Sole Proprietorship%' THEN 2
            ELSE -1 END AS entity_type_encoded
FROM raw_accounts r
QUALIFY row_number() OVER (
    PARTITION BY account_number
    ORDER BY ingestion_timestamp DESC, bank_id, r.bank_name, entity_id, r.entity_name, r.entity_type
) = 1
