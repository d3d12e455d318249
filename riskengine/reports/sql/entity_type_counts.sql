-- uses: silver_accounts
SELECT entity_type_encoded,
       ['Unknown', 'Corporation', 'Partnership', 'Sole Proprietorship'][entity_type_encoded + 2]
           AS entity_type,
       count(*) AS account_count, count(DISTINCT bank_name) AS bank_count
FROM silver_accounts
GROUP BY 1
