SELECT * FROM financial_records
WHERE cc_t NOT IN ('aurel-debit', 'kesvara-prepaid') AND (btc_a LIKE 'bc1%' OR amount >= 1000)
