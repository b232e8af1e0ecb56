-- uses: read_transactions
SELECT _id, quantity, units IS NOT NULL AS passes FROM read_transactions
