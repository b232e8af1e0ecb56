-- uses: clean_transactions
SELECT _id, '1.5.4' AS version FROM clean_transactions
