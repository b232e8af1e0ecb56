-- uses: clean_transactions
SELECT *, '1.5.4' AS version FROM clean_transactions
