-- uses: quarantine_transactions
SELECT * FROM quarantine_transactions
