-- uses: clean_transactions
SELECT * FROM clean_transactions ORDER BY _id LIMIT 5
