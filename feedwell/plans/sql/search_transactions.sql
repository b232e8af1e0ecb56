-- uses: curate_transactions
SELECT * FROM curate_transactions WHERE payment_method = 'Credit Card' ORDER BY _id LIMIT 5
