-- uses: clean_transactions
SELECT * FROM clean_transactions WHERE payment_method = 'Credit Card'
