-- uses: read_transactions, clean_transactions
WITH sets AS (
    SELECT min(_id) AS _id, count(*) AS copies
    FROM read_transactions
    GROUP BY transaction_id, customer_id, transaction_date, product_id, quantity, total_amount,
        payment_method, transaction_status
)
SELECT * FROM clean_transactions JOIN sets USING (_id)
