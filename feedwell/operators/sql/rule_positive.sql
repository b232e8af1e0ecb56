-- uses: read_transactions, rule_not_nan
SELECT _id, checked.total_amount, passes AND try_cast(checked.total_amount AS DOUBLE) > 0 AS passes,
    coalesce(whole_amount > 0, false) AS passes_cut
FROM read_transactions JOIN rule_not_nan AS checked USING (_id)
