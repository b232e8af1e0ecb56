-- uses: quality_counts
SELECT feed, clean_rows + invalid_rows AS raw_rows, clean_rows AS staged_rows,
    invalid_rows AS quarantined_rows, 0::BIGINT AS missing_rows, 0::BIGINT AS surplus_rows
FROM quality_counts
