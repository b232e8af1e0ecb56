-- uses: search_calls, search_matches
SELECT request_id,
    CASE WHEN (route = 'adcampaign' OR route IN ('transactions', 'social') AND term IS NOT NULL)
            IS NOT TRUE THEN 404
        WHEN most < 1 THEN 500
        WHEN found IS NULL THEN 404
        ELSE 200 END AS status,
    if(status = 200, found, 0) AS matches,
    if(status = 200, least(found, most), 0) AS returned
FROM search_calls
LEFT JOIN (SELECT request_id, count(*) AS found FROM search_matches GROUP BY 1) USING (request_id)
