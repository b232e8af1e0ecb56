SELECT DISTINCT request_id, route, term, coalesce(min_clicks, 50) AS threshold,
    if(route = 'adcampaign', 100, coalesce(row_limit, 5)) AS most
FROM search_requests
