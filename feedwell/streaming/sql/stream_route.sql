-- uses: accepted_messages
SELECT feed, count(*) AS records FROM accepted_messages GROUP BY feed
