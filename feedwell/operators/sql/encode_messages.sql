-- uses: union_feeds
SELECT _id, value FROM union_feeds WHERE feed = 'social_data'
