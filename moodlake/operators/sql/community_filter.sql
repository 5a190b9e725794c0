-- Fetched rows of community 'shotwatch', compared ignoring case.
SELECT * FROM post_listings WHERE lower(subreddit) = lower('shotwatch')
