-- Ten-column post snapshot rows of listings with a strict yyyyMMdd run date.
SELECT run_date, id, title, coalesce(author, 'None') AS author, score, upvote_ratio,
       num_comments AS number_of_comments,
       strftime(to_timestamp(floor(created_utc)), '%Y-%m-%d %H:%M:%S') AS time,
       permalink, url, subreddit_id
FROM post_listings
WHERE coalesce(regexp_full_match(run_date, '[0-9]{8}') AND try_strptime(run_date, '%Y%m%d') IS NOT NULL, false)
