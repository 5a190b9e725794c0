-- Rows per run_date value and whether it is eight digits forming a real date.
SELECT run_date,
       coalesce(regexp_full_match(run_date, '[0-9]{8}') AND try_strptime(run_date, '%Y%m%d') IS NOT NULL,
                false) AS valid,
       count(*) AS rows
FROM post_listings GROUP BY run_date
