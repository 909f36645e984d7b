-- uses: pair_coverage
SELECT count(*) AS pairs,
       count(*) FILTER (incomplete) AS incomplete_pairs,
       min(date_count) AS min_dates,
       max(date_count) AS max_dates,
       avg(date_count) AS avg_dates
FROM pair_coverage
