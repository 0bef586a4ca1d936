-- Per scheme and visit year: visits, visits entered a year or more late, share, median and largest delay.
WITH v AS (SELECT sc.name AS scheme, CAST(year(v.start_date) AS INTEGER) AS year,
                  datediff('day', v.start_date, CAST(v.created AS DATE)) AS delay
           FROM visits v LEFT JOIN schemes sc USING (scheme_id))
SELECT scheme, year, count(*) AS n_visits, count(*) FILTER (WHERE delay >= 365) AS n_late,
       round_even(count(*) FILTER (WHERE delay >= 365) / count(*), 3) AS share_late,
       median(delay) AS median_delay_days, CAST(max(delay) AS BIGINT) AS max_delay_days
FROM v GROUP BY ALL
