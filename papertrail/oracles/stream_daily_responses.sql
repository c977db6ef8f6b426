SELECT conference_id, CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS submission_day, count(*) AS responses,
       count(DISTINCT username) AS submitters, count(registrant) AS registered
FROM forms WHERE submitted_at IS NOT NULL GROUP BY ALL
