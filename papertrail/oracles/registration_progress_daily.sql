, dated AS (
    SELECT *, CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS submission_day FROM forms WHERE submitted_at IS NOT NULL
), first_days AS (
    SELECT p.conference_id, p.tag, p.paper_pos, min(d.submission_day) AS first_day
    FROM papers p JOIN dated d ON d.conference_id = p.conference_id AND d.title = p.paper_title AND d.registrant IS NOT NULL
    GROUP BY ALL
), days AS (SELECT DISTINCT conference_id, submission_day FROM dated)
SELECT d.conference_id, d.submission_day,
       (SELECT count(*) FROM first_days f WHERE f.conference_id = d.conference_id AND f.first_day = d.submission_day) AS new_papers,
       (SELECT count(*) FROM first_days f WHERE f.conference_id = d.conference_id AND f.first_day <= d.submission_day) AS cumulative_papers
FROM days d
