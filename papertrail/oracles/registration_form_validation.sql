SELECT conference_id, submitted_text, username, form_paper_id, title, form_type, registrant, received_at, reason, copies FROM (
    SELECT *, unnest(list_filter([
               CASE WHEN copies > 1 THEN 'repeated' END,
               CASE WHEN registrant IS NULL OR trim(regexp_replace(registrant, '[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g')) = '' THEN 'no_registrant' END,
               CASE WHEN submitted_at IS NULL THEN 'bad_time' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM papers p WHERE p.conference_id = d.conference_id AND p.paper_title = d.title) THEN 'unmatched' END
           ], lambda x: x IS NOT NULL)) AS reason
    FROM (SELECT *, count(*) AS copies FROM forms GROUP BY ALL) d
)
