SELECT DISTINCT f.conference_id, username, form_paper_id, title, registrant, submitted_at, received_at, c.registration_closes,
       (epoch_us(submitted_at) - epoch_us(c.registration_closes)) / 3.6e9 AS hours_late
FROM forms f JOIN conferences c ON c.conference_id = f.conference_id
WHERE submitted_at IS NOT NULL AND submitted_at > c.registration_closes
