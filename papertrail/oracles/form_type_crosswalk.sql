SELECT conference_id, form_type, paper_type, count(*) AS responses
FROM reconciled WHERE from_form AND p_status = 'included'
GROUP BY ALL
