SELECT conference_id, r_status, tag, count(*) AS row_count
FROM (SELECT conference_id, r_status, tag FROM track_status_rows
      UNION ALL SELECT conference_id, r_status, 'N/A' FROM orphan_rows)
GROUP BY ALL
