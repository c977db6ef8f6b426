SELECT *, count(*) AS copies FROM forms GROUP BY ALL
