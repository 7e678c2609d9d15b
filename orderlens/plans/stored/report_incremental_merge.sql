SELECT *, count(*) AS copies FROM report GROUP BY ALL
