SELECT *, count(*) AS copies FROM db_transactions GROUP BY ALL
