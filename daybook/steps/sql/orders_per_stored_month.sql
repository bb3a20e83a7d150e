SELECT strftime(created_at, '%Y-%m') AS month, count(DISTINCT id) AS stored_rows
FROM db_transactions
GROUP BY ALL
