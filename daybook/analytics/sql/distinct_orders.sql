SELECT DISTINCT *, created_at::DATE AS order_date, strftime(created_at, '%Y-%m') AS order_month
FROM db_transactions
