WITH transactions AS (FROM db_transactions),
    transaction_items AS (FROM db_transaction_items),
    products AS (FROM db_products),
    product_impact_categories AS (FROM db_product_impact_categories)
SELECT * FROM ${transaction_fact}
