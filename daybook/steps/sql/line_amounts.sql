SELECT line_id, quantity * price AS amount FROM ${lines_with_price}
