-- The order lines that are sales.
SELECT * FROM revenue_lines WHERE order_type = 'Sale'
