SELECT * FROM validate_customer_contacts
UNION ALL SELECT * FROM validate_products
UNION ALL SELECT * FROM validate_master_dates
UNION ALL SELECT * FROM validate_invoice_amounts
UNION ALL SELECT * FROM validate_line_amounts
