SELECT * FROM {{estimated_tax_bills}}
