SELECT * FROM {{estimated_tax_bills}} WHERE BoroughBlockLot = '2000010001' ORDER BY CondoNumber NULLS FIRST LIMIT 1
