SELECT * FROM {{located_bills}} WHERE TaxBill IS NOT NULL AND CurrentMarketTotalValue > 0
