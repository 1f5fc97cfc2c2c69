SELECT *, upper(trim(regexp_replace(text, '[\s\v\x{85}\p{Z}]+', ' ', 'g'))) AS query_text FROM address_queries
