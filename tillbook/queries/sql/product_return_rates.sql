SELECT stock_code,
       sum(if(record_status = 'SALE' AND quantity > 0, quantity, 0))::BIGINT AS sold_units,
       sum(if(record_status = 'CANCELLATION' AND quantity < 0, -quantity, 0))::BIGINT
           AS cancelled_units,
       sum(if(record_status = 'RETURN' AND quantity < 0, -quantity, 0))::BIGINT AS returned_units,
       count(*) FILTER (record_status != 'SALE') AS reversal_lines,
       (cancelled_units + returned_units) / nullif(sold_units, 0) AS return_rate
FROM stored_staging
WHERE stock_code IS NOT NULL AND record_status IN ('SALE', 'CANCELLATION', 'RETURN')
GROUP BY stock_code
