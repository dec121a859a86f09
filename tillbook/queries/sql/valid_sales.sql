-- uses: staging_clean
SELECT *, invoice_timestamp::DATE AS sale_date FROM staging_clean WHERE record_status = 'SALE'
