-- uses: staging_clean
SELECT * FROM staging_clean WHERE record_status != 'SALE'
