-- uses: delivered_rows
SELECT * EXCLUDE (is_last, is_redelivery) FROM delivered_rows
