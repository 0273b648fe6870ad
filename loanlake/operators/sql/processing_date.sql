-- uses: curate_performance
SELECT record_id, received_at, processing_date FROM curate_performance
