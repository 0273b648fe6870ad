-- uses: feed_fields
SELECT line_id, file_id,
       CASE WHEN t[1] = 'loan_sequence_number' THEN 'header'
            WHEN len(t) <> 32 THEN 'field_count'
            WHEN t[1] IS NULL THEN 'no_loan'
            WHEN NOT regexp_full_match(coalesce(t[2], ''), '\d{4}(0[1-9]|1[0-2])') THEN 'bad_month'
            WHEN list_count(list_select(t, integers)) > list_count(list_select(i, integers))
              OR list_count(list_select(t, doubles)) > list_count(list_select(d, doubles))
                THEN 'bad_number'
            ELSE 'accepted' END AS verdict,
       CASE WHEN verdict <> 'accepted' THEN line_text END AS line_text
FROM (
    SELECT *, [5, 6] AS integers,
           [3, 11, 12, 14, 16, 17, 18, 19, 20, 21, 22, 23, 26, 27, 28, 31, 32] AS doubles
    FROM feed_fields
)
