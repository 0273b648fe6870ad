-- uses: feed_rows
WITH raw AS (SELECT * FROM feed_rows)
-- include: standard_rules
