-- The rows that are newer than the checkpoint.
SELECT sales.* FROM {{input}} AS sales, {{mark}} WHERE mark IS NULL OR sale_ts > mark
