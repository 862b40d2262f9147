-- The checkpoint: always one row, with null if there is none.
SELECT max(last_processed_date) AS mark FROM load_checkpoint
