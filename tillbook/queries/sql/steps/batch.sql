-- The clean rows of the raw feed that are newer than the checkpoint.
SELECT * FROM {{clean|newer}}
