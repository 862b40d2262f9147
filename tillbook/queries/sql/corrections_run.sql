SELECT * FROM {{upsert_corrections|summarised}}
