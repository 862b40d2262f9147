SELECT * FROM {{summary_refresh}}
