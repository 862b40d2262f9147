SELECT * FROM {{stored|summarised}}
