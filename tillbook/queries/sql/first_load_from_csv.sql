SELECT * FROM {{csv_feed|typed|judged|labelled|enriched|first_per_id}}
