-- The clean rows of the raw feed.
SELECT * FROM {{raw_feed|typed|judged|labelled|enriched}}
