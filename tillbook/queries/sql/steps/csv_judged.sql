-- The CSV records judged as one feed, so that copies count across files.
SELECT * FROM {{csv_feed|pooled|typed|judged}}
