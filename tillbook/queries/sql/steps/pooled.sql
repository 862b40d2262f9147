-- Records without the name of their file.
SELECT * REPLACE ('' AS file_name) FROM {{input}}
