-- Records with the standard spellings of their gender and category.
SELECT *, labels[1] AS clean_gender, labels[2] AS clean_category
FROM (
    SELECT *, list_transform([gender, product_category], lambda text: array_to_string(
        list_transform(
            regexp_extract_all(
                regexp_replace(text, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'),
                '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
            lambda piece: upper(piece[1]) || lower(piece[2:])),
        '')) AS labels
    FROM {{input}}
)
