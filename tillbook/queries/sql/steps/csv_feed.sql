-- The records of the accepted CSV files, in the form of the raw feed.
WITH records AS (
    SELECT line.file_name, line.position, header.fields AS names, required,
           list_transform(
               line.fields, lambda f: CASE WHEN NOT list_contains(markers, f) THEN f END
           ) AS texts
    FROM {{csv_fields}} AS line
    JOIN {{csv_fields}} AS header ON header.file_name = line.file_name AND header.position = 1
    JOIN {{csv_file_checks}} AS checks ON checks.file_name = line.file_name,
         {{missing_markers}}, {{csv_headers}}
    WHERE line.position > 1 AND checks.status = 'ok'
)
SELECT row_number() OVER (ORDER BY file_name, position) AS src_seq,
       NULL::DATE AS received_on,
       file_name,
       list_sort(list_filter(
           list_transform(names, lambda name, i: {
               header: name, repeat: len(list_filter(names[:i], lambda n: n = name)), text: texts[i]}),
           lambda extra: NOT list_contains(required, extra.header) AND extra.text IS NOT NULL
       )) AS extra_fields,
       texts[list_position(names, 'Transaction ID')] AS transaction_id,
       texts[list_position(names, 'Date')] AS sale_date,
       texts[list_position(names, 'Customer ID')] AS customer_id,
       texts[list_position(names, 'Gender')] AS gender,
       texts[list_position(names, 'Age')] AS age,
       texts[list_position(names, 'Product Category')] AS product_category,
       texts[list_position(names, 'Quantity')] AS quantity,
       texts[list_position(names, 'Price per Unit')] AS price_per_unit,
       texts[list_position(names, 'Total Amount')] AS total_amount
FROM records
