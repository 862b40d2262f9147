-- The required CSV headers.
SELECT [
    'Transaction ID', 'Date', 'Customer ID', 'Gender', 'Age', 'Product Category', 'Quantity',
    'Price per Unit', 'Total Amount'
] AS required
