-- Typed records in which a missing quantity, price or total is worked out from the other two.
SELECT * REPLACE (
           coalesce(r.quantity, r.total_amount / nullif(r.price_per_unit, 0)) AS quantity,
           coalesce(r.price_per_unit, r.total_amount / nullif(r.quantity, 0)) AS price_per_unit,
           coalesce(r.total_amount, r.quantity * r.price_per_unit) AS total_amount)
FROM {{input}} AS r
