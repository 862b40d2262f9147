WITH kept AS (
    SELECT *, 'store' AS kept_in FROM stored_sales
    UNION ALL
    SELECT *, 'feed' FROM {{clean|first_per_id|unseen}}
)
SELECT src_seq, transaction_id, kept_in,
       concat_ws(',',
           if(offer.sale_ts <> kept.sale_ts, 'sale_ts', NULL),
           if(offer.customer_id <> kept.customer_id, 'customer_id', NULL),
           if(offer.gender <> kept.gender, 'gender', NULL),
           if(offer.age <> kept.age, 'age', NULL),
           if(offer.product_category <> kept.product_category, 'product_category', NULL),
           if(offer.quantity <> kept.quantity, 'quantity', NULL),
           if(offer.price_per_unit <> kept.price_per_unit, 'price_per_unit', NULL)) AS changed_fields,
       kept.total_amount AS kept_amount, offer.total_amount AS offered_amount
FROM {{clean}} AS offer JOIN kept USING (transaction_id)
WHERE changed_fields <> ''
