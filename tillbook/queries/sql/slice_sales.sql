SELECT slice_id, sale.*
FROM dashboard_slices AS slice
JOIN stored_sales AS sale
  ON slice.product_category IN ('All', sale.product_category)
 AND slice.gender IN ('All', sale.gender)
 AND sale_month BETWEEN month_from AND month_to
