-- uses: loadable_batch
SELECT uuid, t.age AS stored_age, b.age AS fresh_age, t.amount AS stored_amount, b.amount AS fresh_amount,
       t.total_price AS stored_price, b.total_price AS fresh_price
FROM loadable_batch b JOIN order_target t USING (uuid)
WHERE t.age IS DISTINCT FROM b.age
   OR t.amount IS DISTINCT FROM b.amount
   OR coalesce(abs(t.total_price - b.total_price) > 0.005, t.total_price IS DISTINCT FROM b.total_price)
