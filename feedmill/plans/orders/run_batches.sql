-- Every run's compiled rows, with whether the row's uuid is sound and whether its whole run is.
-- uses: orders_ingest_csv, payments_ingest_json, first_goods
WITH batches AS (
    SELECT lower(o.uuid) AS uuid,
           o.username AS name,
           trunc(ceil(epoch(o.run_at - c.birth_date::TIMESTAMP) / 86400) / 365.25)::INT AS age,
           o.good_title,
           o.date,
           p.success AS payment_status,
           round_even(g.price * o.amount * 100, 0) / 100 AS total_price,
           o.amount,
           o.run_at AS last_modified_at,
           o.run_at,
           c.birth_date
    FROM orders_ingest_csv o
    JOIN payments_ingest_json p ON p.run_at = o.run_at AND p.uuid = o.uuid
    JOIN shop_customers c ON c.email = o.email
    JOIN first_goods g ON g.name = o.good_title
), checked AS (
    SELECT *, count(*) OVER (PARTITION BY run_at, uuid) = 1
              AND regexp_full_match(uuid, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') AS is_sound
    FROM batches
)
SELECT *, bool_and(is_sound) OVER (PARTITION BY run_at) AS is_accepted FROM checked
