-- Runs of consecutive nights with the same offer.
WITH quotes AS (
    SELECT listing_id, night, price_cents, is_available FROM listing_nights
    QUALIFY row_number() OVER (PARTITION BY listing_id, night ORDER BY updated_at DESC) = 1
),
runs AS (
    SELECT *, night - row_number() OVER same_offer::INT AS run
    FROM quotes
    WINDOW same_offer AS (PARTITION BY listing_id, price_cents, is_available ORDER BY night)
)
SELECT listing_id, min(night) AS start_night, max(night) AS end_night, count(*)::INT AS night_count,
       price_cents, is_available
FROM runs
GROUP BY listing_id, price_cents, is_available, run
