-- Each listing's latest quotes in one array.
WITH quotes AS (
    SELECT listing_id, night, price_cents, is_available FROM listing_nights
    QUALIFY row_number() OVER (PARTITION BY listing_id, night ORDER BY updated_at DESC) = 1
)
SELECT listing_id, min(night) AS first_night, max(night) AS last_night, count(*)::INT AS night_count,
       list(struct_pack(night, price_cents, is_available) ORDER BY night) AS nights
FROM quotes
GROUP BY listing_id
