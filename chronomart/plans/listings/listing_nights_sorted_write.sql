-- The latest quote per listing and night.
WITH quotes AS (
    SELECT listing_id, night, price_cents, is_available FROM listing_nights
    QUALIFY row_number() OVER (PARTITION BY listing_id, night ORDER BY updated_at DESC) = 1
)
SELECT * FROM quotes
