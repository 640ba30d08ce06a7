-- Each listing's prices of a month in one map.
WITH quotes AS (
    SELECT listing_id, night, price_cents, is_available FROM listing_nights
    QUALIFY row_number() OVER (PARTITION BY listing_id, night ORDER BY updated_at DESC) = 1
)
SELECT listing_id, date_trunc('month', night)::DATE AS month_start,
       map_from_entries(coalesce(list((day(night)::INT, price_cents)) FILTER (price_cents IS NOT NULL), []))
           AS prices,
       count(price_cents)::INT AS priced_nights,
       min(price_cents) AS min_price_cents, max(price_cents) AS max_price_cents
FROM quotes
GROUP BY ALL
