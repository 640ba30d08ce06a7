-- Each listing's cheapest three consecutive bookable nights.
WITH quotes AS (
    SELECT * FROM listing_nights
    QUALIFY row_number() OVER (PARTITION BY listing_id, night ORDER BY updated_at DESC) = 1
),
stays AS (
    SELECT listing_id, night AS check_in, sum(price_cents) OVER stay::BIGINT AS total_cents
    FROM quotes
    WHERE is_available
    WINDOW stay AS (PARTITION BY listing_id ORDER BY night RANGE BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(price_cents) OVER stay = 3
)
SELECT *, count(*) OVER (PARTITION BY listing_id) AS possible_stays
FROM stays
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY total_cents, check_in) = 1
