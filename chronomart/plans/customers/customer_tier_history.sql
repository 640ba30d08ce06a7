-- Runs of equal spending tier and activity per customer.
WITH spending AS (
    SELECT o_custkey AS customer_id, year(o_orderdate)::INT AS year,
           sum(if(isfinite(o_totalprice), o_totalprice, 0)::DECIMAL(28, 2)) AS spend
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    GROUP BY ALL
),
spine AS (
    SELECT customer_id, unnest(generate_series(min(year), (SELECT max(year) FROM spending)))::INT AS year
    FROM spending
    GROUP BY customer_id
),
states AS (
    SELECT spine.customer_id, spine.year, spending.year = spine.year AS is_active,
           CASE WHEN spend > 750000 THEN 'star' WHEN spend > 450000 THEN 'good'
                WHEN spend > 250000 THEN 'average' ELSE 'bad' END AS tier
    FROM spine ASOF JOIN spending ON spine.customer_id = spending.customer_id AND spine.year >= spending.year
),
runs AS (
    SELECT *, year - row_number() OVER (PARTITION BY customer_id, tier, is_active ORDER BY year) AS run
    FROM states
)
SELECT customer_id, tier, is_active, min(year) AS start_year, max(year) AS end_year
FROM runs
GROUP BY customer_id, tier, is_active, run
