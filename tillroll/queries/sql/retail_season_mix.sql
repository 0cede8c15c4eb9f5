WITH mix AS (
    SELECT vn_season, price_segment, count(*) AS row_count, count(DISTINCT order_id) AS orders,
           coalesce(sum(revenue_vnd), 0) AS revenue_vnd, avg(price_vnd) AS avg_price_vnd
    FROM {{sales_fact}}
    GROUP BY vn_season, price_segment
)
SELECT *, 100 * revenue_vnd / nullif(sum(revenue_vnd) OVER (PARTITION BY vn_season), 0)
              AS season_share_pct
FROM mix
