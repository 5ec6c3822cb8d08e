-- uses: silver_flatten, dimension_versions
WITH versions AS (
    SELECT [dimension, key_id, item_id] AS k, valid_from, coalesce(valid_to, 'infinity') AS valid_to
    FROM dimension_versions
    WHERE key_id IS NOT NULL AND (item_id IS NOT NULL OR dimension <> 'dim_menu_items')
        AND coalesce(valid_from < valid_to, true)
),
states AS (
    SELECT k, t, least(count(*) FILTER (valid_from <= t AND t < valid_to), 2) AS holding
    FROM (SELECT DISTINCT k, unnest([valid_from, valid_to]) AS t FROM versions) JOIN versions USING (k)
    GROUP BY k, t
),
periods AS (
    SELECT *, lead(t) OVER (PARTITION BY k ORDER BY t) AS next_t
    FROM (SELECT * FROM states QUALIFY holding IS DISTINCT FROM lag(holding) OVER (PARTITION BY k ORDER BY t))
),
lines AS (
    SELECT order_timestamp, unnest([
        ['dim_customers', customer_id, NULL], ['dim_restaurants', restaurant_id, NULL],
        ['dim_menu_items', restaurant_id, item_id]
    ]) AS k
    FROM silver_flatten
)
SELECT
    k[1] AS dimension, k[2] AS key_id, k[3] AS item_id, t AS period_start, nullif(next_t, 'infinity') AS period_end,
    if(holding = 0, 'gap', 'overlap') AS problem,
    count(*) FILTER (t <= order_timestamp AND order_timestamp < next_t) AS affected_lines
FROM periods LEFT JOIN lines USING (k)
WHERE holding <> 1 AND next_t IS NOT NULL
GROUP BY ALL
