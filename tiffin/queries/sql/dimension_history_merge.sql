-- uses: dimension_versions
WITH snapshots AS (
    SELECT 'dim_customers' AS dimension, * RENAME (customer_id AS key_id) FROM dim_customers
    UNION ALL BY NAME SELECT 'dim_restaurants' AS dimension, * RENAME (restaurant_id AS key_id) FROM dim_restaurants
    UNION ALL BY NAME SELECT 'dim_menu_items' AS dimension, * RENAME (restaurant_id AS key_id) FROM dim_menu_items
),
entries AS (
    SELECT
        *, TIMESTAMPTZ '2024-04-08 00:00:00+00' AS t, [dimension, key_id, item_id] AS k,
        struct_pack(name, city, join_date, country, time_zone, category, price, is_vegetarian, spice_level) AS content,
        key_id IS NOT NULL AND (item_id IS NOT NULL OR dimension <> 'dim_menu_items')
            AND coalesce(valid_from <= t, true) AND coalesce(t < valid_to, true) AS holds
    FROM (SELECT * FROM dimension_versions UNION ALL BY NAME SELECT * FROM snapshots)
),
chosen AS (
    SELECT * FROM entries WHERE holds
    QUALIFY row_number() OVER (
        PARTITION BY k, version_id IS NULL ORDER BY valid_from DESC, version_id DESC, content NULLS LAST
    ) = 1
),
changed AS (SELECT k FROM chosen GROUP BY k HAVING count(*) = 1 OR count(DISTINCT content) = 2),
merged AS (
    SELECT *, if(holds AND k IN (FROM changed), 'closed', 'kept') AS action FROM entries WHERE version_id IS NOT NULL
    UNION ALL SELECT *, 'opened' FROM chosen SEMI JOIN changed USING (k) WHERE version_id IS NULL
)
SELECT
    dimension, key_id, item_id, version_id AS old_version_id, action,
    coalesce(valid_from, t) AS valid_from, if(action = 'closed', t, valid_to) AS valid_to, content.*
FROM merged
