WITH valid AS (
    SELECT event_time AS event_text,
           CAST(try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_time,
           event_type, product_id, category_id, category_code, brand,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
           user_id, user_session, source_file
    FROM shop_events
    WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?')
      AND try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
h AS (SELECT * FROM valid WHERE source_file IN ('2024-Jul.csv', '2024-Aug.csv', '2024-Sep.csv', '2024-Oct.csv'))
SELECT user_id, min(event_time) AS first_event_time,
       (epoch_us((SELECT max(event_time) FROM h)) - epoch_us(min(event_time))) / 86400e6 AS account_age_days
FROM h GROUP BY user_id
