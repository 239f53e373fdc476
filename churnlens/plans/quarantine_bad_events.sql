WITH valid AS (
    SELECT event_time AS event_text,
           CAST(try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_time,
           event_type, product_id, category_id, category_code, brand,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
           user_id, user_session, source_file
    FROM shop_events
    WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?')
      AND try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session, source_file,
       CASE WHEN event_time IS NULL THEN 'null_time' ELSE 'bad_time' END AS reason
FROM shop_events
WHERE event_time IS NULL
   OR NOT regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?')
   OR try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') IS NULL
