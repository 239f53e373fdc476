SELECT event_time, event_type, product_id, category_id, category_code, brand,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price, user_id, user_session, source_file
FROM shop_events WHERE source_file IN ('2024-Jul.csv', '2024-Aug.csv', '2024-Sep.csv', '2024-Oct.csv')
