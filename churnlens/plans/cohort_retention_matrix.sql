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
months(source_file, m) AS (VALUES ('2024-Jul.csv', 0), ('2024-Aug.csv', 1), ('2024-Sep.csv', 2), ('2024-Oct.csv', 3), ('2024-Nov.csv', 4), ('2024-Dec.csv', 5)),
active AS (SELECT DISTINCT v.user_id, m.m FROM valid v JOIN months m USING (source_file)),
grid AS (SELECT a.source_file AS cohort_file, a.m, b.m - a.m AS months_later FROM months a JOIN months b ON b.m > a.m)
SELECT g.cohort_file, g.months_later,
       count(c.user_id) AS cohort_users,
       count(r.user_id) AS retained_users,
       CASE WHEN count(c.user_id) > 0 THEN count(r.user_id) / count(c.user_id)::DOUBLE END AS retention_rate
FROM grid g
LEFT JOIN active c ON c.m = g.m
LEFT JOIN active r ON r.user_id = c.user_id AND r.m = g.m + g.months_later
GROUP BY g.cohort_file, g.months_later
