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
pairs(source_file, next_file) AS (VALUES ('2024-Jul.csv', '2024-Aug.csv'), ('2024-Aug.csv', '2024-Sep.csv'), ('2024-Sep.csv', '2024-Oct.csv'), ('2024-Oct.csv', '2024-Nov.csv'), ('2024-Nov.csv', '2024-Dec.csv')),
last_t AS (
    SELECT v.source_file, v.user_id, max(v.event_time) AS last_time
    FROM valid v JOIN pairs p ON v.source_file = p.source_file GROUP BY 1, 2
),
ends AS (SELECT source_file, max(last_time) AS end_time FROM last_t GROUP BY 1),
per_user AS (
    SELECT l.source_file, l.user_id, p.next_file,
           CASE WHEN epoch_us(e.end_time) = epoch_us(l.last_time) THEN 31.0
                ELSE (epoch_us(e.end_time) - epoch_us(l.last_time)) / 86400e6 END <= 14 AS in_cohort
    FROM last_t l JOIN ends e USING (source_file) JOIN pairs p USING (source_file)
),
seen AS (SELECT DISTINCT source_file AS next_file, user_id FROM shop_events)
SELECT u.source_file, count(*) AS n_users, count(*) FILTER (WHERE in_cohort) AS cohort_users,
       count(*) FILTER (WHERE in_cohort AND s.user_id IS NULL) AS churners,
       CASE WHEN count(*) FILTER (WHERE in_cohort) > 0
            THEN count(*) FILTER (WHERE in_cohort AND s.user_id IS NULL) / (count(*) FILTER (WHERE in_cohort))::DOUBLE END AS churn_rate
FROM per_user u LEFT JOIN seen s ON u.next_file = s.next_file AND u.user_id = s.user_id
GROUP BY u.source_file
